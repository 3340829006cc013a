"""Sensor telemetry on Spark: publish, archive, warehouse, index, monitor and analyse readings."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
