"""SparkSession creation and configuration. The jobs run on any session; ``build_session`` is a convenience."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without Hadoop's native library, each local file spawns a subprocess, and its checksum file spawns another.
_LOCAL_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``cores`` local threads, or on the spark-submit master if omitted."""
    builder = SparkSession.builder.appName("sensorloom").config(map=_SETTINGS)
    if cores:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
        builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map=settings or {}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, restoring it when the last thread using it exits.

    The override is visible to other queries in the session. Use it only for tuning that affects neither query
    results nor values stored in a streaming checkpoint (such as the number of shuffle partitions).
    """
    lock, overrides = vars(spark).setdefault("_sensorloom_settings", (Lock(), {}))
    with lock:
        ref_count, original_value = overrides.get(name) or (
            0,
            spark.conf.get(name, None),
        )
        overrides[name] = (ref_count + 1, original_value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with lock:
            ref_count, original_value = overrides.pop(name)
            if ref_count > 1:
                overrides[name] = (ref_count - 1, original_value)
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)
