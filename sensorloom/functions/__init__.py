"""Scalar expressions for timestamps, text and JSON payloads.

The helpers take and return Spark SQL strings, so they can be nested in ``where``, ``selectExpr`` and each
other, and the full expression is sent to Spark in one call. None depends on the session time zone.
"""
