"""Sensor fleet analytics, implemented as DataFrame transformations."""
