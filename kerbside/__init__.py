"""Kerbside: a PySpark lakehouse for ride-hailing events, from raw messages to reports."""

__version__ = "0.1.0"
