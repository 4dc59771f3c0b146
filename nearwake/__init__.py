"""Spark jobs that turn AIS receiver logs into vessel positions, encounters and tracks."""

__version__ = "0.2.0"
