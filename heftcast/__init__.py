"""Spark jobs that train, release, serve, explain and monitor a birth weight model."""

__version__ = "0.2.0"
