"""Tillcast: retail sales enriched with weather observations, built on Apache Spark."""

__version__ = "0.1.0"
