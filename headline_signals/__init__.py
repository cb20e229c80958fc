"""Relate financial news headlines to same-day price moves using Apache Spark."""

__version__ = "0.1.0"
