"""Market quotes on Spark: ingest vendor responses into a data lake and build clean ticks, daily bars and indicators."""

__version__ = "0.2.0"
