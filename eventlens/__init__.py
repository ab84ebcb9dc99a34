"""Event analytics for a shopping app, written as Spark jobs."""

__version__ = "0.1.0"
