"""A PySpark medallion lakehouse (Bronze, Silver, Gold) for trade feeds."""

__version__ = "0.2.0"
