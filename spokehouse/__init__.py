"""Spokehouse: an incremental bike-share warehouse on PySpark, from landing files to reports."""

__version__ = "0.1.0"
