"""Layered taxi trip analytics on Spark, from landing files through raw and staging to final reports."""

__version__ = "0.1.0"
