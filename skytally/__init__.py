"""Batch and streaming analytics on airline ticket offers and flight segments, built on PySpark."""

__version__ = "0.1.0"
