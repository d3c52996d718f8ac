"""Spark jobs for processing dated releases of a national street and address register."""

__version__ = "0.1.0"
