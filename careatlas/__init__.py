"""Spark jobs that turn a healthcare provider registry into county-level directories and reports."""

__version__ = "0.1.0"
