"""Spark jobs that load raw business, review and user files into a warehouse and build reports on it."""

__version__ = "0.1.0"
