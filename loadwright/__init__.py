"""Warehouse loading and ETL migration analysis on stock Apache Spark."""

__version__ = "0.1.0"
