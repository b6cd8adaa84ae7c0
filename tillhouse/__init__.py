"""Tillhouse turns raw retail feeds into a governed star schema with open-source Apache Spark."""

__version__ = "0.2.0"
