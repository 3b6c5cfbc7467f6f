"""Spark jobs for three message feeds: video views, meter readings and city weather."""

__version__ = "0.1.0"
