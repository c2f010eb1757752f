"""Multidimensional-poverty analytics for social registries, on Apache Spark."""

__version__ = "0.1.0"
