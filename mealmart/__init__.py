"""Spark jobs that turn the exports of a food-ordering service into analytics tables."""

__version__ = "0.1.0"
