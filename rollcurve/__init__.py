"""Spark jobs for loading futures data and building continuous series and chart reports."""

__version__ = "0.1.0"
