"""Maintenance analytics for fleets of industrial machines, on Spark."""

__version__ = "0.1.0"
