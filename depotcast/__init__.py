"""Demand forecasting and inventory planning for equipment rental depots, on Apache Spark."""

__version__ = "0.1.0"
