"""Spark jobs for the data warehouse of an online shopping-and-delivery business."""

__version__ = "0.1.0"
