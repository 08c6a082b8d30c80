"""Spark jobs for customer value analytics in a money-transfer business."""

__version__ = "0.1.0"
