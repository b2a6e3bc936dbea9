"""Spark jobs that process launch bonuses for a membership business."""

__version__ = "0.1.0"
