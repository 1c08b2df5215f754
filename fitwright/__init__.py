"""Spark jobs that turn raw tables, images and token sequences into trained, evaluated models."""

from fitwright.session import get_spark

__all__ = ["get_spark"]
__version__ = "0.1.0"
