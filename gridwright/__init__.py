"""Spatial and spatiotemporal analytics on Spark DataFrames."""

from gridwright.geometry import Box, Circle, Point

__all__ = ["Box", "Circle", "Point"]
