"""A data lake for rain gauge observations, built from plain Spark jobs."""

from gaugelake.domain import DayWindow
from gaugelake.storage.lake import Lake

__all__ = ["DayWindow", "Lake"]
