"""Spark jobs for a group-buying marketplace, where members pool orders toward a target quantity."""

from poolbuy.database import Database
from poolbuy.sources.store import Store

__all__ = ["Database", "Store"]
