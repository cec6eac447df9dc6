"""Reading the raw feeds, landing them with lineage, and table storage."""

from orderlake.sources.feeds import (
    FEEDS,
    Feed,
    land,
    read_feed,
    read_feed_csv,
    read_feed_parquet,
)
from orderlake.sources.storage import Warehouse, run_instant, warehouse_root

__all__ = [
    "FEEDS",
    "Feed",
    "Warehouse",
    "land",
    "read_feed",
    "read_feed_csv",
    "read_feed_parquet",
    "run_instant",
    "warehouse_root",
]
