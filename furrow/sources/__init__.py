"""Inputs: the landed tables, the feed catalog and raw feed directories."""

from furrow.sources.catalog import FeedCatalog, load_catalog
from furrow.sources.tables import (
    FEED_LINES_SCHEMA,
    READINGS_SCHEMA,
    WINDOW_PARTIALS_SCHEMA,
    read_table,
    stream_table,
)
from furrow.sources.feeds import read_feed_files

__all__ = [
    "FEED_LINES_SCHEMA",
    "READINGS_SCHEMA",
    "WINDOW_PARTIALS_SCHEMA",
    "FeedCatalog",
    "load_catalog",
    "read_feed_files",
    "read_table",
    "stream_table",
]
