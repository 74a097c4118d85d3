"""The feed catalog: which directory holds which feed, and the alignment order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeedCatalog:
    """All feeds as a ``table`` to join with, and the directories of the unit feeds.

    The table has one row per feed: feed, directory, payload key, place in an aligned
    record (null for feeds outside the alignment) and nominal value range. Unit feeds are
    those with a place, in that order; each becomes a column of the aligned record.
    """

    table: DataFrame
    unit_directories: dict[str, str]

    @property
    def unit_feeds(self) -> list[str]:
        return list(self.unit_directories)

    def directory_of_feed(self, feed: str) -> str:
        return self.unit_directories[feed]


def load_catalog(catalog: DataFrame) -> FeedCatalog:
    """A catalog over its table; only the feeds of the aligned record are read to the driver."""
    table = catalog.select("feed", "directory", "key", "position", "value_min", "value_max")
    placed = table.where(F.col("position").isNotNull()).orderBy("position").select("feed", "directory").collect()
    return FeedCatalog(table, {r.feed: r.directory for r in placed})
