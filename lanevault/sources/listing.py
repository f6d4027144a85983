"""The crawler listing: raw rows, the current state per path, path sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LISTING_COLUMNS = ["path", "size_bytes", "is_dir", "modified_at", "listed_at", "crawler"]


def current_listing(fs_entries: DataFrame) -> DataFrame:
    """Per path, the row with the greatest ``listed_at``; ties by greatest size, nulls lowest.

    A single aggregation over a struct whose field order is the tie-break
    order; the remaining fields make the pick deterministic. Partial
    aggregation happens before the shuffle.
    """
    best = fs_entries.groupBy("path").agg(
        F.max(F.struct("listed_at", "size_bytes", "modified_at", "is_dir", "crawler")).alias("c")
    )
    return best.select(
        "path",
        F.col("c.size_bytes").alias("size_bytes"),
        F.col("c.is_dir").alias("is_dir"),
        F.col("c.modified_at").alias("modified_at"),
        F.col("c.listed_at").alias("listed_at"),
        F.col("c.crawler").alias("crawler"),
    )


def listed_file_paths(fs_entries: DataFrame) -> DataFrame:
    """Distinct paths that some listing row shows as a file."""
    return fs_entries.where(~F.col("is_dir")).select("path").distinct()


def listed_dir_paths(fs_entries: DataFrame) -> DataFrame:
    """Distinct paths that some listing row shows as a directory."""
    return fs_entries.where(F.col("is_dir")).select("path").distinct()
