"""Crawl real storage into the estate tables ``fs_entries`` and ``fastq_heads``.

Folders are listed by executor tasks with ``os.scandir``, one depth after the
other, so empty files (sample sheets may be empty) and folders are seen too,
which a ``binaryFile`` scan skips. Heads are captured for FASTQ
names only, reading at most ``head_bytes`` per file.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from itertools import count, islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanevault.plans.folders import copy_tasks
from lanevault.sources.files import HEAD_BYTES, local_path, read_heads, stat_paths
from lanevault.sources.heads import read_first_lines

#: Rows that a task holds at once.
ROWS_PER_FRAME = 10_000

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("crawler", T.StringType()),
    ]
)


def _time(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, tz=dt.timezone.utc)


def _list_folder(path: str, storage_root: str, crawler: str) -> Iterator[tuple]:
    """Listing rows of what lies directly in a folder; entries that vanish meanwhile are left out."""
    now = dt.datetime.now(tz=dt.timezone.utc)
    try:
        with os.scandir(local_path(storage_root, path) or "/") as entries:
            for entry in entries:
                try:
                    found, is_dir = entry.stat(follow_symlinks=False), entry.is_dir(follow_symlinks=False)
                except OSError:
                    continue
                yield f"{path}/{entry.name}", None if is_dir else found.st_size, is_dir, _time(found.st_mtime), now, crawler
    except OSError:
        return


def crawl_listing(spark: SparkSession, roots: list[str], out_dir: str, storage_root: str = "", crawler: str = "lanevault") -> DataFrame:
    """Listing rows for ``roots`` (such as ``/seq``) and everything below; ``/`` itself has no row.

    All folders of one depth are listed at once, a folder being the unit of work,
    and saved under ``out_dir``: a deep tree costs one step for each level.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for path in batch["path"] for row in _list_folder(path, storage_root, crawler))
        while part := list(islice(rows, ROWS_PER_FRAME)):
            yield pd.DataFrame(part, columns=LISTING_SCHEMA.names).astype({"size_bytes": "Int64"})

    tops = spark.createDataFrame([(root.rstrip("/"),) for root in roots], "path string")
    known = stat_paths(tops.where("path <> ''"), storage_root).where("exists").drop("exists")
    known = known.withColumns({"listed_at": F.current_timestamp(), "crawler": F.lit(crawler)}).select(*LISTING_SCHEMA.names)
    known.write.parquet(f"{out_dir}/0")
    folders = tops
    for level in count(1):
        folders.repartition(copy_tasks(spark), "path").mapInPandas(run, LISTING_SCHEMA).write.parquet(f"{out_dir}/{level}")
        folders = spark.read.parquet(f"{out_dir}/{level}").where("is_dir").select("path")
        if folders.isEmpty():
            return spark.read.parquet(*[f"{out_dir}/{n}" for n in range(level + 1)])


def crawl_estate(
    spark: SparkSession,
    roots: list[str],
    out_root: str,
    storage_root: str = "",
    crawler: str = "lanevault",
    head_bytes: int = HEAD_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Write ``fs_entries`` and ``fastq_heads`` tables for ``roots`` under ``out_root``.

    Returns both tables as written. The listing is written first and read
    back, so every head capture comes from the same crawl.
    """
    listing = crawl_listing(spark, roots, os.path.join(out_root, "levels"), storage_root, crawler)
    listing.write.parquet(os.path.join(out_root, "fs_entries.parquet"))
    listed = spark.read.parquet(os.path.join(out_root, "fs_entries.parquet"))
    fastq = listed.where(~F.col("is_dir") & F.substring_index("path", "/", -1).contains("fastq")).select(
        F.concat(F.lit(storage_root), F.col("path")).alias("path")
    )
    heads = read_heads(fastq, "", head_bytes).select(
        F.expr(f"substring(path, {len(storage_root) + 1})").alias("path"), "head_gz", "captured_at"
    )
    heads.write.parquet(os.path.join(out_root, "fastq_heads.parquet"))
    return listed, spark.read.parquet(os.path.join(out_root, "fastq_heads.parquet"))


def crawl_storage(spark: SparkSession, out_root: str, storage_root: str = "") -> DataFrame:
    """Everything on a disk with its size and, for FASTQ files, the first line or why it cannot be read.

    The listing and the first lines are saved as tables under ``out_root``.
    """
    listing, heads = crawl_estate(spark, ["/"], out_root, storage_root)
    read_first_lines(heads).drop("captured_at").write.parquet(os.path.join(out_root, "first_lines.parquet"))
    lines = spark.read.parquet(os.path.join(out_root, "first_lines.parquet"))
    return listing.select("path", "is_dir", "size_bytes").join(lines, "path", "left")
