"""Kept state that new input is merged into: the listing and the header table.

Both merges are idempotent and order-free: merging a batch twice, or batches
in any order, yields the same table, because the kept state is a set (the
distinct valid listing rows) or a per-key maximum (the latest capture).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.functions.text import drop_ascii_digits
from lanevault.operators.headers import with_header_fields
from lanevault.sources import bucketed
from lanevault.sources.heads import first_line
from lanevault.sources.listing import LISTING_COLUMNS
from lanevault.sources.machine_types import MachineTypes

# ---------------------------------------------------------------- listing


def listing_problems(rows: DataFrame) -> DataFrame:
    """Each listing row with the reason it is invalid, or null."""
    reason = (
        F.when(~F.col("path").startswith("/"), F.lit("relative_path"))
        .when(F.col("size_bytes") < 0, F.lit("negative_size"))
        .when(~F.col("is_dir") & F.col("size_bytes").isNull(), F.lit("missing_size"))
    )
    return rows.select(*LISTING_COLUMNS, reason.alias("reason"))


def listing_current_state(observations: DataFrame) -> DataFrame:
    """One row per path from the distinct valid listing rows."""
    per = observations.groupBy("path").agg(
        F.max(F.struct("listed_at", "size_bytes", "modified_at", "is_dir", "crawler")).alias("c"),
        F.count("*").alias("listings"),
        F.count_distinct("size_bytes").alias("__sizes"),
    )
    return per.select(
        "path",
        F.col("c.size_bytes").alias("size_bytes"),
        F.col("c.is_dir").alias("is_dir"),
        F.col("c.modified_at").alias("modified_at"),
        F.col("c.listed_at").alias("listed_at"),
        F.col("c.crawler").alias("crawler"),
        "listings",
        (F.col("__sizes") > 1).alias("size_changed"),
    )


def _distinct_rows(kept: DataFrame | None, batch: DataFrame) -> DataFrame:
    return (batch if kept is None else kept.unionByName(batch)).distinct()


def ingest_listing(batch: DataFrame, state_root: str) -> DataFrame:
    """Merge one batch of listing rows into the state kept under ``state_root``.

    Invalid rows are added to ``quarantine`` with their reason; valid rows to
    ``observations`` (distinct rows); ``current`` holds one row per path. All three
    are bucketed by path, and only the buckets that the batch touches are
    rewritten. Returns the whole current-state table.
    """
    spark = batch.sparkSession
    checked = listing_problems(batch)
    bucketed.merge(checked.where(F.col("reason").isNotNull()), f"{state_root}/quarantine", "path", _distinct_rows)
    good = checked.where(F.col("reason").isNull()).select(*LISTING_COLUMNS)
    touched = bucketed.merge(good, f"{state_root}/observations", "path", _distinct_rows)
    if touched is not None:
        bucketed.merge(touched, f"{state_root}/current", "path", lambda _, observations: listing_current_state(observations))
    current = bucketed.read(spark, f"{state_root}/current")
    return listing_current_state(good) if current is None else current


# ---------------------------------------------------------------- headers

HEADER_TABLE_COLUMNS = [
    "path",
    "captured_at",
    "header_line",
    "read_error",
    "instrument",
    "run_number",
    "flowcell_id",
    "lane",
    "read",
    "index_reads",
    "fastq_id",
    "header_error",
    "machine_type",
]


def _capture_order():
    return F.struct(
        (-F.unix_micros("captured_at")).alias("neg_ts"),
        F.col("head_gz").isNull().alias("null_head"),
        F.col("head_gz").alias("head_gz"),
        F.col("__new").alias("is_new"),
    )


def decode_header_rows(captures: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Decode ``path, captured_at, head_gz`` rows into header-table rows (head kept)."""
    decoded = captures.select("path", "captured_at", "head_gz", first_line(F.col("head_gz")).alias("h")).select(
        "path", "captured_at", "head_gz", "h.header_line", "h.read_error"
    )
    parsed = with_header_fields(decoded).withColumn("__code", drop_ascii_digits("instrument"))
    parsed = machine_types.attach(parsed, "__code", "machine_type").drop("__code")
    return parsed.select(*HEADER_TABLE_COLUMNS, "head_gz")


def header_table_upsert(batch: DataFrame, machine_types: MachineTypes, state_root: str) -> DataFrame:
    """Merge head captures into the header table under ``state_root``.

    Per path the capture with the greatest ``captured_at`` wins (ties: the
    smallest head bytes, nulls last); a capture that does not win keeps the
    current row, so only new winners are decoded. Only the table's buckets that
    the batch touches are rewritten. Returns the new table.
    """
    new = batch.select("path", "captured_at", "head_gz")

    def fold(table: DataFrame | None, captures: DataFrame) -> DataFrame:
        candidates = captures.withColumn("__new", F.lit(True))
        if table is not None:
            candidates = table.select("path", "captured_at", "head_gz").withColumn("__new", F.lit(False)).unionByName(candidates)
        best = candidates.groupBy("path").agg(F.min(_capture_order().alias("k")).alias("b")).where(F.col("b.is_new"))
        captured_at = F.timestamp_micros(-F.col("b.neg_ts")).alias("captured_at")
        winners = best.select("path", F.col("b.head_gz").alias("head_gz"), captured_at)
        fresh = decode_header_rows(winners, machine_types)
        return fresh if table is None else table.join(winners.select("path"), "path", "left_anti").unionByName(fresh)

    bucketed.merge(new, state_root, "path", fold)
    table = bucketed.read(batch.sparkSession, state_root)
    table = decode_header_rows(new, machine_types) if table is None else table
    return table.select(*HEADER_TABLE_COLUMNS)
