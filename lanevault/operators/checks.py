"""Per-file checks: header against folder and file name, size, barcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.config import DEFAULT_MIN_FILE_SIZE


def _eq(a: str, b: str):
    return F.coalesce(F.col(a) == F.col(b), F.lit(False))


def checkable(wide: DataFrame) -> DataFrame:
    """Catalog rows whose run name, header and file name all parsed cleanly."""
    return wide.where(
        F.col("run_name").isNotNull()
        & F.col("run_error").isNull()
        & F.col("captured")
        & F.col("header_error").isNull()
        & F.col("name_error").isNull()
    )


def with_path_checks(wide: DataFrame) -> DataFrame:
    """Add the five path-against-header flags and their conjunction.

    Run number, instrument and flow cell come from the folder; lane and read
    from the file name. A laneless name always passes the lane check. Values
    compare as exact strings, so a header run '0443' does not match folder '443'.
    """
    out = (
        wide.withColumn("run_check", _eq("header_run_number", "folder_run_number"))
        .withColumn("instrument_check", _eq("header_instrument", "folder_instrument"))
        .withColumn("flowcell_check", _eq("header_flowcell_id", "folder_flowcell_id"))
        .withColumn("lane_check", F.coalesce(F.col("laneless"), F.lit(False)) | _eq("header_lane", "name_lane"))
        .withColumn("read_check", _eq("header_read", "read"))
    )
    return out.withColumn(
        "all_match",
        F.col("run_check") & F.col("instrument_check") & F.col("flowcell_check") & F.col("lane_check") & F.col("read_check"),
    )


CHECK_COLUMNS = [
    "path",
    "run_check",
    "instrument_check",
    "flowcell_check",
    "lane_check",
    "read_check",
    "all_match",
    "header_flowcell_id",
    "folder_flowcell_id",
]


def check_path_vs_header(wide: DataFrame) -> DataFrame:
    return with_path_checks(checkable(wide)).select(*CHECK_COLUMNS)


# Compared fields: (field name, check flag, header column, path-side column).
COMPARED_FIELDS = [
    ("run_number", "run_check", "header_run_number", "folder_run_number"),
    ("instrument", "instrument_check", "header_instrument", "folder_instrument"),
    ("flowcell_id", "flowcell_check", "header_flowcell_id", "folder_flowcell_id"),
    ("lane", "lane_check", "header_lane", "name_lane"),
    ("read", "read_check", "header_read", "read"),
]


def mismatch_report(wide: DataFrame) -> DataFrame:
    """One row per file and failed comparison, with both compared values."""
    checked = with_path_checks(checkable(wide))
    pairs = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.col(flag).alias("ok"),
                F.col(h).alias("header_value"),
                F.col(p).alias("path_value"),
            )
            for name, flag, h, p in COMPARED_FIELDS
        ]
    )
    failed = checked.select("path", F.explode(F.filter(pairs, lambda s: ~s["ok"])).alias("m"))
    return failed.select("path", "m.field", "m.header_value", "m.path_value")


def undersized_files(listing: DataFrame, name_fields: DataFrame, min_file_size: int = DEFAULT_MIN_FILE_SIZE) -> DataFrame:
    """Current files with a valid FASTQ name whose size is not above ``min_file_size``.

    ``listing`` is the current listing (one row per path); ``name_fields`` is
    the file-name classification keyed by path.
    """
    files = listing.where(~F.col("is_dir")).select("path", "size_bytes")
    named = name_fields.where(F.col("name_error").isNull()).select("path")
    small = files.join(named, "path", "left_semi").where(
        F.col("size_bytes").isNull() | (F.col("size_bytes") <= F.lit(min_file_size))
    )
    return small.select("path", "size_bytes", F.lit(min_file_size).cast("bigint").alias("min_file_size"))
