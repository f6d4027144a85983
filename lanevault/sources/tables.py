"""Readers for the estate tables: one Parquet table per name under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ESTATE_TABLES = (
    "fs_entries",
    "fastq_heads",
    "archive_requests",
    "machine_type_lines",
    "small_files",
    "copy_events",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one estate table; callers select columns so the scan prunes the rest."""
    return spark.read.parquet(table_path(root, name))
