"""The FASTQ catalog: one row per listed FASTQ file with everything parsed about it.

It joins four views of a file - its run folder, its folder's parsed name, its
own file name and its first header - and records the first parse error in the
order an archiving call would meet them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.functions.text import base_name, drop_ascii_digits
from lanevault.operators.headers import HEADER_FIELDS
from lanevault.operators.names import with_name_fields
from lanevault.operators.runs import locate_runs, with_run_fields
from lanevault.sources.machine_types import MachineTypes

CATALOG_COLUMNS = [
    "path",
    "run_name",
    "run_date",
    "instrument_code",
    "machine_type",
    "fastq_id",
    "header_machine_type",
    "name_lane",
    "read_or_index",
    "read",
    "parse_error",
]


def fastq_paths(fs_entries: DataFrame) -> DataFrame:
    """Distinct listed file paths whose file name contains 'fastq'."""
    files = fs_entries.where(~F.col("is_dir")).select("path")
    return files.where(base_name("path").contains("fastq")).distinct()


def build_wide_catalog(paths: DataFrame, headers: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Catalog rows with every intermediate column the checks need.

    ``paths`` has one row per path; ``headers`` is the parsed header table.
    Folder-side values are prefixed ``folder_``, header values ``header_``.
    """
    heads = headers.select(
        "path",
        F.lit(True).alias("captured"),
        *[F.col(c).alias(f"header_{c}") for c in HEADER_FIELDS],
        "fastq_id",
        "header_error",
    )
    # joined before paths are parsed, so that the join sorts paths and not all that is found in them
    listed = paths.join(heads, "path", "left")
    cat = locate_runs(listed, machine_types)
    cat = with_run_fields(cat, "run_name", machine_types).select(
        *listed.columns,
        "run_name",
        "run_folder",
        "run_date",
        "run_day",
        F.col("instrument").alias("folder_instrument"),
        "instrument_code",
        "machine_type",
        F.col("run_number").alias("folder_run_number"),
        F.col("flowcell_id").alias("folder_flowcell_id"),
        F.col("parse_error").alias("run_error"),
    )
    cat = with_name_fields(cat)
    cat = cat.withColumn("__hcode", drop_ascii_digits("header_instrument"))
    cat = machine_types.attach(cat, "__hcode", "header_machine_type").drop("__hcode")
    parse_error = (
        F.when(F.col("captured").isNull(), F.lit("not_captured"))
        .when(F.col("header_error").isNotNull(), F.col("header_error"))
        .when(F.col("run_name").isNull(), F.lit("run_name_not_found"))
        .when(F.col("run_error").isNotNull(), F.col("run_error"))
        .when(F.col("name_error").isNotNull(), F.col("name_error"))
    )
    return cat.withColumn("parse_error", parse_error).withColumn("captured", F.coalesce("captured", F.lit(False)))


def catalog_fastq_files(wide: DataFrame) -> DataFrame:
    return wide.select(*CATALOG_COLUMNS)
