"""The archive request queue: validation, resubmissions, new requests, timing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.config import DEFAULT_MIN_FILE_SIZE
from lanevault.functions.text import base_name
from lanevault.operators.names import R1_NAME_PATTERN
from lanevault.operators.readsets import with_request_defaults
from lanevault.operators.runs import locate_runs
from lanevault.sources.machine_types import MachineTypes

REQUEST_COLUMNS = ["r1_path", "dest_dir", "sample_sheet_path", "has_index", "min_file_size", "allow_check_failures"]


def request_problems(requests: DataFrame) -> DataFrame:
    """Each request with its first problem, or null when it is well formed."""
    dup = requests.groupBy("request_id").agg(F.count("*").alias("__copies"))
    r = requests.join(dup, "request_id", "left")
    problem = (
        F.when(~F.col("r1_path").startswith("/"), F.lit("relative_r1_path"))
        .when(~F.col("dest_dir").startswith("/"), F.lit("relative_dest_dir"))
        .when(~F.col("sample_sheet_path").startswith("/"), F.lit("relative_sheet"))
        .when(F.col("min_file_size") < 0, F.lit("negative_min_file_size"))
        .when(F.col("__copies") > 1, F.lit("duplicate_id"))
    )
    return r.withColumn("problem", problem).drop("__copies")


def validate_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into ``(valid, quarantine)``; quarantine rows carry ``problem``."""
    checked = request_problems(requests)
    valid = checked.where(F.col("problem").isNull()).drop("problem")
    quarantine = checked.where(F.col("problem").isNotNull())
    return valid, quarantine


def effective_requests(requests: DataFrame) -> DataFrame:
    """Per R1 path, the latest submission (ties: greatest id) with defaults filled in."""
    filled = with_request_defaults(requests)
    latest = filled.groupBy("r1_path").agg(
        F.max(
            F.struct(
                "submitted_at", "request_id", "dest_dir", "sample_sheet_path", "has_index", "min_file_size", "allow_check_failures"
            )
        ).alias("__r"),
        F.count("*").alias("submissions"),
    )
    return latest.select(
        "r1_path",
        F.col("__r.request_id").alias("request_id"),
        F.col("__r.dest_dir").alias("dest_dir"),
        F.col("__r.sample_sheet_path").alias("sample_sheet_path"),
        F.col("__r.has_index").alias("has_index"),
        F.col("__r.min_file_size").alias("min_file_size"),
        F.col("__r.allow_check_failures").alias("allow_check_failures"),
        F.col("__r.submitted_at").alias("submitted_at"),
        "submissions",
    )


def sheet_for_folder(folders: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``sample_sheet_path``: ``sample_sheet.csv`` in ``run_folder`` if listed, else ``SampleSheet.csv``, else null."""
    lower = files.select(F.col("path").alias("__p1"))
    upper = files.select(F.col("path").alias("__p2"))
    out = folders.join(lower, F.concat("run_folder", F.lit("/sample_sheet.csv")) == F.col("__p1"), "left").join(
        upper, F.concat("run_folder", F.lit("/SampleSheet.csv")) == F.col("__p2"), "left"
    )
    return out.withColumn("sample_sheet_path", F.coalesce("__p1", "__p2")).drop("__p1", "__p2")


def derive_requests_from_listing(
    listing: DataFrame, requests: DataFrame, machine_types: MachineTypes, dest_dir: str = "/archive"
) -> DataFrame:
    """A default request for every current R1 file under ``/seq/`` that has none yet."""
    files = listing.where(~F.col("is_dir")).select("path")
    r1 = files.where(F.col("path").startswith("/seq/") & base_name("path").rlike(R1_NAME_PATTERN))
    r1 = locate_runs(r1, machine_types).where(F.col("run_folder").isNotNull())
    known = requests.select(F.col("r1_path").alias("path"))
    r1 = r1.join(known, "path", "left_anti")
    with_sheet = sheet_for_folder(r1, files)
    return with_sheet.select(
        F.col("path").alias("r1_path"),
        F.lit(dest_dir).alias("dest_dir"),
        "sample_sheet_path",
        F.lit(True).alias("has_index"),
        F.lit(DEFAULT_MIN_FILE_SIZE).cast("bigint").alias("min_file_size"),
        F.lit(False).alias("allow_check_failures"),
    )


def append_to_queue(new: DataFrame, queue: DataFrame | None) -> DataFrame:
    """The rows of ``new`` whose R1 file is not queued yet, ready to append.

    Appending only these makes the append idempotent: running the derivation
    again on the same listing adds nothing.
    """
    if queue is None:
        return new
    return new.join(queue.select("r1_path"), "r1_path", "left_anti")


def premature_requests(requests: DataFrame, fs_entries: DataFrame) -> DataFrame:
    """Requests submitted before their R1 file settled at its final listed size."""
    rows = fs_entries.where(~F.col("is_dir")).select("path", "size_bytes", "listed_at")
    r1s = requests.select(F.col("r1_path").alias("path")).distinct()
    rows = rows.join(r1s, "path", "left_semi")
    final = rows.groupBy("path").agg(F.max(F.struct("listed_at", "size_bytes")).alias("__c")).select(
        "path", F.col("__c.size_bytes").alias("final_size")
    )
    settled = rows.join(final, "path").where(F.col("size_bytes") == F.col("final_size")).groupBy("path", "final_size").agg(
        F.min("listed_at").alias("settled_at")
    )
    out = requests.join(settled, requests["r1_path"] == settled["path"])
    return out.where(F.col("submitted_at") < F.col("settled_at")).select(
        "request_id", "r1_path", "submitted_at", "settled_at", "final_size"
    )
