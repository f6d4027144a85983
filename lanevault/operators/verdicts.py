"""The archive gate: accept or reject each request, with its reason and warnings.

Every request is decided on its own options. The first fatal condition wins,
in the order an archiving call meets them: R1 cannot be read or parsed; the
anchor is not an R1 file; a companion cannot be read or parsed; (strict only)
header/path mismatch, undersized file, mixed runs; missing sample sheet;
non-digit lane; collapsed companions; occupied destination. Failed checks
met before the fatal step are listed as warnings: in lenient mode the
mismatch, size and mixed-run checks warn instead of rejecting, and a missing
barcode always only warns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.operators.destinations import first_claims
from lanevault.operators.readsets import with_request_defaults

VERDICT_COLUMNS = ["request_id", "accepted", "reason", "warnings", "archive_path"]

# Step of each reason, used to decide which failed checks came before it.
_STEP_OF = {
    "path_header_mismatch": 3,
    "file_too_small": 4,
    "different_run": 6,
    "sample_sheet_missing": 7,
    "bad_lane": 8,
    "companion_unresolved": 8,
    "destination_exists": 9,
}


def member_errors(members: DataFrame, file_paths: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per request: R1's error and the first companion error by ordinal."""
    present = file_paths.select("path", F.lit(True).alias("__present"))
    errors = catalog.select("path", F.col("parse_error").alias("__perr"))
    m = members.join(present, "path", "left").join(errors, "path", "left")
    e = F.when(F.col("__present").isNull(), F.lit("missing_file")).otherwise(F.col("__perr"))
    m = m.withColumn("e", e)
    return m.groupBy("request_id").agg(
        F.max(F.when(F.col("ordinal") == 0, F.col("e"))).alias("r1_error"),
        F.min(F.when((F.col("ordinal") > 0) & F.col("e").isNotNull(), F.struct("ordinal", "e"))).alias("__c"),
        F.max("expand_error").alias("expand_error"),
    ).select("request_id", "r1_error", F.col("__c.e").alias("companion_error"), "expand_error")


def request_verdicts(
    requests: DataFrame,
    errors: DataFrame,
    summary: DataFrame,
    sheets_missing: DataFrame,
    bad_lanes: DataFrame,
    unresolved: DataFrame,
    destinations: DataFrame,
    dir_paths: DataFrame,
) -> DataFrame:
    """One verdict per request. ``bad_lanes`` holds the R1 paths with a non-digit lane."""
    req = with_request_defaults(requests).select("request_id", "r1_path", "allow_check_failures")
    lenient = F.col("allow_check_failures")
    d = (
        req.join(errors, "request_id", "left")
        .join(summary, "request_id", "left")
        .join(sheets_missing.select("request_id", F.lit(True).alias("__no_sheet")), "request_id", "left")
        .join(bad_lanes.select(F.col("path").alias("r1_path"), F.lit(True).alias("__bad_lane")), "r1_path", "left")
        .join(unresolved.select("request_id", F.lit(True).alias("__collapsed")), "request_id", "left")
        .join(destinations.select("request_id", "archive_path"), "request_id", "left")
    )
    failed_match = F.coalesce(~F.col("all_match"), F.lit(False))
    failed_size = F.coalesce(~F.col("all_large"), F.lit(False))
    failed_run = F.coalesce(~F.col("all_same_run"), F.lit(False))
    before_destination = (
        F.when(F.col("r1_error").isNotNull(), F.col("r1_error"))
        .when(F.col("expand_error") == "not_r1", F.lit("not_r1"))
        .when(F.col("expand_error").isNotNull(), F.col("expand_error"))
        .when(F.col("companion_error").isNotNull(), F.col("companion_error"))
        .when(~lenient & failed_match, F.lit("path_header_mismatch"))
        .when(~lenient & failed_size, F.lit("file_too_small"))
        .when(~lenient & failed_run, F.lit("different_run"))
        .when(F.col("__no_sheet"), F.lit("sample_sheet_missing"))
        .when(F.col("__bad_lane"), F.lit("bad_lane"))
        .when(F.col("__collapsed"), F.lit("companion_unresolved"))
    )
    d = d.withColumn("__pre", before_destination)
    contenders = d.where(F.col("__pre").isNull() & F.col("archive_path").isNotNull()).select(
        "request_id", "r1_path", "archive_path"
    )
    dirs = dir_paths.select(F.col("path").alias("archive_path"), F.lit(True).alias("__exists"))
    d = d.join(first_claims(contenders), "archive_path", "left").join(dirs, "archive_path", "left")
    taken = F.col("__exists") | (F.col("winner_id") != F.col("request_id"))
    reason = F.when(F.col("__pre").isNotNull(), F.col("__pre")).when(taken, F.lit("destination_exists"))
    d = d.withColumn("reason", reason)
    step = F.when(F.col("reason").isNull(), F.lit(100))
    for name, number in _STEP_OF.items():
        step = step.when(F.col("reason") == name, F.lit(number))
    step = step.otherwise(F.lit(1))
    warnings = F.array_compact(
        F.array(
            F.when(lenient & failed_match & (step > 3), F.lit("path_header_mismatch")),
            F.when(lenient & failed_size & (step > 4), F.lit("file_too_small")),
            F.when(F.coalesce(~F.col("all_barcoded"), F.lit(False)) & (step > 5), F.lit("no_index_barcodes")),
            F.when(lenient & failed_run & (step > 6), F.lit("different_run")),
        )
    )
    accepted = F.col("reason").isNull()
    return d.select(
        "request_id",
        accepted.alias("accepted"),
        "reason",
        warnings.alias("warnings"),
        F.when(accepted, F.col("archive_path")).alias("archive_path"),
    )


def verdict_summary(verdicts: DataFrame, requests: DataFrame) -> DataFrame:
    """Outcome counts per policy ('strict' or 'lenient') and reason ('accepted' when none)."""
    policy = F.when(F.coalesce("allow_check_failures", F.lit(False)), F.lit("lenient")).otherwise(F.lit("strict"))
    joined = verdicts.join(requests.select("request_id", policy.alias("policy")), "request_id")
    return joined.groupBy("policy", F.coalesce("reason", F.lit("accepted")).alias("outcome")).agg(
        F.count("*").alias("requests"),
        F.sum((F.size("warnings") > 0).cast("long")).alias("with_warnings"),
    )
