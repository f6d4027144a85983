"""Where every sequenced lane stands: on disk, requested, decided, copied, published.

One row per lane R1 file under ``/seq/``, joining the listing, the request
queue, the archive gate and the copy log into the view an operator of the
archiving service checks first. ``stage`` is the furthest point reached:
``published`` (manifest listed or a published copy event), ``copy_failed``
(the last copy attempt failed), ``copying`` (an attempt is in progress),
``archived_without_manifest`` (folder listed, no manifest), ``accepted``,
``rejected``, or ``unrequested``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.functions.text import base_name, pad_lane, parent_path
from lanevault.operators.copylog import copy_progress
from lanevault.operators.estate import located

COMPANION_ROLES = ["R2", "I1", "I2"]

LANE_STATUS_COLUMNS = [
    "r1_path",
    "run_name",
    "lane",
    "roles_present",
    "request_id",
    "verdict",
    "archive_path",
    "archive_listed",
    "manifest_listed",
    "copy_state",
    "stage",
]


def lane_r1_files(located_listing: DataFrame, headers: DataFrame, machine_types) -> DataFrame:
    """Current lane R1 files under ``/seq/`` with run name and lane (name lane, else header lane)."""
    files = located(
        located_listing.where(~F.col("is_dir") & F.col("path").startswith("/seq/")), machine_types
    ).where(F.col("run_name").isNotNull() & (F.col("read_or_index") == "R") & (F.col("read") == "1"))
    lanes = headers.select("path", F.col("lane").alias("__hlane"))
    files = files.join(lanes, "path", "left").withColumn(
        "lane", F.when(F.col("laneless"), F.col("__hlane")).otherwise(F.col("name_lane"))
    )
    return files.where(F.col("lane").isNotNull()).select(F.col("path").alias("r1_path"), "run_name", "lane")


def lane_status(
    located_listing: DataFrame,
    file_paths: DataFrame,
    dir_paths: DataFrame,
    headers: DataFrame,
    effective: DataFrame,
    verdicts: DataFrame,
    copy_events: DataFrame,
    machine_types,
) -> DataFrame:
    lanes = lane_r1_files(located_listing, headers, machine_types)
    name = base_name("r1_path")
    roles = F.array(*[F.lit(r) for r in COMPANION_ROLES])
    companions = lanes.select(
        "r1_path",
        F.explode(
            F.transform(
                roles,
                lambda role: F.struct(
                    role.alias("role"),
                    F.concat(
                        parent_path("r1_path"),
                        F.lit("/"),
                        F.when(
                            name.contains("_L"),
                            F.regexp_replace(name, "(?s)_R1(_001.fastq.gz)\\z", F.concat(F.lit("_"), role, F.lit("$1"))),
                        ).otherwise(F.replace(name, F.lit("R1"), role)),
                    ).alias("path"),
                ),
            )
        ).alias("c"),
    ).select("r1_path", "c.role", "c.path")
    present = companions.join(file_paths, "path", "left_semi").groupBy("r1_path").agg(
        F.collect_set("role").alias("__roles")
    )
    order = F.array(F.lit("R1"), *[F.lit(r) for r in COMPANION_ROLES])
    out = lanes.join(present, "r1_path", "left").withColumn(
        "roles_present",
        F.filter(order, lambda r: (r == F.lit("R1")) | F.array_contains(F.coalesce("__roles", F.array().cast("array<string>")), r)),
    )
    out = out.join(effective.select("r1_path", "request_id"), "r1_path", "left")
    decided = verdicts.select(
        "request_id", F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.col("reason")).alias("verdict")
    )
    out = out.join(decided, "request_id", "left")
    out = out.withColumn("archive_path", F.concat(F.lit("/archive/"), F.col("run_name"), F.lit("_L"), pad_lane("lane")))
    dirs = dir_paths.select(F.col("path").alias("archive_path"), F.lit(True).alias("archive_listed"))
    manifests = file_paths.select(
        parent_path("path").alias("archive_path"), F.lit(True).alias("manifest_listed"), base_name("path").alias("__m")
    ).where(F.col("__m") == F.concat(base_name("archive_path"), F.lit(".md5"))).drop("__m").distinct()
    states = copy_progress(copy_events).select("archive_path", F.col("state").alias("copy_state"))
    out = (
        out.join(dirs, "archive_path", "left")
        .join(manifests, "archive_path", "left")
        .join(states, "archive_path", "left")
        .withColumn("archive_listed", F.coalesce("archive_listed", F.lit(False)))
        .withColumn("manifest_listed", F.coalesce("manifest_listed", F.lit(False)))
    )
    stage = (
        F.when(F.col("manifest_listed") | (F.col("copy_state") == "published"), F.lit("published"))
        .when(F.col("copy_state") == "failed", F.lit("copy_failed"))
        .when(F.col("copy_state") == "in_progress", F.lit("copying"))
        .when(F.col("archive_listed"), F.lit("archived_without_manifest"))
        .when(F.col("verdict") == "accepted", F.lit("accepted"))
        .when(F.col("verdict").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("unrequested"))
    )
    return out.withColumn("stage", stage).select(*LANE_STATUS_COLUMNS)
