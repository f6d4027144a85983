"""Archive destinations and the dry-run copy plan.

A lane's archive folder is ``<dest_dir>/<run folder name>_L<lane, padded to 3>``,
named from the raw run folder of R1 and the lane in R1's header. Laneless
file names get the lane inserted after ``_S0_``; the sample sheet keeps its
name. Nothing here touches the file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.functions.text import base_name, pad_lane
from lanevault.operators.readsets import expanded_members
from lanevault.operators.runs import locate_runs
from lanevault.sources.machine_types import MachineTypes


def archive_destinations(
    requests: DataFrame, listed_paths: DataFrame | None, headers: DataFrame, machine_types: MachineTypes
) -> DataFrame:
    """``request_id, folder_name, archive_path, manifest_name`` (plus ``r1_path``, ``lane3``).

    The run folder is located only for an ``r1_path`` that the listing knows
    (``listed_paths``); with ``listed_paths`` None every R1 counts as listed,
    which gives the folders a request could claim before the listing is read.
    """
    lanes = headers.select(F.col("path").alias("r1_path"), F.col("lane").alias("__lane"))
    req = requests.select("request_id", "r1_path", "dest_dir").join(lanes, "r1_path", "left")
    if listed_paths is None:
        req = req.withColumn("__listed", F.lit(True))
    else:
        listed = listed_paths.select(F.col("path").alias("r1_path")).distinct().withColumn("__listed", F.lit(True))
        req = req.join(listed, "r1_path", "left")
    req = locate_runs(req, machine_types, path_col="r1_path")
    lane3 = pad_lane(F.col("__lane"))
    folder = F.when(F.col("__listed"), F.concat(F.col("run_name"), F.lit("_L"), lane3))
    root = F.regexp_replace("dest_dir", "/+\\z", "")
    return req.select(
        "request_id",
        "r1_path",
        folder.alias("folder_name"),
        F.concat(root, F.lit("/"), folder).alias("archive_path"),
        F.concat(folder, F.lit(".md5")).alias("manifest_name"),
        lane3.alias("lane3"),
    )


DESTINATION_COLUMNS = ["request_id", "folder_name", "archive_path", "manifest_name"]


def first_claims(candidates: DataFrame) -> DataFrame:
    """Per ``archive_path``, the claim with the smallest ``(r1_path, request_id)``.

    An aggregate rather than a window, so a folder claimed by very many
    requests is reduced map-side instead of sorted in one task.
    """
    best = candidates.groupBy("archive_path").agg(F.min(F.struct("r1_path", "request_id")).alias("__w"))
    return best.select("archive_path", F.col("__w.request_id").alias("winner_id"))


def destination_conflicts(destinations: DataFrame, dir_paths: DataFrame) -> DataFrame:
    """Requests whose folder is already listed ('exists') or held by an earlier request ('claimed')."""
    d = destinations.where(F.col("archive_path").isNotNull())
    dirs = dir_paths.select(F.col("path").alias("archive_path"), F.lit(True).alias("__exists"))
    d = d.join(dirs, "archive_path", "left").join(first_claims(d), "archive_path", "left")
    conflict = F.when(F.col("__exists"), F.lit("exists")).when(F.col("request_id") != F.col("winner_id"), F.lit("claimed"))
    return d.select("request_id", "archive_path", conflict.alias("conflict")).where(F.col("conflict").isNotNull())


PLAN_COLUMNS = ["request_id", "ordinal", "kind", "src_path", "dest_name", "dest_path", "read_only"]


def plan_archive_files(members: DataFrame, destinations: DataFrame, requests: DataFrame) -> DataFrame:
    """Every member and the sample sheet of each request with its destination name."""
    dest = destinations.where(F.col("archive_path").isNotNull()).select("request_id", "archive_path", "lane3")
    m = expanded_members(members).select("request_id", "ordinal", "path").join(dest, "request_id")
    name = base_name("path")
    inserted = F.replace(name, F.lit("_S0_"), F.concat(F.lit("_S0_L"), F.col("lane3"), F.lit("_")))
    fastq = m.select(
        "request_id",
        "ordinal",
        F.lit("fastq").alias("kind"),
        F.col("path").alias("src_path"),
        F.when(name.contains("_L"), name).otherwise(inserted).alias("dest_name"),
        "archive_path",
        F.lit(True).alias("read_only"),
    )
    counts = m.groupBy("request_id").agg(F.count("*").cast("int").alias("ordinal"))
    sheets = (
        requests.select("request_id", F.col("sample_sheet_path").alias("src_path"))
        .join(counts, "request_id")
        .join(dest, "request_id")
        .select(
            "request_id",
            "ordinal",
            F.lit("sheet").alias("kind"),
            "src_path",
            base_name("src_path").alias("dest_name"),
            "archive_path",
            F.lit(False).alias("read_only"),
        )
    )
    plan = fastq.unionByName(sheets)
    return plan.withColumn("dest_path", F.concat(F.col("archive_path"), F.lit("/"), F.col("dest_name")))
