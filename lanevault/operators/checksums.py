"""MD5 digests of captured file bodies and verification of archive manifests.

A manifest ``/archive/F/F.md5`` holds one ``name<TAB>md5`` line per archived
read file. Verification compares each line with the digest of the captured
copy in the same folder and reports files the manifest does not list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.functions.text import base_name, parent_path

MANIFEST_PATTERN = "^/archive/([^/]+)/\\1\\.md5\\z"


def file_checksums(small_files: DataFrame) -> DataFrame:
    """``path, md5, size_bytes`` of every captured body, bytes exactly as stored."""
    return small_files.select("path", F.md5("content").alias("md5"), F.octet_length("content").cast("bigint").alias("size_bytes"))


def verify_archive_manifests(small_files: DataFrame) -> DataFrame:
    """One row per manifest line and per unlisted file of a manifest's folder."""
    sums = file_checksums(small_files).select("path", "md5")
    manifests = small_files.where(F.col("path").rlike(MANIFEST_PATTERN)).select(
        F.col("path").alias("manifest_path"),
        parent_path("path").alias("archive_path"),
        F.split(F.col("content").cast("string"), "\n").alias("__lines"),
    )
    # An empty last line (the text ends with a newline) is not a manifest line.
    trimmed = F.when(
        F.element_at("__lines", -1) == "", F.slice("__lines", F.lit(1), F.size("__lines") - 1)
    ).otherwise(F.col("__lines"))
    lines = manifests.select("manifest_path", "archive_path", F.explode(trimmed).alias("line"))
    parts = F.split("line", "\t")
    good = F.is_valid_utf8("line") & (F.size(parts) == 2) & (F.length(F.get(parts, 0)) > 0) & (F.length(F.get(parts, 1)) > 0)
    lines = lines.select(
        "manifest_path",
        "archive_path",
        F.when(good, F.get(parts, 0)).alias("name"),
        F.when(good, F.get(parts, 1)).alias("listed_md5"),
        good.alias("well_formed"),
    )
    actual = sums.select(F.col("path").alias("__p"), F.col("md5").alias("actual_md5"))
    listed = lines.join(actual, F.concat("archive_path", F.lit("/"), "name") == F.col("__p"), "left")
    status = (
        F.when(~F.col("well_formed"), F.lit("bad_line"))
        .when(F.col("actual_md5").isNull(), F.lit("not_captured"))
        .when(F.col("actual_md5") == F.col("listed_md5"), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    listed = listed.select("archive_path", "name", "listed_md5", "actual_md5", status.alias("status"))
    folder_files = sums.select(
        parent_path("path").alias("archive_path"), base_name("path").alias("name"), F.col("md5").alias("actual_md5"), "path"
    ).join(manifests.select("archive_path", "manifest_path"), "archive_path")
    names = lines.where(F.col("well_formed")).select("archive_path", "name").distinct()
    unlisted = (
        folder_files.where(F.col("path") != F.col("manifest_path"))
        .join(names, ["archive_path", "name"], "left_anti")
        .select("archive_path", "name", F.lit(None).cast("string").alias("listed_md5"), "actual_md5", F.lit("unlisted").alias("status"))
    )
    return listed.unionByName(unlisted)
