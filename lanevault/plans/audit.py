"""Checks archived files on disk against their manifests and their sources."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.functions.text import base_name, parent_path
from lanevault.operators.estate import archived_sources
from lanevault.plans.crawl import crawl_listing
from lanevault.plans.restore import read_manifest
from lanevault.sources.blocks import BLOCK_BYTES, block_digests, tree_digests
from lanevault.sources.files import checksum_files, local_path
from lanevault.sources.machine_types import MachineTypes


def manifest_lines(folders: DataFrame, storage_root: str = "") -> DataFrame:
    """``archive_path, name, listed_md5`` of every manifest in the folders; a broken or missing manifest lists nothing."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder in batch["archive_path"]:
                try:
                    lines = read_manifest(os.path.join(local_path(storage_root, folder), f"{os.path.basename(folder)}.md5"))
                except OSError:
                    continue
                yield pd.DataFrame([(folder, *line) for line in lines or []], columns=["archive_path", "name", "listed_md5"])

    return folders.select("archive_path").distinct().mapInPandas(run, "archive_path string, name string, listed_md5 string")


def audit_archives(machine_types: DataFrame, storage_root: str, out_dir: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per archived file on the disk, read anew.

    ``md5`` is that of the whole file and ``listed_md5`` the manifest's;
    ``tree_sha256`` is the root over its ``blocks`` blocks. Where the source is
    still there, ``damaged_blocks`` names the blocks that differ from it, those of
    the longer file included. ``state`` is the first that applies: ``unreadable``,
    ``checksum_mismatch``, ``differs_from_source``, ``unlisted`` (such as sample
    sheets) or ``intact``. Tables are saved under ``out_dir``, so that each file is read once for its
    MD5 and once for its blocks.
    """
    spark = machine_types.sparkSession
    listing = crawl_listing(spark, ["/seq", "/archive"], f"{out_dir}/listing", storage_root, "audit")
    copies = archived_sources(listing, MachineTypes.of(machine_types)).withColumnRenamed("archive_file", "path")
    copies.write.parquet(f"{out_dir}/copies")
    copies = spark.read.parquet(f"{out_dir}/copies")
    checksum_files(copies.select("path"), storage_root).write.parquet(f"{out_dir}/checksums")
    sources = copies.where("source_path IS NOT NULL").select(F.col("source_path").alias("path"), F.col("source_bytes").alias("size_bytes"))
    files = copies.select("path", F.col("archive_bytes").alias("size_bytes")).union(sources).distinct()
    block_digests(files, storage_root, block_bytes).write.parquet(f"{out_dir}/blocks")

    blocks = spark.read.parquet(f"{out_dir}/blocks")
    pairs = copies.where("source_path IS NOT NULL").select("path", "source_path")
    own = pairs.join(blocks, "path").select("path", "block", F.col("sha256").alias("own"))
    original = pairs.join(blocks.withColumnRenamed("path", "source_path"), "source_path").select("path", "block", F.col("sha256").alias("original"))
    differing = own.join(original, ["path", "block"], "full").where("NOT own <=> original")
    damaged = differing.groupBy("path").agg(F.array_sort(F.collect_list("block")).alias("damaged_blocks"))

    listed = manifest_lines(copies.select(parent_path("path").alias("archive_path")), storage_root)
    listed = listed.groupBy(F.concat("archive_path", F.lit("/"), "name").alias("path")).agg(F.min("listed_md5").alias("listed_md5"))
    found = copies.join(spark.read.parquet(f"{out_dir}/checksums"), "path").join(tree_digests(blocks), "path")
    found = found.join(damaged, "path", "left").join(listed, "path", "left")
    state = (
        F.when(F.col("md5").isNull() | F.col("tree_sha256").isNull(), "unreadable")
        .when(F.col("md5") != F.col("listed_md5"), "checksum_mismatch")
        .when(F.col("damaged_blocks").isNotNull(), "differs_from_source")
        .when(F.col("listed_md5").isNull(), "unlisted")
        .otherwise("intact")
    )
    columns = ["size_bytes", "md5", "listed_md5", "blocks", "tree_sha256", "source_path", "damaged_blocks", state.alias("state")]
    return found.select(parent_path("path").alias("archive_path"), base_name("path").alias("name"), *columns)
