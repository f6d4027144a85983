"""Replaces damaged and missing archive files by sources that still have the listed checksum."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanevault.functions.text import base_name, parent_path
from lanevault.plans.crawl import crawl_listing
from lanevault.plans.folders import READ_ONLY_MODE, copy_tasks, copy_with_md5
from lanevault.plans.restore import read_manifest
from lanevault.sources.blocks import differing_blocks
from lanevault.sources.files import checksum_files, local_path

#: Smallest unit in which damage is counted.
BLOCK_BYTES = 4096


def listed_files(folders: DataFrame, storage_root: str = "") -> DataFrame:
    """``archive_path, name, md5, problem``: a row per manifest line, or one with ``no_manifest`` or ``bad_manifest``.

    A manifest is also bad if it names a file twice, itself or something outside its folder.
    """

    def lines(folder: str) -> list[tuple]:
        own = f"{os.path.basename(folder)}.md5"
        path = os.path.join(local_path(storage_root, folder), own)
        if not os.path.isfile(path):
            return [(folder, None, None, "no_manifest")]
        found = read_manifest(path) or []
        names = [name for name, _ in found]
        if not found or len(set(names)) < len(names) or any(name in (own, ".", "..") or "/" in name for name in names):
            return [(folder, None, None, "bad_manifest")]
        return [(folder, name, md5, None) for name, md5 in found]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder in batch["archive_path"]:
                yield pd.DataFrame(lines(folder), columns=["archive_path", "name", "md5", "problem"])

    spread = folders.select("archive_path").distinct().repartition(copy_tasks(folders.sparkSession), "archive_path")
    return spread.mapInPandas(run, "archive_path string, name string, md5 string, problem string")


def _replace(source: str, target: str, md5: str) -> str | None:
    """Put a complete copy of ``source`` in the place of ``target``; returns why it did not."""
    part = os.path.join(os.path.dirname(target), f".{uuid.uuid4().hex}.part")
    try:
        found, _ = copy_with_md5(source, part)
        if found != md5:
            return "source_changed"
        os.chmod(part, READ_ONLY_MODE)
        os.replace(part, target)
    except OSError as exc:
        return type(exc).__name__
    finally:
        if os.path.lexists(part):
            os.unlink(part)
    return None


def repair_archives(spark: SparkSession, storage_root: str, out_dir: str) -> DataFrame:
    """Check every archived file against its manifest and repair what a source under ``/seq/`` still has.

    One row per manifest line with its ``status``: ``intact``, ``repaired`` or ``lost``. A
    repaired file is a read-only copy of ``source_path``; ``bad_blocks`` and
    ``first_bad_block`` say where the old one differed from it. Folders without a
    usable manifest have one row and are left alone, as are manifests and sources. Sources are
    only read if something is damaged. All findings are saved under ``out_dir`` before
    the first file is replaced.
    """

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    files = crawl_listing(spark, ["/seq", "/archive"], f"{out_dir}/listing", storage_root).where("NOT is_dir")
    archived = files.where(F.col("path").rlike(r"^/archive/[^/]+/[^/]+\z")).select(parent_path("path").alias("archive_path"))
    listed = saved(listed_files(archived, storage_root), "listed")
    path = F.concat("archive_path", F.lit("/"), "name")
    wanted = listed.where("problem IS NULL").select(path.alias("path"), F.col("md5").alias("listed_md5"))
    present = checksum_files(wanted.join(files, "path", "left_semi"), storage_root).select("path", F.col("md5").alias("found_md5"), F.col("size_bytes").alias("found_bytes"))
    checked = saved(wanted.join(present, "path", "left"), "checked")
    damaged = checked.where("NOT listed_md5 <=> found_md5")

    sources = files.where(F.col("path").startswith("/seq/")) if not damaged.isEmpty() else files.limit(0)
    sums = saved(checksum_files(sources.select("path"), storage_root).where("md5 IS NOT NULL"), "sources")
    best = sums.groupBy(F.col("md5").alias("listed_md5")).agg(F.min(F.struct("path", "size_bytes")).alias("source"))
    pairs = damaged.join(best, "listed_md5").select("path", "listed_md5", "found_bytes", F.col("source.path").alias("source_path"), F.col("source.size_bytes").alias("source_bytes"))
    pairs = saved(pairs, "pairs")
    differences = saved(differing_blocks(pairs, storage_root, BLOCK_BYTES), "differences")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                error = _replace(local_path(storage_root, row.source_path), local_path(storage_root, row.path), row.listed_md5)
                yield pd.DataFrame([(row.path, error)], columns=["path", "repair_error"])

    spread = pairs.select("path", "source_path", "listed_md5").repartition(copy_tasks(spark), "path")
    repaired = saved(spread.mapInPandas(run, "path string, repair_error string"), "repaired").where("repair_error IS NULL")
    repaired = repaired.join(pairs, "path").join(differences, "path").select("path", "source_path", "bad_blocks", "first_bad_block")
    status = F.when(F.col("listed_md5") == F.col("found_md5"), "intact").when(F.col("source_path").isNotNull(), "repaired").otherwise("lost")
    found = checked.join(repaired, "path", "left").select(
        parent_path("path").alias("archive_path"), base_name("path").alias("name"), status.alias("status"), "source_path", "bad_blocks", "first_bad_block"
    )
    problems = listed.where("problem IS NOT NULL").select("archive_path", "name", F.col("problem").alias("status"))
    return found.unionByName(problems, allowMissingColumns=True)
