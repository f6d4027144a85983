"""Archiving straight from a disk, without a crawl of everything on it.

Only what the requests name is looked at: the header and size of each possible
member, the sample sheets and the archive folders, all as they are now.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.operators.readsets import candidate_member_paths
from lanevault.operators.verdicts import VERDICT_COLUMNS
from lanevault.plans.archive import archive_lanes
from lanevault.plans.estate import Estate
from lanevault.sources.files import local_path, read_heads, stat_paths


def present_estate(requests: DataFrame, machine_types: DataFrame, storage_root: str, out_dir: str) -> Estate:
    """The estate as far as ``requests`` name it, read from ``storage_root`` now and saved under ``out_dir``."""
    spark = requests.sparkSession
    estate = Estate(spark, out_dir, machine_types=machine_types, requests=requests)
    members = stat_paths(candidate_member_paths(requests).select("path").distinct(), storage_root)
    heads = read_heads(members.where("exists AND NOT is_dir"), storage_root)
    heads.write.parquet(f"{out_dir}/fastq_heads.parquet")
    found = stat_paths(estate.request_paths, storage_root).where("exists").drop("exists")
    found = found.withColumns({"listed_at": F.current_timestamp(), "crawler": F.lit("present")})
    found.write.parquet(f"{out_dir}/fs_entries.parquet")
    return estate


def archive_from_disk(requests: DataFrame, machine_types: DataFrame, storage_root: str, out_dir: str) -> DataFrame:
    """Decide every request on the files as they are, copy accepted lanes and report each new folder.

    Adds to the outcome of ``archive_lanes`` the number of ``files`` in the new
    archive folder and its ``manifest_text``, both read back from the disk.
    """
    outcomes = archive_lanes(present_estate(requests, machine_types, storage_root, out_dir), storage_root, out_dir)

    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            files, texts = [], []
            for path in batch["archive_path"]:
                folder = local_path(storage_root, path)
                files.append(len(os.listdir(folder)))
                with open(os.path.join(folder, f"{os.path.basename(path)}.md5"), encoding="utf-8", newline="") as file:
                    texts.append(file.read())
            yield batch.assign(files=files, manifest_text=texts)

    new = outcomes.where("accepted").select("request_id", "archive_path")
    new = new.mapInPandas(read_back, "request_id long, archive_path string, files long, manifest_text string")
    new.write.parquet(f"{out_dir}/folders")
    folders = requests.sparkSession.read.parquet(f"{out_dir}/folders").drop("archive_path")
    return outcomes.join(folders, "request_id", "left").select(*VERDICT_COLUMNS, "files", "manifest_text")
