"""Restores archive folders, each as a whole and only if it agrees with its manifest."""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from lanevault.plans.folders import copy_tasks, copy_with_md5, publish_folder
from lanevault.sources.files import local_path, md5_of_file

RESTORED = "archive_path string, restored boolean, reason string, files long, total_bytes long, unverified long"
MANIFEST_LINE = re.compile(r"([^\n]+)\t([0-9a-f]{32})")


def read_manifest(path: str) -> list[tuple[str, str]] | None:
    """The names and digests that a manifest lists; None if it has no line or one of another form."""
    with open(path, "rb") as file:
        content = file.read()
    try:
        lines = content.decode("utf-8").removesuffix("\n").split("\n")
    except UnicodeDecodeError:
        return None
    found = [MANIFEST_LINE.fullmatch(line) for line in lines]
    return [match.groups() for match in found] if all(found) else None


def _same_files(one: str, other: str) -> bool:
    names = sorted(os.listdir(one))
    return names == sorted(os.listdir(other)) and all(
        md5_of_file(os.path.join(one, name)) == md5_of_file(os.path.join(other, name)) for name in names
    )


def restore_folder(folder: str, target: str) -> tuple[str | None, int, int, int]:
    """Copy ``folder`` to ``target`` if it is intact: ``(reason, files, total_bytes, unverified)``."""
    manifest = f"{os.path.basename(folder)}.md5"
    names = {entry.name for entry in os.scandir(folder) if entry.is_file()} if os.path.isdir(folder) else set()
    if manifest not in names:
        return "no_manifest", 0, 0, 0
    listed = read_manifest(os.path.join(folder, manifest))
    if listed is None:
        return "bad_manifest", 0, 0, 0
    if any(name not in names for name, _ in listed):
        return "missing_file", 0, 0, 0
    os.makedirs(os.path.dirname(target), exist_ok=True)
    staging = os.path.join(os.path.dirname(target), f".{os.path.basename(target)}.{uuid.uuid4().hex}")
    os.mkdir(staging)
    try:
        copied = {name: copy_with_md5(os.path.join(folder, name), os.path.join(staging, name)) for name in names - {manifest}}
        own = {manifest: md5_of_file(os.path.join(folder, manifest))}
        if any((copied | own)[name][0] != digest for name, digest in listed):
            return "checksum_mismatch", 0, 0, 0
        try:
            publish_folder(staging, target)
        except FileExistsError:  # restored before, perhaps by a lost attempt of this task
            if not _same_files(staging, target):
                return "target_exists", 0, 0, 0
    finally:
        shutil.rmtree(staging, ignore_errors=True)
    return None, len(copied), sum(size for _, size in copied.values()), len(copied.keys() - dict(listed).keys())


def restore_archives(folders: DataFrame, storage_root: str, target: str, out_table: str) -> DataFrame:
    """Restore each ``archive_path`` into a folder of its name in ``target``; the archive is only read.

    ``reason`` says why a folder was refused: ``no_manifest``, ``bad_manifest``,
    ``missing_file``, ``checksum_mismatch``, or ``target_exists`` if the target holds
    other files. The rows are saved at ``out_table``, so every folder is copied once.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["archive_path"]:
                reason, *counts = restore_folder(local_path(storage_root, path), os.path.join(target, os.path.basename(path)))
                columns = ["archive_path", "restored", "reason", "files", "total_bytes", "unverified"]
                yield pd.DataFrame([(path, reason is None, reason, *counts)], columns=columns)

    spark = folders.sparkSession
    spread = folders.select("archive_path").distinct().repartition(copy_tasks(spark), "archive_path")
    spread.mapInPandas(run, RESTORED).write.parquet(out_table)
    return spark.read.parquet(out_table)
