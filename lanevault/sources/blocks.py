"""Digests of very large files, worked out block by block in many tasks.

A file's blocks are the leaves of a hash tree. Two copies are equal if the trees'
roots are; if not, the leaves name the blocks that differ, and only those need
copying again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.sources.files import CHUNK_BYTES, local_path

BLOCK_BYTES = 64 * 1024 * 1024
#: Digests hashed together at each level of the tree.
BRANCHES = 1024


def _digest(path: str, start: int, length: int) -> str:
    digest = hashlib.sha256()
    with open(path, "rb") as file:
        file.seek(start)
        while length > 0 and (part := file.read(min(length, CHUNK_BYTES))):
            digest.update(part)
            length -= len(part)
    return digest.hexdigest()


def block_digests(files: DataFrame, storage_root: str = "", block_bytes: int = BLOCK_BYTES, tasks: int | None = None) -> DataFrame:
    """``path, block, sha256, block_error`` for every block of ``files(path, size_bytes)``; an empty file has one, block 0.

    Each block is read by itself, so all cores can share one large file.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                found = error = None
                try:
                    found = _digest(local_path(storage_root, row.path), row.block * block_bytes, block_bytes)
                except OSError as exc:
                    error = type(exc).__name__
                yield pd.DataFrame([(row.path, row.block, found, error)], columns=["path", "block", "sha256", "block_error"])

    last = F.greatest(F.lit(0), F.ceil(F.col("size_bytes") / block_bytes) - 1)
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias("block"))
    spread = blocks.repartition(tasks or 4 * files.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(run, "path string, block long, sha256 string, block_error string")


def tree_digests(blocks: DataFrame) -> DataFrame:
    """``path, blocks, tree_sha256``: the root over each file's block digests; null if a block could not be read."""
    nodes = blocks.select("path", F.col("block").alias("place"), "sha256", F.lit(1).cast("long").alias("blocks"))
    for _ in range(3):  # enough for 2^30 blocks
        ordered = F.transform(F.array_sort(F.collect_list(F.struct("place", "sha256"))), lambda node: node["sha256"])
        whole = F.bool_and(F.col("sha256").isNotNull())
        digest = F.when(whole, F.sha2(F.array_join(ordered, ""), 256)).alias("sha256")
        nodes = nodes.groupBy("path", F.floor(F.col("place") / BRANCHES).alias("place")).agg(digest, F.sum("blocks").alias("blocks"))
    return nodes.select("path", "blocks", F.col("sha256").alias("tree_sha256"))


def _compare(old: str, new: str, start: int, length: int, block_bytes: int) -> list[int]:
    """Numbers of the blocks between ``start`` and ``start + length`` in which two files differ; a missing file is empty."""
    parts = []
    for path in (old, new):
        try:
            with open(path, "rb") as file:
                file.seek(start)
                parts.append(file.read(length))
        except FileNotFoundError:
            parts.append(b"")
    one, other = parts
    blocks = range(0, max(len(one), len(other)), block_bytes)
    return [(start + at) // block_bytes for at in blocks if one[at : at + block_bytes] != other[at : at + block_bytes]]


def differing_blocks(pairs: DataFrame, storage_root: str = "", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path, bad_blocks, first_bad_block``: where ``path`` differs from ``source_path``, also in length.

    ``pairs`` also holds the sizes ``found_bytes``, null for a missing file, and ``source_bytes``.
    A file is compared in stretches by many tasks, each of which reads both copies once.
    """
    stretch = max(1, CHUNK_BYTES // block_bytes) * block_bytes

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                old, new = local_path(storage_root, row.path), local_path(storage_root, row.source_path)
                found = _compare(old, new, row.stretch * stretch, stretch, block_bytes)
                yield pd.DataFrame({"path": [row.path], "bad": [len(found)], "first": pd.array([min(found, default=None)], "Int64")})

    last = F.floor(F.greatest(F.coalesce("found_bytes", F.lit(0)), "source_bytes") / stretch)
    parts = pairs.select("path", "source_path", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("stretch"))
    spread = parts.repartition(4 * pairs.sparkSession.sparkContext.defaultParallelism)
    compared = spread.mapInPandas(run, "path string, bad long, first long")
    return compared.groupBy("path").agg(F.sum("bad").alias("bad_blocks"), F.min("first").alias("first_bad_block"))
