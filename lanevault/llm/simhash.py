"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

A document's fingerprint holds the majority vote of its shingles' hashes, bit
by bit. Documents whose fingerprints differ in at most ``RADIUS`` bits are
linked, and linked documents form groups.

Every bit position belongs to one of the seven non-zero classes of
three-bit vectors; table ``v`` keeps the positions whose class has an odd
number of bits in common with ``v``. Any two positions leave a vector ``v``
that is even on both, so each pair of fingerprints within two bits agrees on
all kept positions of some table and meets there: none is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanevault.config import shared_dir
from lanevault.operators.components import connected_components
from lanevault.llm.words import ASCII_LOWER, per_text, words_of

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: Buckets with more fingerprints than this are divided again by the bits their table leaves out.
CROWDED = 1000
#: Shingles voted on at once, which bounds the memory a very long text needs.
VOTES = 1 << 18


def fingerprint(text: str) -> int:
    """The SimHash of a text's lower-cased three-word shingles, as a signed 64-bit number; 0 without words."""
    words = words_of(text.translate(ASCII_LOWER))
    if not words:
        return 0
    joined = " ".join(words).encode()
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" ")), len(joined))
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(SHINGLE_WORDS, len(words))
    starts, ends = starts[: len(starts) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), VOTES):
        hashes = [digest(joined[s:e], SEED) for s, e in zip(starts[k : k + VOTES], ends[k : k + VOTES])]
        votes = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(votes, axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(starts)).view(np.int64)[0])


def _described(docs: DataFrame, describe: Callable[[str], tuple], columns: dict[str, pa.DataType]) -> DataFrame:
    """``doc_id`` and what ``describe`` makes of the text, for each row of ``docs(doc_id, text)``; a null text is empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = pa.string() if kind == "string" else pa.int64()
    run = per_text(describe, pa.schema([("doc_id", id_type), *columns.items()]))
    kinds = [f"{name} {'string' if column == pa.string() else 'long'}" for name, column in columns.items()]
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join([f"doc_id {kind}", *kinds]))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` for each row of ``docs(doc_id, text)``; a null text has no words."""
    return _described(docs, lambda text: (fingerprint(text),), {"fingerprint": pa.int64()})


def covering_masks(positions: list[int]) -> list[int]:
    """Seven bit masks over ``positions`` such that any two positions are both absent from one mask."""
    masks = []
    for v in range(1, 8):
        kept = (p for n, p in enumerate(positions) if ((n % 7 + 1) & v).bit_count() % 2)
        mask = sum(1 << p for p in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _buckets(fingerprint: Column, masks: list[int]) -> Column:
    return F.array(*[F.struct(F.lit(n).alias("part"), fingerprint.bitwiseAND(F.lit(m)).alias("bits")) for n, m in enumerate(masks)])


def close_pairs(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``(a, b)`` with ``a < b`` for all distinct fingerprints that differ in at most two bits.

    A crowded bucket is divided by a second set of masks over the positions
    that its table leaves out, which again keeps every such pair together. Two
    levels fix at least 50 of the 64 bits, so no bucket outgrows memory.
    """
    masks = covering_masks(list(range(64)))
    placed = prints.select("fingerprint", F.explode(_buckets(F.col("fingerprint"), masks)).alias("first"))
    placed = placed.select("fingerprint", F.col("first.part").alias("part"), F.col("first.bits").alias("bits"))
    sizes = placed.groupBy("part", "bits").count().where("count > 1")
    placed = placed.join(sizes, ["part", "bits"])
    again = F.lit(None)
    for n, mask in enumerate(masks):
        rest = covering_masks([p for p in range(64) if not mask >> p & 1])
        again = F.when(F.col("part") == n, _buckets(F.col("fingerprint"), rest)).otherwise(again)
    whole = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).cast("long").alias("bits")))
    keys = F.explode(F.when(F.col("count") > crowded, again).otherwise(whole)).alias("second")
    placed = placed.select("part", "bits", keys, "fingerprint")
    left = placed.withColumnRenamed("fingerprint", "a")
    right = placed.withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS
    return left.join(right, ["part", "bits", "second"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def _with_component(prints: DataFrame) -> DataFrame:
    """``prints``, one row per ``fingerprint``, with the ``component`` that all fingerprints of a group share."""
    linked = connected_components(close_pairs(prints)).withColumnRenamed("node", "fingerprint")
    return prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: each document's fingerprint and the least doc_id of its group.

    Documents with equal fingerprints are in one group, texts without words
    (null and empty ones) among them. Rows that repeat a doc_id are kept as
    they are; a null doc_id is never a group's id unless all are null.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs).checkpoint()
    prints = _with_component(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = prints.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = prints.join(groups, "component").select("fingerprint", "component_id")
    return marked.join(grouped, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the least doc_id, null being the greatest.

    Rows are told apart by doc_id and text together, so different texts stay even
    if they share a doc_id or have none.
    """
    shared_dir(docs.sparkSession)
    columns = {"fingerprint": pa.int64(), "text_sha256": pa.string()}
    marked = _described(docs, lambda text: (fingerprint(text), hashlib.sha256(text.encode()).hexdigest()), columns).checkpoint()
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_sha256")
    prints = _with_component(marked.groupBy("fingerprint").agg(F.min(row).alias("first")))
    first = prints.groupBy("component").agg(F.min("first").alias("first"))
    first = first.select(F.col("first.doc_id").alias("first_id"), F.col("first.text_sha256").alias("first_sha256"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    named = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), "doc_id", digest)
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_sha256") == F.col("first_sha256"))
    return named.join(first, same, "left_semi").dropDuplicates(["doc_id", "text_sha256"]).select("row.*")


def hex_digits(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")
