"""Finds and removes long byte strings that occur more than once in a corpus.

Sorting every suffix of a corpus would multiply its size, so only suffixes that
can matter are sorted. Every window of ``length`` bytes has an anchor: the
string of a quarter of its length in it with the least hash. Equal windows have equal
anchors at the same place, so only texts around anchors that recur are compared:

1. Anchors whose whole surroundings recur are repeated as they stand.
2. For the others, the bytes after and before each anchor are put in suffix
   order, which gives for each anchor the longest strings it shares.
3. Where very many different surroundings meet at one anchor, their windows
   are counted by hash instead, which no single task has to hold.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from lanevault.config import shared_dir
from lanevault.llm.suffix_sort import common_bytes, suffix_order

#: Bytes of the shortest string that counts as repeated, unless another length is asked for.
LENGTH = 400
#: Different surroundings of one anchor that one task compares.
CROWDED = 20_000
#: Texts handled at once.
TEXTS = 500
#: Bytes of a text searched for anchors at once.
STRETCH = 1 << 20

_random = np.random.default_rng(7)
_BYTE_VALUES = _random.integers(0, 1 << 64, 256, np.uint64)
_PLACE = np.uint64(STRETCH - 1)
_FACTOR = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(STRETCH, _FACTOR, np.uint64))
_INVERSE = np.cumprod(np.full(STRETCH, pow(_FACTOR, -1, 1 << 64), np.uint64))


def _reach(length: int) -> int:
    """How many bytes a window may have before its anchor."""
    return length - length // 4


def anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all windows in ``text``, in ascending order of position.

    Between equal hashes the first one in the window counts.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    gram = length // 4
    for start in range(0, len(text) - length + 1, STRETCH - length):
        part = np.frombuffer(text, np.uint8, min(STRETCH - 1, len(text) - start), start)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[part] * _POWERS[: len(part)])])
        hashes = (sums[gram:] - sums[:-gram]) * _INVERSE[: len(part) - gram + 1]
        # the upper bits decide, the lower ones hold the position: the least number is the first least hash
        ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        places = np.unique(_least_of_each_window(ranked, _reach(length) + 1) & _PLACE).astype(np.int64)
        found.append((places + start, hashes[places].view(np.int64)))
    places, values = map(np.concatenate, zip(*found))
    places, kept = np.unique(places, return_index=True)
    return places, values[kept]


def _least_of_each_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minima of all ``width`` neighbouring values, each from the minima to both sides of a block border."""
    blocks = -(-len(values) // width)
    grid = np.full(blocks * width, np.iinfo(np.uint64).max)
    grid[: len(values)] = values
    grid = grid.reshape(blocks, width)
    up_to = np.minimum.accumulate(grid, axis=1).ravel()
    onwards = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(values) - width + 1
    return np.minimum(onwards[:windows], up_to[width - 1 : width - 1 + windows])


def _surroundings(text: bytes, at: int, length: int) -> tuple[bytes, bytes]:
    """The bytes before an anchor, nearest first, and those from it on: all that its windows can reach."""
    return text[max(0, at - _reach(length)) : at][::-1], text[at : at + length]


def shared_stretches(before: list[bytes], after: list[bytes], length: int = LENGTH) -> set[tuple[int, int, int]]:
    """``(item, a, b)`` where ``a`` bytes before and ``b`` bytes after an item's anchor recur at another item's.

    Items meet in the order of how many bytes they share before the anchor, most
    first. When two groups meet, each item of the smaller one is placed among the
    other's in suffix order, and only its two neighbours there can share more
    after the anchor than any item known before. All stretches of at least
    ``length`` bytes are covered by those returned.
    """
    rank_of = {item: rank for rank, item in enumerate(suffix_order(after))}
    item_at = {rank: item for item, rank in rank_of.items()}
    order = suffix_order(before)
    meetings = sorted(((common_bytes(before[x], before[y]), n) for n, (x, y) in enumerate(zip(order, order[1:]))), reverse=True)
    group_of = list(range(len(order)))
    groups = {n: [rank_of[item]] for n, item in enumerate(order)}
    found = set()

    def find(n: int) -> int:
        while group_of[n] != n:
            group_of[n] = n = group_of[group_of[n]]
        return n

    for a, n in meetings:
        small, large = sorted((find(n), find(n + 1)), key=lambda group: len(groups[group]))
        others = groups[large]
        for rank in groups[small]:
            place = bisect_left(others, rank)
            for neighbour in others[max(0, place - 1) : place + 1]:
                x, y = item_at[rank], item_at[neighbour]
                b = common_bytes(after[x], after[y])
                if a + b >= length:
                    found |= {(x, a, b), (y, a, b)}
        for rank in groups.pop(small):
            insort(others, rank)
        group_of[small] = large
    return found


def _some_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what becomes Python objects at once."""
    for batch in batches:
        for first in range(0, batch.num_rows, TEXTS):
            yield batch.slice(first, TEXTS)
    pa.default_memory_pool().release_unused()  # else the idle worker keeps what the largest batch took


def _find_anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each text's anchors; those with equal hash and surroundings share a row."""
    for batch in _some_rows(batches):
        texts = batch.column(1)
        rows, hashes, around, places = [], [], [], []
        for row in np.flatnonzero(np.asarray(pc.binary_length(texts)) >= length).tolist():
            text = texts[row].as_py()
            alike: dict[tuple[int, int], list[int]] = {}
            for at, value in zip(*(found.tolist() for found in anchors(text, length))):
                left = min(at, _reach(length))
                digest = xxhash.xxh3_64_intdigest(text[at - left : at + length], left)
                alike.setdefault((value, digest - (1 << 63)), []).append(at)
            rows += [row] * len(alike)
            hashes += [key[0] for key in alike]
            around += [key[1] for key in alike]
            places += alike.values()
        columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(hashes, pa.int64()), pa.array(around, pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(places, pa.list_(pa.int32()))], names=["doc", "anchor", "around", "places"])


def _cut_surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in _some_rows(batches):
        rows, found = [], []
        texts = batch.column(1).field("text").cast(pa.binary())
        for row, (text, wanted) in enumerate(zip(texts.to_pylist(), batch.column(2).to_pylist())):
            rows += [row] * len(wanted)
            found += [(x["anchor"], x["at"], x["alone"], *_surroundings(text, x["at"], length)) for x in wanted]
        kinds = (pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.binary())
        columns = [pa.array(values, kind) for values, kind in zip(list(zip(*found)) or [()] * 5, kinds)]
        doc = batch.column(0).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([doc, *columns], names=["doc", "anchor", "at", "alone", "before", "after"])


def _compare_surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Stretches shared within each anchor's rows, which follow one another."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda row: row["anchor"]):
        items = list(group)
        found = [
            {"doc": items[n]["doc"], "start": items[n]["at"] - a, "stop": items[n]["at"] + b}
            for n, a, b in shared_stretches([x["before"] for x in items], [x["after"] for x in items], length)
            if items[n]["alone"]
        ]
        yield from pa.Table.from_pylist(found).to_batches() if found else ()


def _hash_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A 128-bit digest of every window around each anchor."""
    for batch in batches:
        for row in batch.to_pylist():
            text = row["before"][::-1] + row["after"]
            first = row["at"] - len(row["before"])
            digests = [xxhash.xxh3_128_digest(text[k : k + length]) for k in range(len(text) - length + 1)]
            found = {"doc": [row["doc"]] * len(digests), "window": digests, "start": list(range(first, first + len(digests)))}
            yield pa.RecordBatch.from_pydict(found)


def _body(text: str) -> Column:
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def repeated_stretches(texts: DataFrame, crowded: int = CROWDED, length: int = LENGTH) -> DataFrame:
    """``(doc, start, stop)``: byte ranges that together cover all repeated windows of ``length`` bytes in ``texts(doc, row)``.

    ``row`` is a struct with the field ``text``. It is shuffled whole, so that the caller can join
    the result to the same rows without another shuffle of the texts.
    """
    doc = f"doc {texts.schema['doc'].dataType.simpleString()}"
    found = texts.select("doc", _body("row.text").alias("body")).mapInArrow(partial(_find_anchors, length=length), f"{doc}, anchor long, around long, places array<int>")
    size = F.sum(F.size("places")).alias("n")
    recurring = found.groupBy("anchor").agg(size).where("n > 1").select("anchor")
    found = found.join(recurring, "anchor").checkpoint()

    alike = found.groupBy("anchor", "around").agg(size, F.min(F.struct("doc", F.col("places")[0].alias("at"))).alias("sample"))
    whole = found.join(alike.where("n > 1").select("anchor", "around"), ["anchor", "around"], "left_semi")
    whole = whole.select("doc", F.explode("places").alias("at"))
    whole = whole.select("doc", F.greatest(F.lit(0), F.col("at") - _reach(length)).alias("start"), (F.col("at") + length).alias("stop"))

    meeting = alike.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    samples = alike.join(meeting, "anchor")
    samples = samples.select("sample.doc", "sample.at", "anchor", "kinds", (F.col("n") == 1).alias("alone")).checkpoint()

    def surroundings(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy("doc").agg(F.collect_list(F.struct("at", "anchor", "alone")).alias("wanted"))
        cut = f"{doc}, anchor long, at int, alone boolean, before binary, after binary"
        return texts.join(wanted, "doc").select("doc", "row", "wanted").mapInArrow(partial(_cut_surroundings, length=length), cut)

    few = surroundings(samples.where(F.col("kinds") <= crowded)).repartition("anchor").sortWithinPartitions("anchor")
    stretches = whole.union(few.mapInArrow(partial(_compare_surroundings, length=length), f"{doc}, start long, stop long"))
    many = samples.where(F.col("kinds") > crowded)
    if not many.isEmpty():
        windows = surroundings(many).mapInArrow(partial(_hash_windows, length=length), f"{doc}, window binary, start long")
        place = F.struct("doc", "start")
        twice = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
        repeated = windows.join(twice, "window", "left_semi")
        stretches = stretches.union(repeated.select("doc", "start", (F.col("start") + length).alias("stop")))
    return stretches


def _without(body: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple[bytes, int]:
    """``body`` without the given ranges, and the number of gaps that leaves."""
    steps = np.zeros(len(body) + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(stops, len(body)), -1)
    covered = np.cumsum(steps[:-1]) > 0
    gaps = np.count_nonzero(covered[1:] & ~covered[:-1]) + int(covered[:1].any())
    return np.frombuffer(body, np.uint8)[~covered].tobytes(), gaps


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the ranges leave of each text, null if there are none, and the number of gaps."""
    for batch in _some_rows(batches):
        found = []
        for text, ranges in zip(batch.column(0).field("text").cast(pa.binary()), batch.column(1)):
            bounds = (ranges.values.field(name).to_numpy() for name in ("start", "stop")) if ranges.is_valid else None
            found.append((None, 0) if bounds is None else _without(text.as_py(), *bounds))
        columns = [pa.array(values, kind) for values, kind in zip(zip(*found), (pa.binary(), pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["row", "kept", "n_spans"])


def remove_repeats(docs: DataFrame, crowded: int = CROWDED, length: int = LENGTH) -> DataFrame:
    """``docs`` with the struct ``repeats``: ``kept`` (the remaining bytes), ``n_bytes``, ``n_spans``.

    Every byte of ``text`` that lies in a ``length``-byte string which also starts
    anywhere else in the table is removed; repeated rows are each other's copies.
    A null text is empty. A column named ``repeats`` is replaced, all rows and other
    columns stay.
    """
    shared_dir(docs.sparkSession)
    names = [f"`{c}`" for c in docs.columns if c.lower() != "repeats"]
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
    texts = docs.select(doc, F.struct(*names).alias("row"))
    ranges = repeated_stretches(texts, crowded, length).groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    marked = texts.join(ranges, "doc", "left").select("row", "ranges")
    schema = StructType([texts.schema["row"], StructField("kept", BinaryType()), StructField("n_spans", LongType())])
    body = _body("row.text")
    result = F.struct(F.coalesce("kept", body).alias("kept"), F.length(body).cast("long").alias("n_bytes"), "n_spans")
    return marked.mapInArrow(_remove, schema).select("row.*", result.alias("repeats"))


def _decode(bodies: pd.Series) -> pd.Series:
    return pd.Series([None if body is None else body.decode(errors="ignore") for body in bodies], dtype=object)


def whole_letters(body: Column) -> Column:
    """UTF-8 bytes as text, without the bytes of letters that a cut left incomplete."""
    return F.pandas_udf(_decode, "string")(body)
