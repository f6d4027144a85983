"""Keeps the first of all equal passages in a corpus and removes the others.

A passage is any ``WINDOW`` consecutive words. What may hold a repeated one is
found by anchors: the ``GRAM`` words with the least hash in a window are the same
in equal windows. The surroundings of anchors that recur are the reference text:

1. Of equal surroundings the first stay; in the others, every passage is a copy.
2. The different surroundings of an anchor become part of a suffix automaton,
   dealt out in shards of bounded size. The same stretches are then read
   against their shard's automaton, whose states know where each passage
   first ended.
3. An anchor with more surroundings than a shard should hold is narrowed: its
   passages are parted by where the anchor lies in them, and the words that all
   passages of a part have in common become the new anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.config import shared_dir
from lanevault.llm.suffix_automaton import SuffixAutomaton

WINDOW = 20
GRAM = 5
BEFORE = WINDOW - GRAM
#: Different surroundings that make an anchor narrower.
CROWDED = 1_000
#: Words in the automaton of a shard, beyond which no further anchor joins it.
SHARD = 30_000
#: Bytes of text hashed at once; a longer text is hashed alone.
STRETCH = 1 << 19
#: Rows whose texts become Python objects at once.
TEXTS = 500

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PLACES = 40  # bits for a word's number in its document


def _chained(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` words from each start; words from its stop on count as none."""
    chained = np.zeros(len(starts), np.uint64)
    for at in range(length):
        places = starts + at
        chained = chained * _FACTOR + np.where(places < stops, hashes[np.minimum(places, len(hashes) - 1)], 0)
    return chained ^ (chained >> 31)


def _least_places(values: np.ndarray, width: int) -> np.ndarray:
    """How far into each window of ``width`` neighbouring values its first least one lies."""
    windows = len(values) - width + 1
    least, lowest = np.zeros(windows, np.int64), values[:windows].copy()
    for at in range(1, width):
        later = values[at : at + windows]
        least[later < lowest] = at
        np.minimum(lowest, later, out=lowest)
    return least


def some_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``TEXTS``, which bounds the memory of a task."""
    for batch in batches:
        for first in range(0, batch.num_rows, TEXTS):
            yield batch.slice(first, TEXTS)
    pa.default_memory_pool().release_unused()  # else the idle worker keeps what the largest batch took


def anchors(counts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, anchor, hash of the surroundings, their first and last word (exclusive), and the words before the anchor.

    ``hashes`` are those of all words of the texts, ``counts`` how many each has.
    """
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(counts)), counts)
    if len(hashes) < WINDOW:
        return (np.empty(0, np.int64),) * 6
    grams = _chained(hashes, np.arange(len(hashes) - GRAM + 1), np.full(len(hashes) - GRAM + 1, len(hashes)), GRAM)
    least = _least_places(grams, BEFORE + 1)
    whole = np.flatnonzero(text[: len(least)] == text[WINDOW - 1 :])
    places = np.unique(whole + least[whole])
    text = text[places]
    first = ends[text] - counts[text]
    starts, stops = np.maximum(places - BEFORE, first), np.minimum(places + WINDOW, ends[text])
    around = _chained(hashes, starts, stops, BEFORE + WINDOW)
    before = places - starts
    return text, grams[places].view(np.int64), (around + before.astype(np.uint64)).view(np.int64), starts - first, stops - first, before


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in some_rows(batches):
        bodies = batch.column(1).to_pylist()
        start = 0
        while start < len(bodies):
            counts, hashes, size, first = [], [], 0, start
            while start < len(bodies) and (not size or size + len(bodies[start]) <= STRETCH):
                size += len(bodies[start])
                words = bodies[start].split()
                counts.append(len(words))
                hashes.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
                start += 1
            text, *found = anchors(np.array(counts), np.concatenate(hashes))
            columns = [batch.column(0).take(pa.array(text + first)), *map(pa.array, found)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "key", "content", "start", "stop", "before"])


def _sort_out(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges of repeated surroundings, and the first ones of each kind where a key has several (``kinds``)."""
    recurring = found.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    # the hint gives the keys an exchange of their own, without which a join cannot split the rows of a frequent key
    found = found.join(recurring.hint("rebalance"), "key").checkpoint()
    rest = [c for c in found.columns if c not in ("key", "content", "doc", "start")]
    firsts = found.groupBy("key", "content").agg(F.min(F.struct("doc", "start", *rest)).alias("first")).checkpoint()
    is_first = F.col("doc").eqNullSafe(F.col("first.doc")) & (F.col("start") == F.col("first.start"))
    copies = found.join(firsts, ["key", "content"]).where(~is_first).select("doc", "start", "stop")
    several = firsts.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    return copies, firsts.join(several.hint("rebalance"), "key").select("key", "kinds", "first.*").checkpoint()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted surroundings."""
    for batch in some_rows(batches):
        rows, found = [], []
        for row, (body, places) in enumerate(zip(batch.column(1), batch.column(2))):
            words, wanted = body.as_py().split(), places.as_py()
            rows += [row] * len(wanted)
            found += [(x["key"], x["start"], x["stop"], x["before"], b" ".join(words[x["start"] : x["stop"]])) for x in wanted]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(values, kind) for values, kind in zip(list(zip(*found)) or [()] * 5, kinds)]
        doc = batch.column(0).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([doc, *columns], names=["doc", "key", "start", "stop", "before", "words"])


def _narrow(width: int):
    """Parts surroundings into passages that begin up to ``width`` words apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in some_rows(batches):
            rows, found = [], []
            for row, piece in enumerate(batch.to_pylist()):
                words, before = piece["words"].split(), piece["before"]
                for near in range(0, BEFORE + 1, width):
                    far = near + width - 1
                    common = words[max(0, before - near) : before - far + WINDOW]
                    start, stop = max(0, before - far), min(len(words), before - near + WINDOW)
                    if before < near or stop - start < WINDOW:
                        continue
                    key = xxhash.xxh3_64_intdigest(b"%d %d " % (piece["key"], near) + b" ".join(common)) - (1 << 63)
                    part = b" ".join(words[start:stop])
                    content = xxhash.xxh3_64_intdigest(part, before - start) - (1 << 63)
                    rows.append(row)
                    found.append((key, content, piece["start"] + start, piece["start"] + stop, before - start, part))
            kinds = (*[pa.int64()] * 5, pa.binary())
            columns = [pa.array(values, kind) for values, kind in zip(list(zip(*found)) or [()] * 6, kinds)]
            doc = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([doc, *columns], names=["doc", "key", "content", "start", "stop", "before", "words"])

    return run


def _doc_order(doc: dict) -> tuple:
    return tuple((value is not None, value) for value in doc.values())


def copied_ranges(pieces: list[dict]) -> Iterator[dict]:
    """Where the ``pieces`` of a shard hold passages that also end at an earlier place of the shard."""
    number = {key: n for n, key in enumerate(sorted({_doc_order(piece["doc"]) for piece in pieces}))}
    texts = [(piece["words"].split(), (number[_doc_order(piece["doc"])] << _PLACES) + piece["start"]) for piece in pieces]
    automaton = SuffixAutomaton(texts)
    for piece, (words, place) in zip(pieces, texts):
        start = stop = -1
        for at, earliest in enumerate(automaton.earliest_ends(words, WINDOW), 1):
            if earliest is None or earliest >= place + at - 1:
                continue
            if at - WINDOW > stop:
                if stop > 0:
                    yield {"doc": piece["doc"], "start": piece["start"] + start, "stop": piece["start"] + stop}
                start = at - WINDOW
            stop = at
        if stop > 0:
            yield {"doc": piece["doc"], "start": piece["start"] + start, "stop": piece["start"] + stop}


def _read_against_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by key; all rows of a key go into one shard."""
    shard: list[dict] = []
    size, key = 0, None
    for batch in some_rows(batches):
        for piece in batch.to_pylist():
            if piece["key"] != key and size > SHARD:
                yield from pa.Table.from_pylist(list(copied_ranges(shard))).to_batches()
                shard, size = [], 0
            key = piece["key"]
            size += piece["stop"] - piece["start"]
            shard.append(piece)
    if shard:
        yield from pa.Table.from_pylist(list(copied_ranges(shard))).to_batches()


def copied_passages(texts: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``(doc, start, stop)``: ranges of words that together cover all passages of ``texts(doc, body)`` that came before."""
    doc = f"doc {texts.schema['doc'].dataType.simpleString()}"
    numbers = "key long, content long, start long, stop long, before long"
    copies, firsts = _sort_out(texts.mapInArrow(_find_anchors, f"{doc}, {numbers}"))
    ranges = [copies]

    def cut(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy("doc").agg(F.collect_list(F.struct("key", "start", "stop", "before")).alias("wanted"))
        joined = texts.join(wanted, "doc").select("doc", "body", "wanted")
        return joined.mapInArrow(_cut, f"{doc}, key long, start long, stop long, before long, words binary")

    def compare(pieces: DataFrame) -> DataFrame:
        rows = pieces.select("doc", "key", "start", "stop", "words").repartition("key").sortWithinPartitions("key")
        return rows.mapInArrow(_read_against_shards, f"{doc}, start long, stop long")

    many = firsts.where(F.col("kinds") > crowded)
    ranges.append(compare(cut(firsts.where(F.col("kinds") <= crowded))))
    pieces = None if many.isEmpty() else cut(many)
    for width in (4, 1):
        if pieces is None:
            break
        narrower = pieces.select("doc", "key", "start", "before", "words").mapInArrow(_narrow(width), f"{doc}, {numbers}, words binary")
        copies, firsts = _sort_out(narrower.checkpoint())
        many = firsts.where(F.col("kinds") > crowded)
        ranges += [copies, compare(firsts.where(F.col("kinds") <= crowded))]
        pieces = None if many.isEmpty() else many
    return reduce(DataFrame.union, ranges)


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words outside the ranges, joined by one space."""
    for part in some_rows(batches):
        found = []
        for body, ranges in zip(part.column(1), part.column(2)):
            kept = words = body.as_py().split()
            if ranges.is_valid:
                starts, stops = (ranges.values.field(name).to_numpy() for name in ("start", "stop"))
                removed = np.bincount(starts, minlength=len(words) + 1) - np.bincount(stops, minlength=len(words) + 1)
                kept = list(compress(words, np.cumsum(removed) == 0))
            found.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        columns = [pa.array(values) for values in zip(*found)]
        yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", "kept", "n_words", "n_removed"])


def keep_first_passages(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``doc_id, kept, n_words, n_removed`` for every row of ``docs(doc_id, text)``.

    Removes each word that lies in ``WINDOW`` consecutive words which also start
    earlier: in a document with a smaller doc_id (null before all), or earlier in
    the same one. ``kept`` are the remaining words, joined by one space. Different
    texts with one doc_id follow each other by hash; rows equal in both are the same
    document and keep the same words. A null text has no words. Other columns are
    ignored.
    """
    shared_dir(docs.sparkSession)
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
    texts = docs.select(doc, F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("body"))
    ranges = copied_passages(texts, crowded).groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    marked = texts.join(ranges, "doc", "left").select("doc.doc_id", "body", "ranges")
    return marked.mapInArrow(_keep, f"doc_id {id_type}, kept string, n_words long, n_removed long")
