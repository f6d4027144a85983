"""Draws documents that look like a target collection.

Every text becomes counts of hashed features, its words and word pairs. A
bucket that is commoner in the target than in the corpus raises the weight of
the documents that hold it, and adding Gumbel noise to the weights turns
"take the highest" into a draw without replacement in proportion to them.

Features are hashed in numpy: the distinct ones of some texts are laid out by
length as matrices of bytes, whose columns update the checksums of all rows at
once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.llm.ordering import number_rows

BUCKETS = 10_000
#: Bytes of text hashed at once; a longer text is hashed alone.
STRETCH = 1 << 21
#: Features of more bytes are rare and cost less one by one.
LONG = 256

_BYTES = np.arange(256, dtype=np.uint8)
_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWER = _BYTES + 32 * _CAPITAL.astype(np.uint8)
#: Letters, digits and every byte of a character beyond ASCII.
_IN_WORD = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])

_CRC_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC_TABLE = (_CRC_TABLE >> 1) ^ (_CRC_TABLE & 1) * np.uint32(0xEDB88320)


def _parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each value begins and ends (one number more than values), and the bytes they lie in."""
    _, offsets, data = values.buffers()
    places = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    return places, np.frombuffer(data or b"", np.uint8)


def checksums(values: pa.Array) -> np.ndarray:
    """The CRC-32 of each of the large binary ``values``."""
    places, data = _parts(values)
    lengths = np.diff(places)
    found = np.zeros(len(values), np.uint32)
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = lengths[rows[0]] if len(rows) else 0
        if length > LONG:
            found[rows] = [zlib.crc32(data[places[row] : places[row + 1]]) for row in rows]
            continue
        matrix = data[places[rows] + np.arange(length)[:, None]]
        sums = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            sums = _CRC_TABLE[(sums ^ column) & 0xFF] ^ (sums >> 8)
        found[rows] = ~sums
    return found


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text number and bucket of every word and word pair, and each text's number of words."""
    places, data = _parts(texts)
    data, borders = data[places[0] : places[-1]], places - places[0]
    inside = _IN_WORD[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = np.diff(borders) > 0
    before[borders[:-1][filled]] = after[borders[1:][filled] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    text = np.searchsorted(borders, starts, "right") - 1
    offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(_LOWER[data[inside]])])
    words = words.dictionary_encode()
    kinds, word = words.dictionary, words.indices.to_numpy().astype(np.int64)
    joined = np.flatnonzero(text[1:] == text[:-1])
    pairs = pa.array(word[joined] * len(kinds) + word[joined + 1]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(1, len(kinds)))
    space = pa.scalar(b" ", pa.large_binary())
    both = pc.binary_join_element_wise(kinds.take(pa.array(first)), kinds.take(pa.array(second)), space)
    buckets = np.concatenate([checksums(kinds)[word], checksums(both)[pairs.indices.to_numpy()]]) % BUCKETS
    return np.concatenate([text, text[joined]]), buckets, np.bincount(text, minlength=len(texts))


def _stretches(column: pa.Array) -> Iterator[pa.Array]:
    """The texts as large binaries, some megabytes at a time; nulls are empty."""
    texts = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + STRETCH, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for texts in _stretches(batch.column(0)):
            total += np.bincount(hashed_features(texts)[1], minlength=BUCKETS)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket's features occur in the only column of ``texts``."""
    counts = texts.mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for row in counts.collect():  # one row for each bucket at most
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much a bucket speaks for the target: 1000 times the log of its smoothed ratio of shares, rounded down."""
    in_corpus, in_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = [(t + 1) * in_corpus / ((s + 1) * in_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)``: the mean gain of each document's features, rounded down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, sums = [[np.empty(0, np.int64)] for _ in range(3)]
            for texts in _stretches(batch.column(1)):
                text, buckets, n_words = hashed_features(texts)
                words.append(n_words)
                features.append(np.bincount(text, minlength=len(texts)))
                sums.append(np.bincount(text, gains[buckets], len(texts)).astype(np.int64))
            n_words, n_features, total = map(np.concatenate, (words, features, sums))
            columns = [batch.column(0), *map(pa.array, (n_words, n_features, total // np.maximum(n_features, 1)))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_words long, n_features long, weight long")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Rank the documents drawn from ``docs(doc_id, text)`` to resemble the texts of ``target(text)``.

    Returns ``doc_id, n_words, n_features, weight, score, rank`` for every row.
    Of the documents with at least ``least_words`` words, ``percent`` of a
    hundred are drawn, those with the highest score; ``rank`` counts them from 1
    and is null for all others. Equal scores go by the smaller doc_id, a null
    before all. Null texts are empty, and texts without words weigh 0. Repeated
    rows stand for themselves and get the same score. Other columns are ignored.
    """
    gains = bucket_gains(feature_counts(docs.select("text")), feature_counts(target.select("text")))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(chance))).cast("long")
    eligible = F.col("n_words") >= least_words
    ranked = number_rows(weigh(docs, gains).withColumn("score", F.col("weight") + noise), ~eligible, F.desc("score"), "doc_id")
    drawn = percent * ranked.where(eligible).count() // 100
    return ranked.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1)).drop("place")
