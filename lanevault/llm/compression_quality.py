"""A text quality classifier built on compression.

Two zstandard dictionaries are trained, one on good and one on bad labelled
texts. A text compresses better with the dictionary of its own kind; the
difference of both sizes, relative to their sum, is turned into a probability by
a logistic curve fitted on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bounds of the training sample: texts per class, and the longest text taken into it.
SAMPLE_TEXTS = 2000
SAMPLE_LENGTH = 20_000
DICTIONARY_BYTES = 112_640
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Both dictionaries and the logistic curve: ``score = 1 / (1 + exp(-(slope * difference + shift)))``."""

    good: bytes
    bad: bytes
    slope: float
    shift: float


@cache
def _sizes(good: bytes, bad: bytes) -> Callable[[str], tuple[int, int]]:
    options = {"level": LEVEL, "write_checksum": False, "write_content_size": False, "write_dict_id": False}
    packers = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d) if d else None, **options) for d in (good, bad)]
    return lambda text: tuple(len(packer.compress(text.encode())) for packer in packers)


def difference(text: str, good: bytes, bad: bytes) -> float:
    """From -1 to 1; positive where the good dictionary saves more."""
    with_good, with_bad = _sizes(good, bad)(text)
    return (with_bad - with_good) / (with_bad + with_good)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through ``(x, y)``, by Newton's method with a slight pull to zero."""
    scale = float(np.abs(x).mean()) or 1.0
    rows = np.column_stack([x / scale, np.ones_like(x)])
    weights = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - y) + 1e-3 * weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + 1e-3 * np.eye(2)
        weights -= np.linalg.solve(bend, slope)
    return float(weights[0] / scale), float(weights[1])


def fit(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """A model from ``docs(doc_id, text)`` and ``labels(doc_id, quality)``, 1 for good and 0 for bad.

    At most ``SAMPLE_TEXTS`` labelled rows of each class are used, chosen by a
    hash of doc_id; only their texts reach the driver. Two thirds train the
    dictionaries and the rest the curve. Null labels are left out. If a class has
    no texts, nothing tells good from bad, and all texts get the same score.
    """
    order = F.xxhash64(F.lit("sample"), "doc_id")
    labelled = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    chosen = [labelled.where(F.col("quality") == q).orderBy(order, "doc_id").limit(SAMPLE_TEXTS) for q in (0, 1)]
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, SAMPLE_LENGTH))
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").orderBy(order, "doc_id")
    rows = [(row.text, row.quality) for row in sample.limit(2 * SAMPLE_TEXTS).collect()]
    groups = [[text for text, quality in rows if quality == q] for q in (0, 1)]
    if not all(groups):
        return CompressionModel(b"", b"", 0.0, math.log((len(groups[1]) + 1) / (len(groups[0]) + 1)))
    held = [group[::3] for group in groups]
    bad, good = (_dictionary([text for n, text in enumerate(group) if n % 3] or group) for group in groups)
    x = np.array([difference(text, good, bad) for group in held for text in group])
    y = np.repeat([0.0, 1.0], [len(group) for group in held])
    return CompressionModel(good, bad, *_fit_curve(x, y))


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train on."""
    samples = [text.encode() for text in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def score(text: str, model: CompressionModel) -> Column:
    """The chance from 0 to 1 that the column ``text`` is good; a null text counts as empty."""

    def run(texts: pd.Series) -> pd.Series:
        found = (difference(text, model.good, model.bad) for text in texts.fillna(""))
        return pd.Series([1 / (1 + math.exp(-max(-30.0, min(30.0, model.slope * x + model.shift)))) for x in found], dtype="float64")

    return F.pandas_udf(run, "double")(text)
