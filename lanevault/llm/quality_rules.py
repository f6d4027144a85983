"""Quality rules whose limits follow each language's and source's own texts.

Each document is measured: length, word length, symbols, punctuation,
capitals and repeated lines. Mergeable quantile
sketches of these figures per language and source give the usual range there,
and a document far outside it is rejected. Two fixed rules hold everywhere:
texts under ``MIN_WORDS`` words and texts made mostly of repeated windows go.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanevault.config import shared_dir
from lanevault.llm.words import words_of

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_lines")

#: What is compared with the usual range, and the least distance from the quartiles that counts as unusual.
MEASURES: dict[str, tuple[str, float]] = {
    "word_length": ("word_chars / n_words", 1.5),
    "symbols_per_word": ("n_symbols / n_words", 0.2),
    "marks_per_word": ("n_marks / n_words", 0.3),
    "capital_share": ("n_capitals / word_chars", 0.2),
    "repeated_lines": ("n_dup_lines / n_lines", 0.3),
}
#: Quartile distances beyond the upper or lower quartile at which a figure is unusual.
REACH = 4.0
#: Groups with fewer documents use the merged sketch of their language, then that of all texts.
MIN_DOCUMENTS = 200


def repeated_window_words(words: list[str]) -> int:
    """How many words lie in eight-word windows that occur at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    if len(numbers) > len(words) - WINDOW:  # a repeated window repeats eight words
        return 0
    width = 1
    while width < WINDOW:  # ids of windows of 2, 4, then 8 words
        _, ids = np.unique(ids[:-width] * len(words) + ids[width:], return_inverse=True)
        width *= 2
    again = np.bincount(ids)[ids] > 1
    steps = np.zeros(len(words) + 1, np.int64)
    steps[:n] += again
    steps[WINDOW : WINDOW + n] -= again
    return int(np.count_nonzero(np.cumsum(steps[:-1])))


def measure_text(text: str | None) -> tuple[int, ...]:
    """The figures named in ``COUNTS``, taken over the whole text; a null text has no words."""
    text = text or ""
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)] if "\n" in text else [text][: len(words)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        sum(map(text.count, PUNCTUATION)),
        sum(map(str.isupper, chain(text))),
        len(lines),
    )


def _measure_batch(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(text) for text in texts], columns=list(COUNTS), dtype="int64")


def measured(text: str) -> Column:
    """The counts of the column ``text`` as one struct."""
    return F.pandas_udf(_measure_batch, ", ".join(f"{name} long" for name in COUNTS))(text)


def _ratio(name: str) -> Column:
    """A measure of the column ``m``; null for a text without words, which no quantile counts."""
    expression = MEASURES[name][0]
    for count in COUNTS:
        expression = expression.replace(count, f"m.{count}")
    return F.when(F.col("m.n_words") > 0, F.expr(expression))


def usual_ranges(docs: DataFrame) -> DataFrame:
    """One row per language and source with ``<measure>_low`` and ``<measure>_high``.

    ``docs`` needs ``text, lang, source``; null languages and sources are groups
    of their own. The work per row is one sketch update before the shuffle, so
    a source with most of the rows costs no task more than another.
    """
    shared_dir(docs.sparkSession)
    ratios = docs.select("lang", "source", measured("text").alias("m")).select("lang", "source", *[_ratio(n).alias(n) for n in MEASURES])
    sketches = ratios.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in MEASURES])
    sketches = sketches.checkpoint()  # merged in three ways below

    def merged(by: list[str], prefix: str) -> DataFrame:
        parts = [F.kll_merge_agg_double(n).alias(f"{prefix}_{n}") for n in MEASURES]
        return sketches.groupBy(*by).agg(F.sum("n").alias(f"{prefix}_n"), *parts)

    language = merged(["lang"], "lang").withColumnRenamed("lang", "l")
    everywhere = merged([], "all")
    wider = sketches.join(language, F.col("lang").eqNullSafe(F.col("l")), "left").join(F.broadcast(everywhere), how="left")
    limits = []
    for name, (_, least) in MEASURES.items():
        sketch = (
            F.when(F.col("n") >= MIN_DOCUMENTS, F.col(name))
            .when(F.col("lang_n") >= MIN_DOCUMENTS, F.col(f"lang_{name}"))
            .otherwise(F.col(f"all_{name}"))
        )
        filled = F.when(F.kll_sketch_get_n_double(sketch) > 0, sketch)
        low, high = (F.kll_sketch_get_quantile_double(filled, F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(REACH * (high - low), F.lit(least))
        limits += [(low - reach).alias(f"{name}_low"), (high + reach).alias(f"{name}_high")]
    return wider.select("lang", "source", *limits)


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct ``quality``: the counts, ``base_failed`` and ``kept``.

    A column of that name is replaced; all others, and repeated rows, stay. A
    text without words fails. An empty table gives an empty result.
    """
    ranges = usual_ranges(docs).withColumnsRenamed({"lang": "range_lang", "source": "range_source"})
    same = F.col("lang").eqNullSafe(F.col("range_lang")) & F.col("source").eqNullSafe(F.col("range_source"))
    names = [c for c in docs.columns if c.lower() != "quality"]
    row = F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc")
    judged = docs.select(row, "lang", "source", measured("text").alias("m")).join(ranges, same, "left")
    failed = F.expr(f"m.n_words < {MIN_WORDS} or 100 * m.n_repeat_words > {MAX_REPEAT_PERCENT} * m.n_words")
    unusual = F.lit(False)
    for name in MEASURES:
        outside = (_ratio(name) < F.col(f"{name}_low")) | (_ratio(name) > F.col(f"{name}_high"))
        unusual = unusual | F.coalesce(outside, F.lit(False))
    verdict = F.struct("m.*", failed.alias("base_failed"), (~failed & ~unusual).alias("kept"))
    return judged.select("doc.*", verdict.alias("quality"))
