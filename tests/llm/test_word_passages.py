"""Removal of passages that came before, and the automaton behind it, against brute force."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanevault.llm.suffix_automaton import SuffixAutomaton
from lanevault.llm.word_passages import WINDOW, _cut, _find_anchors, keep_first_passages

ODD = ["", None, " \n\t ", "one", "no break space é日本", "\x1c separators \x1f are letters \x85 here " * 9]


def _words(seed: int, n: int, kinds: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


def test_automaton_knows_the_earliest_end_of_every_stretch():
    rng = random.Random(5)
    texts = [("".join(rng.choices("ab", k=rng.randint(1, 30))), 100 * rng.randrange(50)) for _ in range(40)]
    automaton = SuffixAutomaton(texts)
    for least in (1, 3, 7):
        asked = "".join(rng.choices("abc", [5, 5, 1], k=200))
        for end, found in enumerate(automaton.earliest_ends(asked, least), 1):
            part = asked[end - least : end] if end >= least else None
            places = [place + at + least - 1 for text, place in texts for at in range(len(text)) if part and text[at : at + least] == part]
            assert found == min(places, default=None)


def _kept(rows: list[tuple]) -> list[tuple]:
    """By brute force, for rows whose ids differ."""
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        words = (text or "").encode().split()
        gone = set()
        for start in range(len(words) - WINDOW + 1):
            window = tuple(words[start : start + WINDOW])
            if window in seen:
                gone |= set(range(start, start + WINDOW))
            seen.add(window)
        kept = b" ".join(word for at, word in enumerate(words) if at not in gone).decode()
        results.append((doc_id, kept, len(words), len(gone)))
    return results


@pytest.mark.parametrize("crowded", [0, 3, 1000])
def test_first_passages_stay(spark, crowded):
    line, passage = _words(1, 12), _words(2, 70)
    texts = [" ".join([*_words(n, n * 3), *line, *_words(90 + n, 4, 3), *passage[n % 9 : 60 + n % 7], *_words(50 + n, 25)]) for n in range(30)]
    texts += [texts[4], texts[4] + " more", "De " * 90, "a b " * 70, "\n".join(passage), " ".join(_words(7, 900, 2)), *ODD]
    rows = [(None if n == 11 else 1000 - n * 7, text) for n, text in enumerate(texts)]
    docs = spark.createDataFrame([(i, text, "clash", 1) for i, text in rows], "doc_id long, text string, kept string, doc int").repartition(5)
    found = sorted(map(tuple, keep_first_passages(docs, crowded).collect()), key=lambda row: (row[0] is not None, row[0] or 0))
    assert found == _kept(rows)


def test_repeated_ids_and_nothing(spark):
    text, other = " ".join(_words(1, 40)), " ".join(_words(2, 40))
    docs = spark.createDataFrame([("b", text), ("b", text), ("b", other), ("a", other), (None, None)], "doc_id string, text string")
    counts = keep_first_passages(docs).groupBy("doc_id").agg(F.sum("n_removed").alias("n"), F.count(F.lit(1)).alias("rows"))
    assert {tuple(row) for row in counts.collect()} == {("a", 0, 1), ("b", 40, 3), (None, 0, 1)}
    assert keep_first_passages(docs.limit(0)).isEmpty()


def test_memory_does_not_grow_with_the_batch():
    """However many texts Spark hands over at once, only some of them are taken apart at a time."""
    body = " ".join(_words(3, 300)).encode()
    place = {"key": 1, "start": 0, "stop": 300, "before": 15}
    peaks = []
    for n in (1_000, 8_000):
        texts = pa.RecordBatch.from_pydict({"doc": range(n), "body": [body] * n, "wanted": [[place]] * n})
        tracemalloc.start()
        for step in (_find_anchors, _cut):
            for _ in step(iter([texts])):
                pass
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]
