"""The manifest's proofs and the draw towards a target collection, against brute force on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanevault.llm import merkle, resampling
from lanevault.llm.ordering import number_rows

LEAVES = "doc_id long, lang string, source string, text string, root string, member string"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _root(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [_hash("".join(digests[k : k + 8])) for k in range(0, len(digests), 8)]
    return digests[0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9}, {None: 1, "a": 64, "b": 65, "z": 1, "é": 7}, {f"g{n:02}": 1 + n % 3 for n in range(70)}])
def test_proofs_lead_to_the_root(spark, sizes):
    rows = [(n, lang, None, f"text {n}", "clash", "clash") for lang, size in sizes.items() for n in range(size)]
    docs = spark.createDataFrame(rows[::-1], LEAVES).repartition(3)
    leaves = docs.withColumn("leaf", merkle.digest_of(*map(F.col, ("doc_id", "source", "text"))))
    proved = merkle.prove(leaves, "lang", "doc_id")
    found = proved.select("*", merkle.fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    expected = {lang: _root([_hash(f"{len(str(n))}:{n}-{len(f'text {n}')}:text {n}") for n in range(size)]) for lang, size in sizes.items()}
    root = _root(list(expected.values()))
    assert len(found) == len(rows)
    assert all((row.subroot, row.root, row.folded, row.member) == (expected[row.lang], root, root, "clash") for row in found)
    assert {(row.lang, row.doc_id) for row in found} == {(row[1], row[0]) for row in rows}


def test_any_change_breaks_the_proof(spark):
    docs = spark.createDataFrame([(n % 40, None, "s", None if n % 5 else "é") for n in range(50)], "doc_id long, lang string, source string, text string")
    changed = merkle.digest_of(F.col("doc_id"), F.lit("other"), F.col("text"))
    leaves = docs.withColumn("leaf", merkle.digest_of(F.col("doc_id"), F.col("source"), F.col("text"))).withColumn("changed", changed)
    proved = merkle.prove(leaves, "lang", "doc_id")
    folded = [merkle.fold(F.col(c), F.col("proof")) == F.col("root") for c in ("leaf", "changed")]
    assert {tuple(row) for row in proved.select(*folded).collect()} == {(True, False)}
    assert merkle.prove(leaves.limit(0), "lang", "doc_id").isEmpty()


def test_rows_are_numbered_in_order(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("key")).repartition(7)
    assert all(row.key == row.place for row in number_rows(rows, "key").collect())
    assert number_rows(rows.limit(0), "key").isEmpty()


def _features(text: str | None) -> tuple[int, Counter]:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    grams = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), Counter(zlib.crc32(gram.encode()) % 10_000 for gram in grams)


def test_checksums_of_all_lengths():
    values = [b"", b"a", b"bc", b"de", b"x" * 300, "é日本".encode()]
    assert resampling.checksums(pa.array(values, pa.large_binary())).tolist() == [zlib.crc32(value) for value in values]


def test_features_of_texts_hashed_in_stretches(monkeypatch):
    monkeypatch.setattr(resampling, "STRETCH", 20)
    texts = ["a b", None, "", "The cat. THE CAT!", "x" * 50, "é 日", ""]
    found = [
        Counter(buckets[text == n].tolist())
        for part in resampling._stretches(pa.array(texts))
        for text, buckets, _ in [resampling.hashed_features(part)]
        for n in range(len(part))
    ]
    assert found == [_features(text)[1] for text in texts]


def test_draw_matches_brute_force(spark):
    texts = [" ".join(f"w{n * k % 23}{'X' * (k % 3)}" for k in range(n)) for n in range(60)]
    texts += ["", None, " ,. ", "É日本 ΑΣ Don't\x00stop", "x" * 3000, "same text " * 15, "same text " * 15]
    ids = [*range(len(texts) - 2), 5, None]
    target = ["w1 w2 w3", None, "w4xx, W5! w6x", "same text"]
    docs = spark.createDataFrame([(i, text, 0, "clash") for i, text in zip(ids, texts)], "doc_id long, text string, weight int, rank string")
    drawn = resampling.draw_like(docs, spark.createDataFrame([(text,) for text in target], "text string")).collect()

    corpus, wanted = (sum((_features(text)[1] for text in group), Counter()) for group in (texts, target))
    s_all, t_all = corpus.total() + 10_000, wanted.total() + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in corpus}
    expected = []
    for i, text in zip(ids, texts):
        n_words, features = _features(text)
        weight = sum(gain[b] * n for b, n in features.items()) // max(1, features.total())
        h = int(_hash(f"7:{'' if i is None else i}")[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((i, n_words, features.total(), weight, score))
    eligible = sorted((row for row in expected if row[1] >= 20), key=lambda row: (-row[4], -1 if row[0] is None else row[0]))
    ranks = {row: k + 1 for k, row in enumerate(eligible[: len(eligible) // 4])}
    assert Counter(map(tuple, drawn)) == Counter((*row, ranks.get(row)) for row in expected)


def test_draw_from_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.draw_like(empty, empty).isEmpty()
