"""Stages of the training-data pipeline on small tables with odd rows."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

DOCUMENTS = "doc_id long, text string"
#: The columns of documents, and some that the stages use themselves.
CLASHING = "doc_id long, text string, lang string, source string, n_chars long, quality string, text_sha256 string, copies long, repeats long"


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_different_texts_stay_whatever_their_ids(spark, scratch):
    texts = [_words(n, 200) for n in range(8)]
    ids = [None, None, None, 1, 1, 2, 3, 3]
    rows = [*zip(ids, texts), (None, texts[0]), (9, texts[1]), (1, texts[3]), (7, texts[5])]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCUMENTS), scratch)
    expected = [(None, texts[0]), (9, texts[1]), (None, texts[2]), *zip(ids[3:], texts[3:])]
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_only_letters_cut_in_half_go(spark, scratch):
    # made up for the test: texts that hold the replacement character themselves
    passage = "é" + _words(20, 150) + "é"
    other = passage[1:-1].join("èê")  # the last letters share their first byte
    texts = ["lone \ufffd mark", f"a\ufffd {passage} \ufffdb", f"c {other} d", None]
    kept = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(list(enumerate(texts)), DOCUMENTS), scratch)
    found = {row.doc_id: (row.text, row.n_chars) for row in kept.collect()}
    assert found[0] == (texts[0], len(texts[0]))
    assert found[1] == ("a\ufffd é \ufffdb", 7)
    assert found[2] == ("c è d", 5)
    assert found[3] == (None, None)


def test_a_repeated_passage_of_fifty_odd_words_goes(spark, scratch):
    passage = _words(30, 55)
    assert 250 <= len(passage) < 400
    own = [_words(31 + n, 60) for n in range(4)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]}\n{passage}\n{own[3]}", _words(40, 120)]
    kept = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(list(enumerate(texts)), DOCUMENTS), scratch)
    found = {row.doc_id: row.text for row in kept.collect()}
    assert found == {0: f"{own[0]}  {own[1]}", 1: f"{own[2]}\n\n{own[3]}", 2: texts[2]}


def _corpus(spark, root: str, texts: list[str | None]) -> None:
    rows = [(n, text, "en", "s", len(text or ""), "mine", "mine", 7, 8) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, CLASHING).write.parquet(f"{root}/documents.parquet")
    labels = [(n, int(n % 5 > 0), int(n % 5 == 0)) for n in range(min(60, len(texts)))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")


def test_good_texts_come_through_all_stages(spark, scratch):
    texts: list[str | None] = [f"{_words(n, 90 + n)} {'vile nasty foul mean' if n % 5 == 0 else 'fine clear good kind'}" for n in range(80)]
    texts += [texts[1], None, "", "###"]
    _corpus(spark, scratch, texts)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, scratch)
        # repeats is the one name that a stage defines anew
        assert [c for c in found.columns if c != "repeats"] == [c for c in docs.columns if c != "repeats"]
        assert {(r.quality, r.text_sha256, r.copies) for r in found.collect()} == {("mine", "mine", 7)}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        library = Tokenizer.from_str(file.read())
    ids = {row.doc_id: row.token_ids for row in corpus_pipeline.run(spark, scratch).collect()}
    assert ids.keys() == {n for n in range(80) if n % 5}  # toxic texts, the copy and texts without words are gone
    assert all(found == library.encode(texts[n], add_special_tokens=False).ids for n, found in ids.items())


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, tmp_path_factory, stage):
    root = str(tmp_path_factory.mktemp("empty"))
    _corpus(spark, root, [])
    assert stage(spark, spark.read.parquet(f"{root}/documents.parquet"), root).isEmpty()
