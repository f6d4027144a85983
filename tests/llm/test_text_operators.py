"""The text operators against brute force and against the tokenizer library, on small texts with odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from lanevault.llm import compression_quality, quality_rules, repeats, simhash, token_files, trie_bpe
from lanevault.llm.suffix_sort import suffix_order

ODD = ["", None, "   \n\t ", "one", "a  b \n c", "x" * 3000, "Ünï cødé 日本 😀", "ΑΣ ΟΔΟΣ DON'T 42", "<|endoftext|> a<|endoftext|>"]
DOCUMENTS = "doc_id long, text string, lang string, source string, quality string"


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def _frame(spark, texts):
    return spark.createDataFrame([(n, text, None, "s", "clash") for n, text in enumerate(texts)], DOCUMENTS)


def _definition(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_suffix_order_is_byte_order():
    rng = random.Random(1)
    strings = [bytes(rng.choices(b"ab", k=rng.randint(0, 40))) for _ in range(400)] + [b"a" * 50 + bytes([n % 7]) for n in range(60)]
    assert [strings[n] for n in suffix_order(strings)] == sorted(strings)


@pytest.mark.parametrize("crowded", [1, 20_000])
def test_repeats_match_brute_force(spark, crowded):
    shared = [_words(n, 90) for n in range(4)]
    texts = [f"{_words(100 + n, n * 9)} {shared[n % 4][n:]} {_words(200 + n, 30)}" for n in range(16)]
    texts += [texts[3], texts[3], "De " * 400, "é" * 700, shared[0][:399], *ODD]
    bodies = [(text or "").encode() for text in texts]
    windows = Counter(body[k : k + repeats.LENGTH] for body in bodies for k in range(len(body) - repeats.LENGTH + 1))
    found = {row.doc_id: row.repeats for row in repeats.remove_repeats(_frame(spark, texts), crowded).collect()}
    assert len(found) == len(texts)
    for n, body in enumerate(bodies):
        gone = np.zeros(len(body), bool)
        for k in range(len(body) - repeats.LENGTH + 1):
            if windows[body[k : k + repeats.LENGTH]] > 1:
                gone[k : k + repeats.LENGTH] = True
        kept = bytes(byte for byte, covered in zip(body, gone) if not covered)
        assert (bytes(found[n].kept), found[n].n_bytes) == (kept, len(body))
        assert found[n].n_spans == np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat\tsat on THE mat the cat sat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[n : n + 3]), 42) for n in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % (1 << 64) == expected
    assert simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("crowded", [1, 1000])
def test_every_close_pair_is_found(spark, crowded):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in list(prints) for _ in range(3)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), crowded)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert {(row.a, row.b) for row in found.collect()} == expected


def test_near_duplicates_form_groups(spark):
    text = _words(5, 300)
    groups = simhash.near_duplicate_groups(_frame(spark, [text, _words(6, 300), text, "", None])).collect()
    assert {row.doc_id: row.component_id for row in groups} == {0: 0, 1: 1, 2: 0, 3: 3, 4: 3}


def test_trie_encodes_and_decodes_like_the_library(spark):
    definition = _definition("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    texts = [*ODD, *(_words(n, 50) for n in range(5)), "The theme of these theses, thereby."]
    encoded = trie_bpe.encode_documents(_frame(spark, texts), definition)
    rows = encoded.withColumn("decoded", trie_bpe.decoded("token_ids", definition)).collect()
    for row, text in zip(sorted(rows), texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000, np.uint64).astype("<u4")
    assert (token_files.unpack(token_files.pack(ids, bits), bits, len(ids)) == ids).all()


def test_token_files_hold_the_librarys_ids(spark):
    definition = _definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    texts = [*ODD, "two  spaces <|endoftext|>", "a \0b", "\0b \nb", "\nb b", _words(1, 2000)]
    files = token_files.write_token_files(_frame(spark, texts), definition, 2)
    found = {name: ids.tolist() for row in files.collect() for name, _, ids in token_files.TokenFile(row.path).documents()}
    assert found == {n: [*library.encode(text or "", add_special_tokens=False).ids, 2] for n, text in enumerate(texts)}
    starts = [row.start for row in token_files.read_token_files(files).orderBy("doc_id").collect()]
    assert starts == np.cumsum([0, *(len(found[n]) for n in range(len(texts) - 1))]).tolist()


def test_pieces_of_any_text_give_the_librarys_ids():
    definition = _definition("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_str(definition), token_files.PieceEncoder(definition)
    rng = random.Random(3)
    signs = [*"abX1.,,. _'\n\t\v\0\x1c\x85\xa0\u3000\u200b\u00e9\u65e5", "  ", " ", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(14))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(pa.array(texts), 2), strict=True):
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 2]


def test_the_library_is_asked_once_for_a_word_before_different_stops():
    encoder = token_files.PieceEncoder(_definition("byte_bpe_50k.json"))
    encoder.encode(pa.array(["So many lanes, lanes. Lanes lanes... lanes"]), 2)
    assert sorted(word for word in encoder._known.answers if "lanes" in word) == ["lanes"]


def test_quality_counts_and_verdicts(spark):
    line = "one two three four five six seven eight"
    assert quality_rules.measure_text(f"{line}\n{line}\n \n#a")[:5] == (17, 66, 1, 1, 16)
    texts = [_words(n, 60) for n in range(40)] + ["###".join(_words(50, 60).split()[:30]) + " a" * 30 + " #*" * 30, *ODD]
    judged = {row.doc_id: row.quality for row in quality_rules.judge_quality(_frame(spark, texts)).collect()}
    assert all(judged[n].kept for n in range(40))
    assert not judged[40].kept
    assert all(judged[n].base_failed for n in range(41, len(texts)))


def test_compression_tells_good_from_bad(spark):
    texts = [_words(n, 80) if n % 2 else "!! ".join(_words(n, 80).upper().split()) for n in range(120)]
    labels = spark.createDataFrame([(n, n % 2) for n in range(80)], "doc_id long, quality int")
    docs = _frame(spark, [*texts, *ODD])
    model = compression_quality.fit(docs, labels)
    scores = {row[0]: row[1] for row in docs.select("doc_id", compression_quality.score("text", model)).collect()}
    assert sum((scores[n] >= 0.5) == n % 2 for n in range(80, 120)) >= 38
    assert all(0 <= score <= 1 for score in scores.values())


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    assert repeats.remove_repeats(docs).isEmpty()
    assert simhash.near_duplicate_groups(docs).isEmpty()
    assert quality_rules.judge_quality(docs).isEmpty()
    assert token_files.write_token_files(docs, _definition("byte_bpe_50k.json"), 2).isEmpty()
