"""The questions asked of the corpus tables, from small tables to their answers, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from lanevault.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    kinds = ["vile" if n % 5 == 0 else "junk" if n % 4 == 0 else "fine" for n in range(80)]
    texts = [f"{_words(n, 40 + n)} {kind}" for n, kind in enumerate(kinds)]
    texts += [texts[3], texts[3].upper(), texts[5] + " x", "", None, "#a b\n#a b\n\n $c", " ".join(["one two three"] * 20), "é ü\x1fz " * 30]
    rows = {
        "documents": [(n, text, None if n % 9 == 0 else "en", f"s{n % 2}", len(text or "")) for n, text in enumerate(texts)],
        "labels": [(n, int(n % 4 > 0), int(n % 5 == 0)) for n in range(80)],
        "pages": [
            (1, "http://A.Example.NET/en/1?q#f", "x" * 1200),
            (2, "https://example.net/de", "x" * 1200),
            (3, "ftp://b.org/fr/x", "é" * 499),
            (4, "http://example.com/de/", "é" * 500),
            (5, "http://example.com", "é" * 500),
            (6, None, None),
            (7, "example.org/fr/", "short"),
            (8, "http://notexample.net", "x" * 1200),
        ],
    }
    root = tmp_path_factory.mktemp("corpus")
    for name, schema in TABLES.items():
        spark.createDataFrame(rows[name], schema).repartition(2).write.parquet(f"{root}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{root}/empty/{name}.parquet")
    return str(root), rows


def test_url_verdicts(spark, tables):
    root, rows = tables
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.filter_urls(spark, root).collect()}
    for page_id, url, _ in rows["pages"]:
        place = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, rest = place.partition("/")
        host, path = re.sub("[A-Z]", lambda c: c[0].lower(), host), slash + rest
        fitting = [rule for rule in jobs.URL_RULES if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        rule = max(fitting, key=len, default=None)
        assert found[page_id] == (host, path, rule, jobs.URL_RULES.get(rule, "allow"))


def test_archived_pages(spark, tables):
    root, rows = tables
    found = {r.page_id: tuple(r)[1:] for r in jobs.archive_pages(spark, root).collect()}
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows["pages"]}
    for page_id, payload in payloads.items():
        first = max(other for other, body in payloads.items() if body == payload)
        revisit = len(payload) >= 1000 and first != page_id
        kind = "revisit" if revisit else "response"
        assert found[page_id] == (len(payload), hashlib.sha1(payload).hexdigest(), kind, first if revisit else None)


def test_quality_counts(spark, tables):
    root, rows = tables
    found = {r.doc_id: r for r in jobs.rate_quality(spark, root).collect()}
    for doc_id, text, *_ in rows["documents"]:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + at for k, window in enumerate(windows) if often[window] > 1 for at in range(8)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines.total() - len(lines), len(repeated), failed)
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == expected
        assert not (row.base_failed and row.kept)


def test_near_duplicate_groups(spark, tables):
    root, rows = tables
    prints = {}
    for doc_id, text, *_ in rows["documents"]:
        words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.group_near_duplicates(spark, root).collect()}
    assert found == {doc_id: (f"{prints[doc_id]:016x}", group[doc_id]) for doc_id in prints}


def test_quality_scores(spark, tables):
    root, rows = tables
    found = jobs.score_quality(spark, root).collect()
    assert {r.doc_id: r.held_out for r in found} == {row[0]: zlib.crc32(str(row[0]).encode()) % 3 == 1 for row in rows["documents"]}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)


def test_mixture_reaches_its_shares(spark, tables):
    root, rows = tables
    totals, n_words = defaultdict(float), {row[0]: len((row[1] or "").split()) for row in rows["documents"]}
    for row in jobs.mix_domains(spark, root).collect():
        assert row.rate >= 0
        for domain in jobs.DOMAIN_WEIGHTS:
            totals[domain] += row.rate * n_words[row.doc_id] * row[f"{domain}_chance"]
    for domain, weight in jobs.DOMAIN_WEIGHTS.items():
        assert totals[domain] / sum(totals.values()) == pytest.approx(weight, abs=0.01)


@pytest.mark.parametrize("question", [jobs.filter_urls, jobs.archive_pages, jobs.rate_quality, jobs.group_near_duplicates, jobs.score_quality, jobs.mix_domains, jobs.encode_by_trie, jobs.drop_repeats, jobs.keep_first_passages])
def test_empty_tables(spark, tables, question):
    assert question(spark, f"{tables[0]}/empty").isEmpty()
