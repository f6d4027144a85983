"""URL rules, archives, mixing, components and vector search, on small tables with odd rows."""

from __future__ import annotations

import gzip
import io

import numpy as np
import pytest

from lanevault.llm import mixing, url_filter, vector_graph, warc
from lanevault.operators.components import connected_components

RULES = {"net/": "block", "example.net/en/": "allow", "bad.org/": "block", "good.org/": "allow"}


def test_components_of_chain_and_star(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(1000, 1001 + n) for n in range(200)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (None, 1)], "a long, b long")
    found = {row.node: row.component for row in connected_components(edges).collect()}
    assert len({found[n] for n in range(201)}) == 1
    assert len({found[n] for n in range(1000, 1201)}) == 1
    assert len(found) == 402 and len(set(found.values())) == 2


def test_urls_follow_rules_and_aliases(spark):
    canonical = '<link rel="canonical" href="https://bad.org/x">'
    pages = [
        (1, "http://A.Example.NET/en/1?q", None),
        (2, "https://x.net/de/", ""),
        (3, "http://free.com/a", canonical),
        (4, "http://www.free.com/a/?utm_source=z", None),
        (5, "http://ok.com/", '<meta http-equiv="refresh" content="0; url=http://good.org/y">' + canonical.replace("/x", "/y")),
        (6, None, None),
        (7, "no scheme", None),
        (8, "http://moved.com", None),
    ]
    redirects = spark.createDataFrame([("http://moved.com", "http://bad.org/z")], "from_url string, to_url string")
    judged = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES, redirects)
    found = {row.page_id: tuple(row)[1:] for row in judged.collect()}
    assert found[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2] == ("x.net", "/de/", "net/", "block")
    assert [found[n][3] for n in range(3, 9)] == ["block", "block", "allow", "allow", "allow", "block"]
    assert found[6][:3] == found[7][:3] == ("", "", None)


@pytest.mark.parametrize(
    "target, expected",
    [
        ("page.html", "a.com/x/page.html"),
        ("../up/./z", "a.com/up/z"),
        ("../../..", "a.com/"),
        ("?a=1&amp;b=2", "a.com/x/y?a=1&b=2"),
        ("/top?next=http://b.com/", "a.com/top?next=http://b.com/"),
        ("//B.com/z#part", "b.com/z"),
        ("https://b.com/?a=1&#38;b=2", "b.com/?a=1&b=2"),
        ("mailto:me", None),
    ],
)
def test_link_targets_are_resolved(spark, target, expected):
    html = [f'<link rel="canonical" href="{target}">', f'<meta http-equiv="refresh" content="0; url={target}">']
    pages = spark.createDataFrame([("http://a.com/x/y?q=1", text) for text in html], "url string, html string")
    assert [row.b for row in url_filter.link_edges(pages).collect()] == [expected] * 2 * (expected is not None)


def test_only_whole_tracking_parameters_are_dropped(spark):
    names = {
        "a.com/?page=2&ref=x": "a.com?page=2",
        "a.com/?ref=x&page=2": "a.com?page=2",
        "a.com/?a=1&gclid=x&utm_source=y&b=2": "a.com?a=1&b=2",
        "a.com/?pref=1": "a.com?pref=1",
        "a.com/?ref=x&fbclid=y": "a.com",
    }
    rows = spark.createDataFrame([(name,) for name in names], "name string")
    found = rows.select("name", url_filter.canonical_address(rows["name"]).alias("canonical")).collect()
    assert {row.name: row.canonical for row in found} == names


def test_archives_come_back_with_revisits(spark):
    body = "é" * 600
    pages = [(1, "http://a/", body), (2, "http://b/", body), (3, None, None), (4, "http://c/", "short"), (5, "http://d/", "short")]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {row.page_id: (row.payload_bytes, row.record_type, row.refers_to) for row in warc.read_archives(files).collect()}
    assert found == {1: (1200, "revisit", 2), 2: (1200, "response", None), 3: (0, "response", None), 4: (5, "response", None), 5: (5, "response", None)}


def test_damaged_archives_are_refused():
    record = warc.record_bytes(1, "http://a/", b"x" * 70_000, None)
    assert [len(r.payload) for r in warc.read_records(io.BytesIO(record * 2))] == [70_000, 70_000]
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_records(io.BytesIO(record[:-9])))


def test_archives_of_other_writers_are_read():
    # made up for the test: a record without digests, and a header line without a space
    body = b"WARC/1.0\r\nWARC-Type:response\r\nContent-Length: 21\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhi\r\n\r\n"
    (record,) = warc.read_records(io.BytesIO(gzip.compress(body)))
    assert (record.headers["WARC-Type"], record.payload) == ("response", b"hi")


def test_rates_meet_targets(spark):
    rows = [(n, 100.0, [0.9, 0.1] if n % 2 else [0.2, 0.8]) for n in range(100)]
    members = spark.createDataFrame(rows, "doc_id long, tokens double, chances array<double>")
    fitted = mixing.fit_rates(members, [5000.0, 2000.0]).collect()
    assert all(row.rate >= 0 for row in fitted)
    for k, target in enumerate((5000, 2000)):
        assert sum(row.tokens * row.rate * row.chances[k] for row in fitted) == pytest.approx(target, rel=0.01)


def test_scarce_domains_reach_their_share(spark):
    texts = ["bad awful wrong text" if n % 50 == 0 else "fine clear good prose" for n in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "if(doc_id % 50 = 0, 'poor', 'good') as domain")
    mixed = mixing.apply_rates(docs, mixing.mixing_rates(docs, labels, {"good": 0.9, "poor": 0.1}))
    assert mixed.where("text like 'bad%'").count() / mixed.count() == pytest.approx(0.1, abs=0.02)


def test_search_finds_nearest_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 16)).astype(np.float32)
    vectors[500:520] = vectors[7]
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, vec array<float>")
    found = vector_graph.search(vector_graph.build_index(table, 5), table.where("vec_id % 50 = 0 or vec_id = 7"), 5).collect()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for row in found:
        scores = units @ units[row.query_id]
        scores[row.query_id] = -2
        hits += row.vec_id in np.lexsort((np.arange(600), -scores.round(9)))[:5]
    assert len(found) == 13 * 5 and hits >= 0.9 * len(found)
    assert [row.vec_id for row in sorted(found, key=lambda r: r.rank) if row.query_id == 7] == [500, 501, 502, 503, 504]
