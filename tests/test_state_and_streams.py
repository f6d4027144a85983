"""Merged state tables, streaming jobs, run families and manifests checked against brute force."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lanevault.operators import runs
from lanevault.operators.components import flowcell_run_components
from lanevault.operators.state import header_table_upsert, ingest_listing
from lanevault.plans import jobs
from lanevault.plans.estate import Estate
from lanevault.streaming.copies import stream_copy_progress
from lanevault.streaming.listing import new_r1_files_batch, stream_listing_dedup, stream_new_r1_files, stream_ready_lanes
from tests.compare import rows_of_spark
from tests.conftest import data_dir
from tests.estate_builder import SCHEMAS, at


@pytest.fixture(scope="module")
def estate(spark):
    return Estate(spark, data_dir("sf0.01"))


def fresh() -> str:
    return tempfile.mkdtemp(prefix="lanevault-run-")


def same(a, b) -> bool:
    cols = sorted(a.columns)
    return rows_of_spark(a, cols) == rows_of_spark(b.select(*a.columns), cols)


def split(df, parts: int, key: str = "path"):
    return [df.where(F.abs(F.hash(key)) % parts == i) for i in range(parts)]


def test_listing_merge_is_order_free_and_idempotent(spark, estate):
    whole = ingest_listing(estate.fs, fresh())
    state = fresh()
    for part in reversed(split(estate.fs, 3)):
        merged = ingest_listing(part, state)
    assert same(whole, merged)
    again = ingest_listing(estate.fs, state)
    assert same(whole, again)
    assert whole.count() == whole.select("path").distinct().count()


def files_of(folder: str) -> dict[str, float]:
    return {f"{at}/{name}": os.stat(f"{at}/{name}").st_mtime for at, _, names in os.walk(folder) for name in names if name.startswith("part-")}


def test_second_run_goes_on_from_the_first(spark, estate):
    state, late = fresh(), fresh()
    estate.fs.where("path LIKE '%R1%'").write.parquet(f"{late}/fs_entries.parquet")
    jobs.ingest_listing(spark, late, kept=state)
    assert same(jobs.ingest_listing(spark, estate.root), jobs.ingest_listing(spark, estate.root, kept=state))


def test_empty_batches_change_nothing(spark, estate):
    state = fresh()
    assert ingest_listing(estate.fs.limit(0), state).isEmpty()
    assert header_table_upsert(estate.heads.limit(0), estate.machine_types, f"{state}/heads").isEmpty()
    merged = ingest_listing(estate.fs.limit(50), state)
    assert same(merged, ingest_listing(estate.fs.limit(0), state))


def test_header_table_is_order_free(spark, estate):
    whole = header_table_upsert(estate.heads, estate.machine_types, fresh())
    state = fresh()
    heads = estate.heads.withColumn("__late", F.col("captured_at") > F.lit("2023-01-01"))
    for late in (True, False):
        merged = header_table_upsert(heads.where(F.col("__late") == late).drop("__late"), estate.machine_types, state)
    assert same(whole, merged)
    parsed = estate.headers.select("path", "instrument", "lane", "fastq_id", "header_error")
    assert same(parsed, whole.select("path", "instrument", "lane", "fastq_id", "header_error"))


def stream_of(spark, df, name: str, parts: int, key: str = "path"):
    """Write ``df`` as several files arriving one per trigger, in no particular order."""
    folder = fresh()
    for i, part in enumerate(reversed(split(df, parts, key))):
        part.coalesce(1).write.parquet(f"{folder}/{name}/part={i}")
        os.replace(f"{folder}/{name}/part={i}", f"{folder}/{name}/{i}")
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/{name}/*")


def test_stream_dedup_equals_distinct(spark, estate):
    stream = stream_of(spark, estate.fs, "fs_entries", 3)
    out = fresh()
    got = stream_listing_dedup(stream, f"{out}/rows", f"{out}/ck")
    assert same(estate.fs.distinct(), got)


def test_stream_new_r1_files(spark, estate):
    stream = stream_of(spark, estate.fs, "fs_entries", 4)
    out = fresh()
    got = stream_new_r1_files(stream, f"{out}/o", f"{out}/ck")
    assert same(new_r1_files_batch(estate.fs), got)
    announced = spark.read.parquet(f"{out}/o/announcements")
    assert announced.count() == announced.select("path").distinct().count() == got.count()


def test_lanes_are_ready_once_all_files_settled(spark):
    run, out = "/seq/240822_M07715_0091_000000000-KQ4TZ", fresh()
    schema = SCHEMAS["fs_entries"]

    def listed(name: str, size: int | None, hour: int) -> tuple:
        return (f"{run}/{name}", size, False, at(0), at(hour), "c")

    def lane(role: str, lane: str = "L001_") -> str:
        return f"Undetermined_S0_{lane}{role}_001.fastq.gz"

    def ready(*rows: tuple) -> dict:
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(f"{out}/rows")
        stream = spark.readStream.schema(schema).parquet(f"{out}/rows")
        codes = Estate(spark, data_dir("sf0.001")).machine_types
        found = stream_ready_lanes(stream, codes, f"{out}/sizes", f"{out}/ck").collect()
        return {r.r1_path.removeprefix(f"{run}/"): tuple(r)[1:] for r in found}

    def hour(value: int):
        return at(value).replace(tzinfo=None)

    first = ready(
        *[listed(lane("R1"), size, h) for size, h in ((5, 1), (9, 3), (9, 4))], listed(lane("R2"), 9, 2), listed("SampleSheet.csv", 0, 5),
        listed("sample_sheet.csv", 1, 4), listed("deep/sample_sheet.csv", 1, 1), listed(lane("R1", ""), None, 1), listed(lane("R2", "L002_"), 1, 1),
    )
    assert first == {lane("R1"): (hour(4), None, ["I1", "I2"]), lane("R1", ""): (None, None, ["R1", "R2", "I1", "I2"])}
    # late rows: an earlier sighting of the final size, a newer size, and the index reads
    later = ready(listed(lane("R1"), 9, 2), listed(lane("R2"), 10, 7), listed(lane("R2"), 10, 7), listed(lane("I1"), 1, 8), listed(lane("I2"), 1, 6))
    assert later[lane("R1")] == (hour(7), hour(8), [])
    assert later[lane("R1", "")] == first[lane("R1", "")]


def test_run_families_match_union_find(spark, estate):
    names = runs.parse_run_names(estate.fs, estate.machine_types).where("parse_error is null").collect()
    parent = {n.name: n.name for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for n in names:
        by_key[("f", n.flowcell_id)].append(n.name)
        by_key[("r", n.instrument, n.run_number)].append(n.name)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.name: (r.family, r.family_size) for r in flowcell_run_components(runs.parse_run_names(estate.fs, estate.machine_types)).collect()}
    assert got == want
