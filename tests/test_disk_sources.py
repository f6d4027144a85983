"""The data sources that read a disk directly."""

from __future__ import annotations

import gzip
import os
import time

import pytest
from pyspark.sql import functions as F

from lanevault.sources.disk_changes import DiskChangeSource
from lanevault.sources.fastq_scan import scan_fastq_files, scan_lane
from lanevault.sources.fastq_source import FastqHeaderSource


def put(path: str, content: bytes) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(content)
    return path


def test_scans_find_cut_foreign_and_unpaired_reads(spark, scratch):
    def reads(*headers: str) -> bytes:
        return "".join(f"@{header} 1:N:0\nACGT\n+\nFFFF \n" for header in headers).encode()

    whole = reads("M1:7:F:1:a", "M1:7:F:1:b", "M1:7:F:2:c")
    lane = f"{scratch}/seq/run/Undetermined_S0_L001_%s_001.fastq.gz"
    put(lane % "R1", gzip.compress(whole[:70]) + gzip.compress(whole[70:]) + b"\0" * 9)
    put(lane % "R2", gzip.compress(reads("M1:7:F:1:a", "M1:7:F:1:x")[:-1]))
    put(lane % "I1", gzip.compress(whole)[:-9])
    put(lane % "I2", gzip.compress(whole[:-4] + b"\n"))
    bare = f"{scratch}/seq/run/Undetermined_S0_%s_001.fastq.gz"
    put(bare % "R2", gzip.compress(whole))
    put(bare % "I1", b"")
    put(bare % "I2", gzip.compress(whole + b"@\n") + b"garbage")
    put(f"{scratch}/seq/run/sample_R1.fastq.gz", b"")
    paths = spark.createDataFrame([(f"/seq/run/{name}",) for name in os.listdir(f"{scratch}/seq/run")], "path string")
    found = {r.path.split("S0_")[1][:-13]: tuple(r)[1:] for r in scan_fastq_files(paths, scratch).collect()}
    none = (None, None, None)
    assert found == {
        "L001_R1": (None, 3, 1, 0), "L001_R2": (None, 2, 0, 2), "L001_I1": ("unreadable", *none), "L001_I2": ("bad_record", *none),
        "R2": (None, 3, 1, None), "I1": ("empty_file", *none), "I2": ("unreadable", *none),
    }


def test_files_of_a_lane_are_read_once(scratch, monkeypatch):
    lane = [f"{scratch}/Undetermined_S0_{role}_001.fastq.gz" for role in ("R1", "R2", "I1")]
    for path, names in zip(lane, ("ab", "a", "abc")):
        put(path, gzip.compress("".join(f"@M1:7:F:1:{name} 1\nA\n+\nF\n" for name in names).encode()))
    opened, open_file = [], gzip.open
    monkeypatch.setattr(gzip, "open", lambda path: opened.append(path) or open_file(path))
    assert scan_lane(lane[0], lane) == [(None, 2, 0, 0), (None, 1, 0, 1), (None, 3, 0, 1)]
    assert opened == lane


@pytest.fixture
def headers(spark, scratch):
    spark.dataSource.register(FastqHeaderSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    put(f"{scratch}/run1/a.fastq.gz", gzip.compress(b"@one\nACGT"))
    put(f"{scratch}/run1/deep/b.fastq.gz", gzip.compress(b"@two"))
    put(f"{scratch}/run2/c.fastq.gz", b"")
    put(f"{scratch}/run2/sheet.csv", b"x")
    put(f"{scratch}/top.fastq", b"@plain text\n")
    return spark.read.format("fastq_headers").load(scratch)


def test_first_lines_of_all_files(headers, scratch):
    found = {(r.folder, r.path.removeprefix(scratch), r.header_line, r.read_error) for r in headers.collect()}
    assert found == {
        ("run1", "/run1/a.fastq.gz", "@one", None),
        ("run1", "/run1/deep/b.fastq.gz", "@two", None),
        ("run2", "/run2/c.fastq.gz", None, "empty_file"),
        (None, "/top.fastq", None, "unreadable"),
    }


def test_a_folder_filter_opens_only_that_folder(headers, scratch):
    one = headers.where(F.col("folder") == "run1")
    assert one.rdd.getNumPartitions() == 1
    assert sorted(r.header_line for r in one.collect()) == ["@one", "@two"]
    assert [r.read_error for r in headers.where("folder IN ('run2', 'none') AND size_bytes = 0").collect()] == ["empty_file"]
    assert headers.where("folder = 'none'").isEmpty()


def test_changes_come_once_also_after_a_restart(spark, scratch):
    spark.dataSource.register(DiskChangeSource)
    seen: list[list[str]] = []

    def run() -> list[str]:
        time.sleep(0.7)
        seen.append([])
        stream = spark.readStream.format("disk_changes").load(f"{scratch}/disk")
        query = stream.writeStream.foreachBatch(lambda batch, _: seen[-1].extend(r.path.removeprefix(f"{scratch}/disk") for r in batch.collect()))
        query = query.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
        return sorted(seen[-1])

    put(f"{scratch}/disk/a/1", b"x")
    put(f"{scratch}/disk/top", b"x")
    assert run() == ["/a/1", "/top"]
    assert run() == []
    old = put(f"{scratch}/disk/b/c/2", b"y")
    os.utime(old, (1, 1))  # a copy that keeps its old date is new here all the same
    assert run() == ["/b/c/2"]
    put(f"{scratch}/disk/a/1", b"longer")
    assert run() == ["/a/1"]
