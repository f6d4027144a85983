"""The archive job end to end on real files in a fresh folder."""

from __future__ import annotations

import gzip
import hashlib
import os
import stat
import tempfile

import pytest
from pyspark.sql import functions as F
from tests.estate_builder import  at

RUN = "240822_M07715_0091_000000000-KQ4TZ"


def write_fastq(path: str, header: str, bases: int) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as fh:
        for i in range(2):
            fh.write(f"{header}\n{'ACGT' * (bases // 4)}\n+\n{'F' * (bases // 4 * 4)}\n")


def build_storage() -> str:
    root = tempfile.mkdtemp(prefix="lanevault-storage-")
    folder = f"{root}/seq/{RUN}"
    for lane in (1, 2, 4):
        for role in ("R1", "R2", "I1", "I2"):
            bases = 12 if role.startswith("I") else 252
            header = f"@M07715:91:000000000-KQ4TZ:{lane}:1101:1000:1000 {role[1]}:N:0:ACGTTGCA+CATGGTAC"
            write_fastq(f"{folder}/Undetermined_S0_L00{lane}_{role}_001.fastq.gz", header, bases)
    open(f"{folder}/sample_sheet.csv", "w").close()
    return root


def md5(path: str) -> str:
    with open(path, "rb") as fh:
        return hashlib.md5(fh.read()).hexdigest()


def test_queue_append_is_idempotent(spark):
    from lanevault.operators.requests import append_to_queue

    new = spark.createDataFrame([("/seq/a",), ("/seq/b",)], "r1_path string")
    queue = spark.createDataFrame([("/seq/a",)], "r1_path string")
    assert [r.r1_path for r in append_to_queue(new, queue).collect()] == ["/seq/b"]
    assert append_to_queue(new, new).count() == 0
