"""What the request queue passes on, and requests whose files no crawl has seen."""

from __future__ import annotations

import pytest

from lanevault.plans import jobs
from lanevault.plans.estate import Estate
from tests.estate_builder import EstateBuilder, at, lane_set, record

RUN = "240822_M07715_0091_000000000-KQ4TZ"
SHEET = f"/seq/{RUN}/sample_sheet.csv"


@pytest.fixture(scope="module")
def root(spark):
    builder = EstateBuilder().folder(f"/seq/{RUN}").file(SHEET, 0)
    paths = lane_set(builder, RUN, "M07715", "91", "000000000-KQ4TZ", 1)
    unseen = f"/seq/{RUN}/Undetermined_S0_L002_R1_001.fastq.gz"
    builder.rows["fastq_heads"].append((unseen, record("@M07715:91:000000000-KQ4TZ:3:1:1:1 1:N:0:ACGT"), at(2)))
    builder.request(paths["R1"], SHEET)
    builder.request(unseen, SHEET)
    builder.request("relative", SHEET)
    builder.request(paths["R1"], SHEET, request_id=9)
    builder.request(paths["R1"], SHEET, request_id=9)
    return builder.write(spark)


def test_collapsed_names_count_without_a_listing(spark, root):
    (row,) = jobs.unresolved_companions(spark, root).collect()
    assert (row.request_id, row.header_lane, row.name_lane) == (2, "3", "2")


def test_only_valid_requests_reach_the_gate(spark, root, scratch):
    problems = jobs.save_checked_requests(spark.read.parquet(f"{root}/archive_requests.parquet"), scratch)
    assert sorted((r.request_id, r.problem) for r in problems.collect()) == [(3, "relative_r1_path"), (9, "duplicate_id"), (9, "duplicate_id")]
    valid = spark.read.parquet(f"{scratch}/archive_requests.parquet")
    verdicts = Estate(spark, root, requests=valid).verdicts.collect()
    assert {r.request_id: r.reason for r in verdicts} == {1: None, 2: "missing_file"}


def test_a_queue_is_appended_to_once(spark, root, scratch):
    builder = EstateBuilder().folder(f"/seq/{RUN}")
    lane_set(builder, RUN, "M07715", "91", "000000000-KQ4TZ", 4)
    other, queue = builder.write(spark), f"{scratch}/queue"
    jobs.derive_requests_from_listing(spark, other).write.parquet(queue)
    lane_set(builder, RUN, "M07715", "91", "000000000-KQ4TZ", 5)
    for _ in range(2):
        queued = jobs.derive_requests_from_listing(spark, builder.write(spark), queue)
        assert sorted(r.r1_path[-20:-16] for r in queued.collect()) == ["L004", "L005"]
