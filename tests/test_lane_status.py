"""The lane dashboard agrees with the jobs it summarizes."""

from __future__ import annotations

import pytest

from lanevault.plans import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def status(spark, request):
    root = data_dir(request.param)
    return root, {r.r1_path: r for r in jobs.lane_status(spark, root).collect()}


def test_one_row_per_lane_r1(spark, status):
    root, rows = status
    df = jobs.lane_status(spark, root)
    assert df.count() == len(rows)


def test_unarchived_lanes_are_the_unlisted_folders(spark, status):
    root, rows = status
    unarchived = {r.path for r in jobs.unarchived_lanes(spark, root).collect()}
    assert unarchived == {p for p, r in rows.items() if not r.archive_listed}


def test_requests_and_verdicts_match(spark, status):
    root, rows = status
    effective = {r.r1_path: r.request_id for r in jobs.effective_requests(spark, root).collect()}
    verdicts = {r.request_id: ("accepted" if r.accepted else r.reason) for r in jobs.request_verdicts(spark, root).collect()}
    for path, row in rows.items():
        assert row.request_id == effective.get(path)
        assert row.verdict == (verdicts.get(row.request_id) if row.request_id is not None else None)
        assert row.roles_present[0] == "R1"
        if row.stage == "unrequested":
            assert row.request_id is None and not row.archive_listed and row.copy_state is None
