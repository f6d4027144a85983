"""Every job that has reference SQL returns exactly what that SQL returns."""

from __future__ import annotations

import pytest

from lanevault.plans import jobs
from lanevault.reference_sql import reference_queries
from tests.compare import assert_same, duck
from tests.conftest import data_dir

REFERENCE = reference_queries()


# sf0.01, plus a small copy of the tables with nulls, repeated rows and keys.
SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference(name, spark, folder, con):
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, REFERENCE[name], f"{name} at {folder}")
