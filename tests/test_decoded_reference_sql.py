"""Jobs that depend on FASTQ headers, against SQL over heads decoded in Python."""

from __future__ import annotations

import pandas as pd
import pytest

from lanevault.plans import jobs
from lanevault.reference_sql import decoded_reference_queries
from lanevault.sources.heads import decode_first_line
from tests.compare import assert_same, duck
from tests.conftest import data_dir

REFERENCE = decoded_reference_queries()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    con = duck(folder)
    heads = con.sql("SELECT path, captured_at, head_gz FROM fastq_heads").df()
    decoded = [decode_first_line(None if pd.isna(h) else h) for h in heads["head_gz"]]
    heads["header_line"] = [d[0] for d in decoded]
    heads["read_error"] = [d[1] for d in decoded]
    con.register("heads_decoded", heads)
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_decoded_reference(name, spark, folder, con):
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, REFERENCE[name], f"{name} at {folder}")
