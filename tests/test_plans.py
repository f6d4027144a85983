"""Physical plans: parsing and checks stay in the JVM, listings never read file content."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lanevault.operators.checks import check_path_vs_header
from lanevault.plans.estate import Estate, spread_by_path
from tests.conftest import data_dir

PYTHON_NODES = ("EvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF", "MapInArrow")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def estate(spark):
    return Estate(spark, data_dir("sf0.01"))


def test_catalog_and_checks_run_without_python(estate):
    # Heads are decoded once and checkpointed; everything after is JVM expressions.
    estate.headers
    plan = plan_of(check_path_vs_header(estate.wide_catalog))
    assert not any(node in plan for node in PYTHON_NODES)


def test_verdicts_run_without_python_after_decoding(estate):
    estate.request_headers
    plan = plan_of(estate.verdicts)
    assert not any(node in plan for node in PYTHON_NODES)


def test_parse_filters_are_pushed_to_the_scan(estate):
    from lanevault.plans import jobs

    plan = plan_of(jobs.unarchived_lanes(estate.spark, estate.root))
    # The file scan under /seq/ and the folder scan both filter inside the Parquet reader.
    assert "Not(EqualTo(is_dir,true)), StringStartsWith(path,/seq/)]" in plan
    assert "EqualTo(is_dir,true), IsNotNull(path)]" in plan


def test_larger_tables_get_more_tasks_not_larger_ones(spark):
    for rows in (1000, 4000):
        paths = spark.range(rows).selectExpr("concat('/seq/', id) AS path")
        sizes = [r["count"] for r in spread_by_path(paths, 100).groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == rows and len(sizes) == rows // 100 and max(sizes) < 200
