"""Numbers the rows of a table in order, without bringing them into one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanevault.config import shared_dir

#: Lower bits of ``monotonically_increasing_id``, which count within a partition.
_WITHIN = 33


def number_rows(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """``rows`` with the long column ``place``: 0, 1, 2, ... in the order of ``keys``.

    Ranges of keys are sorted in tasks of their own, so that keys should tell
    most rows apart; rows with equal keys are numbered in any order. Only the
    number of rows in each range reaches the driver.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    ranges = rows.checkpoint().repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranges = ranges.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", _WITHIN)
    sizes = sorted(tuple(row) for row in ranges.groupBy(part.alias("part")).count().collect())
    starts = accumulate((n for _, n in sizes), initial=0)
    before = spark.createDataFrame([(number, start) for (number, _), start in zip(sizes, starts)], "part long, before long")
    within = F.col("place").bitwiseAND(F.lit((1 << _WITHIN) - 1))
    numbered = ranges.withColumn("part", part).join(F.broadcast(before), "part")
    return numbered.withColumn("place", within + F.col("before")).drop("part", "before")
