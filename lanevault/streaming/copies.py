"""Live copy state of every archive folder from the copy workers' event stream.

Events are kept in a table bucketed by archive folder, each ``event_id`` once.
A micro-batch merges its events into the buckets of its own folders and works
out these folders' state anew. States are partitions keyed by batch id and
overwritten on replay, so a restart never counts an event twice. The current
state of a folder is its row from the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.operators.copylog import copy_progress
from lanevault.sources import bucketed
from lanevault.streaming.sources import run_available


def _each_event_once(kept: DataFrame | None, batch: DataFrame) -> DataFrame:
    return (batch if kept is None else kept.unionByName(batch)).dropDuplicates(["event_id"])


def stream_copy_progress(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        events = bucketed.merge(batch, f"{out_dir}/events", "archive_path", _each_event_once)
        if events is None:
            return
        state = copy_progress(events.join(batch.select("archive_path").distinct(), "archive_path", "left_semi"))
        write = state.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        write.partitionBy("batch_id").parquet(f"{out_dir}/state")

    q = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(q)
    return current_copy_state(spark.read.parquet(f"{out_dir}/state"))


def current_copy_state(state: DataFrame) -> DataFrame:
    latest = state.groupBy("archive_path").agg(F.max("batch_id").alias("batch_id"))
    return state.join(latest, ["archive_path", "batch_id"]).drop("batch_id")

