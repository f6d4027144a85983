"""Streaming jobs over the crawler listing.

``stream_listing_dedup`` drops exact re-emissions with the state store, so
each distinct listing row reaches the sink once whatever its delay; the file
sink and checkpoint make a restart resume without duplicates.

``stream_new_r1_files`` announces each lane R1 file once, using the state
store to remember announced paths, and keeps per-path sightings in batch-id
partitions that are overwritten on replay, so a restarted query neither loses
nor repeats output; a late row that is older than an earlier sighting updates
the path's statistics but never re-announces it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanevault.functions.text import base_name
from lanevault.operators.names import R1_NAME_PATTERN
from lanevault.operators.runs import locate_runs
from lanevault.sources import bucketed
from lanevault.sources.listing import LISTING_COLUMNS
from lanevault.sources.machine_types import MachineTypes
from lanevault.streaming.sources import run_available, use_rocksdb_state


def stream_listing_dedup(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Write each distinct listing row once to the Parquet table at ``sink``; return the table."""
    spark = stream.sparkSession
    use_rocksdb_state(spark)
    q = (
        stream.select(*LISTING_COLUMNS)
        .dropDuplicates(LISTING_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    run_available(q)
    return spark.read.parquet(sink)


def _r1_rows(df: DataFrame) -> DataFrame:
    return df.where(~F.col("is_dir") & F.col("path").startswith("/seq/") & base_name("path").rlike(R1_NAME_PATTERN))


def _first_sighting():
    # Earliest listing, then smallest size with nulls last.
    return F.min(F.struct("listed_at", F.col("size_bytes").isNull().alias("no_size"), "size_bytes"))


def stream_new_r1_files(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Announce new lane R1 files; return the final per-path table.

    Two queries share the stream. Announcements drop every path already seen
    (kept in the state store), so each path is written once to
    ``out_dir/announcements``, in the micro-batch that first lists it.
    Sightings are aggregated per micro-batch into ``out_dir/sightings``,
    partitioned by batch id and overwritten on replay, and the final table
    folds them together, so late and repeated rows update the statistics
    without repeating an announcement.
    """
    spark = stream.sparkSession
    use_rocksdb_state(spark)
    r1 = _r1_rows(stream)

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = batch.groupBy("path").agg(_first_sighting().alias("first"), F.count("*").alias("sightings"))
        (
            seen.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{out_dir}/sightings")
        )

    sightings = r1.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/sightings")
    announcements = (
        r1.dropDuplicates(["path"])
        .select("path", "listed_at", "size_bytes")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/announcements")
    )
    queries = [
        sightings.trigger(availableNow=True).start(),
        announcements.trigger(availableNow=True).start(f"{out_dir}/announcements"),
    ]
    for q in queries:
        run_available(q)
    return new_r1_files_table(spark.read.parquet(f"{out_dir}/sightings"))


def new_r1_files_table(sightings: DataFrame) -> DataFrame:
    """Per path: first listing time, the size then, and all sightings so far."""
    per = sightings.groupBy("path").agg(F.min("first").alias("first"), F.sum("sightings").alias("sightings"))
    return per.select(
        "path",
        F.col("first.listed_at").alias("first_listed_at"),
        F.col("first.size_bytes").alias("first_size"),
        F.col("sightings").cast("bigint").alias("sightings"),
    )


def new_r1_files_batch(fs_entries: DataFrame) -> DataFrame:
    """The same table computed in one batch (what the stream converges to)."""
    rows = _r1_rows(fs_entries)
    per = rows.groupBy("path").agg(_first_sighting().alias("first"), F.count("*").alias("sightings"))
    return new_r1_files_table(per)


LANE_FILE = r"^(.*/Undetermined_S0_(?:L00[1-8]_)?)(R1|R2|I1|I2)(_001\.fastq\.gz)\z"
SHEET_FILE = r"/(sample_sheet|SampleSheet)\.csv\z"
ROLES = ("R1", "R2", "I1", "I2", "sheet")


def _sizes(kept: DataFrame | None, batch: DataFrame) -> DataFrame:
    """When each size of a path was first and last listed."""
    rows = batch if kept is None else kept.unionByName(batch)
    return rows.groupBy("run_folder", "path", "size_bytes").agg(F.min("first_listed").alias("first_listed"), F.max("last_listed").alias("last_listed"))


def stream_ready_lanes(stream: DataFrame, machine_types: MachineTypes, out_dir: str, checkpoint: str) -> DataFrame:
    """Tell for each sequenced lane when its files and sample sheet had their final sizes.

    The sizes seen so far are kept at ``out_dir``, in buckets of run folders, of which a
    micro-batch rewrites those it has rows for. Late, repeated and replayed
    rows change nothing that they should not: only the first and last listing of each size count.
    """

    def process(batch: DataFrame, _: int) -> None:
        files = batch.where(~F.col("is_dir") & F.col("path").startswith("/seq/") & (F.col("path").rlike(LANE_FILE) | F.col("path").rlike(SHEET_FILE)))
        located = locate_runs(files, machine_types).where("run_folder IS NOT NULL")
        seen = located.select("run_folder", "path", "size_bytes", F.col("listed_at").alias("first_listed"), F.col("listed_at").alias("last_listed"))
        bucketed.merge(_sizes(None, seen), out_dir, "run_folder", _sizes)

    query = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(query)
    seen = bucketed.read(stream.sparkSession, out_dir)
    columns = "run_folder string, path string, size_bytes long, first_listed timestamp, last_listed timestamp"
    return ready_lanes(stream.sparkSession.createDataFrame([], columns) if seen is None else seen)


def ready_lanes(sizes: DataFrame) -> DataFrame:
    """``r1_path, reads_ready_at, all_ready_at, waiting_for`` from when each size of a file was listed.

    A file settles when its last known size was first listed, and never if that size is unknown.
    """
    final = sizes.groupBy("run_folder", "path").agg(F.max(F.struct("last_listed", "size_bytes", "first_listed")).alias("last"))
    settled = final.select("run_folder", "path", F.when(F.col("last.size_bytes").isNotNull(), F.col("last.first_listed")).alias("settled_at"))
    beside_run = F.regexp_replace("path", SHEET_FILE, "") == F.col("run_folder")
    sheets = settled.where(F.col("path").rlike(SHEET_FILE) & beside_run).groupBy("run_folder").agg(F.min("settled_at").alias("sheet"))
    files = settled.where(F.col("path").rlike(LANE_FILE)).withColumns(
        {"r1_path": F.regexp_replace("path", LANE_FILE, "$1R1$3"), "role": F.regexp_extract("path", LANE_FILE, 2)}
    )
    times = [F.max(F.when(F.col("role") == role, F.col("settled_at"))).alias(role) for role in ROLES[:4]]
    lanes = files.groupBy("run_folder", "r1_path").agg(F.bool_or(F.col("role") == "R1").alias("listed"), *times).where("listed")
    lanes = lanes.join(sheets, "run_folder", "left")

    def all_of(*names: str) -> Column:
        return F.when(reduce(Column.__and__, (F.col(name).isNotNull() for name in names)), F.greatest(*names))

    waiting = F.array_compact(F.array(*[F.when(F.col(role).isNull(), F.lit(role)) for role in ROLES]))
    return lanes.select("r1_path", all_of("R1", "R2", "sheet").alias("reads_ready_at"), all_of(*ROLES).alias("all_ready_at"), waiting.alias("waiting_for"))
