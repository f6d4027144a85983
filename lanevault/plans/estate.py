"""One storage estate's tables and the derived frames the jobs share.

``Estate`` reads the raw tables from a folder and builds each derived frame
once per instance. Decoded header tables are checkpointed to the shared
folder, so a FASTQ head is decoded at most once per job and lineage stays
short when executors are lost.

Request jobs (read sets, checks, verdicts, plans) only ever look at the files
their requests name. Their frames are therefore built over the requested
paths only: the listing rows, heads and catalog rows of those paths are
selected with semi-joins first, so the per-file parsing runs on a few rows
per request instead of on every file of the estate.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanevault.config import shared_dir
from lanevault.operators.catalog import build_wide_catalog, fastq_paths
from lanevault.operators.checks import check_path_vs_header
from lanevault.operators.estate import located_listing
from lanevault.operators.destinations import archive_destinations, plan_archive_files
from lanevault.operators.headers import (
    decoded_latest_heads,
    missing_barcodes,
    non_digit_lanes,
    parse_fastq_headers,
)
from lanevault.operators.names import classify_fastq_names
from lanevault.operators.readsets import (
    candidate_member_paths,
    expand_read_sets,
    member_facts,
    missing_sample_sheets,
    mixed_run_sets,
    read_set_summary,
    unresolved_companions,
)
from lanevault.operators.verdicts import member_errors, request_verdicts
from lanevault.sources.listing import current_listing, listed_dir_paths, listed_file_paths
from lanevault.sources.machine_types import MachineTypes
from lanevault.sources.tables import ESTATE_TABLES, read_table, table_path


#: Listed files or captured heads that one task sorts.
ROWS_PER_TASK = 200_000


def table_stamps(spark: SparkSession, root: str) -> tuple:
    """Modification time and length of every estate table (changes when data is replaced)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamps = []
    for name in ESTATE_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            stamps.append((name, fs.getFileStatus(path).getModificationTime(), summary.getLength(), summary.getFileCount()))
    return tuple(stamps)


def spread_by_path(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` dealt by path over enough tasks that none gets many more than ``rows_per_task``.

    What a task sorts then stays the same size however large the table is. A
    table that the session's own number of tasks suffices for is left as it is.
    """
    tasks = math.ceil(rows.count() / rows_per_task)
    enough = tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows if enough else rows.repartition(tasks, "path")


class Estate:
    """Tables of one estate snapshot and the frames derived from them."""

    _open: dict = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Estate":
        """The shared instance for this session and snapshot of ``root``.

        Reports run against one snapshot reuse its materialized frames (decoded
        headers, request members, scoped listing); replacing or adding table
        files changes the stamps and gives a fresh instance.
        """
        key = (spark.sparkContext.applicationId, root, table_stamps(spark, root))
        estate = cls._open.get(key)
        if estate is None:
            cls._open = {k: v for k, v in cls._open.items() if k[:2] != key[:2]}
            estate = cls._open[key] = cls(spark, root)
        return estate

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        machine_types: DataFrame | None = None,
        requests: DataFrame | None = None,
        claimed_paths: DataFrame | None = None,
        fs_entries: DataFrame | None = None,
        fastq_heads: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root
        self._machine_types_df = machine_types
        self._requests_df = requests
        self._claimed_paths = claimed_paths
        self._given = {"fs_entries": fs_entries, "fastq_heads": fastq_heads}

    def table(self, name: str) -> DataFrame:
        given = self._given.get(name)
        return read_table(self.spark, self.root, name) if given is None else given

    # -- raw tables -----------------------------------------------------------

    @cached_property
    def fs(self) -> DataFrame:
        return self.table("fs_entries")

    @cached_property
    def heads(self) -> DataFrame:
        return self.table("fastq_heads")

    @cached_property
    def requests(self) -> DataFrame:
        if self._requests_df is not None:
            return self._requests_df
        return self.table("archive_requests")

    @cached_property
    def small_files(self) -> DataFrame:
        return self.table("small_files")

    @cached_property
    def copy_events(self) -> DataFrame:
        return self.table("copy_events")

    @cached_property
    def machine_types(self) -> MachineTypes:
        if self._machine_types_df is None:
            return MachineTypes.load(self.table("machine_type_lines"))
        return MachineTypes.of(self._machine_types_df)

    # -- estate-wide frames ---------------------------------------------------

    @cached_property
    def listing(self) -> DataFrame:
        """Current state per path (latest listing row)."""
        return current_listing(self.fs)

    @cached_property
    def located_listing(self) -> DataFrame:
        """The current listing with run folders and file-name fields, materialized once per snapshot."""
        return self._materialize(located_listing(self.listing, self.machine_types))

    @cached_property
    def file_paths(self) -> DataFrame:
        return listed_file_paths(self.fs)

    @cached_property
    def dir_paths(self) -> DataFrame:
        return listed_dir_paths(self.fs)

    @cached_property
    def decoded_heads(self) -> DataFrame:
        return decoded_latest_heads(self.heads)

    @cached_property
    def headers(self) -> DataFrame:
        """Parsed latest header of every captured path, materialized once."""
        return self.headers_for(None)

    def headers_for(self, paths: DataFrame | None) -> DataFrame:
        """Parsed latest headers of ``paths`` (all captured paths when None), checkpointed."""
        shared_dir(self.spark)
        heads = self.heads.select("path", "head_gz", "captured_at")
        if paths is None:
            heads = spread_by_path(heads)
        else:
            heads = heads.join(paths.select("path").distinct(), "path", "left_semi")
        return parse_fastq_headers(decoded_latest_heads(heads)).checkpoint(eager=True)

    @cached_property
    def wide_catalog(self) -> DataFrame:
        """Every listed FASTQ file with all parsed columns, materialized once per snapshot."""
        listed = spread_by_path(self.fs.select("path", "is_dir"))
        return self._materialize(build_wide_catalog(fastq_paths(listed), self.headers, self.machine_types))

    @cached_property
    def name_fields(self) -> DataFrame:
        return classify_fastq_names(self.fs)

    @cached_property
    def checks(self) -> DataFrame:
        return check_path_vs_header(self.wide_catalog)

    @cached_property
    def barcodes_missing(self) -> DataFrame:
        return missing_barcodes(self.headers)

    @cached_property
    def bad_lanes(self) -> DataFrame:
        return non_digit_lanes(self.headers)

    # -- request-scoped frames ------------------------------------------------

    @cached_property
    def request_headers(self) -> DataFrame:
        """Headers of every file a request can name, decoded in one pass."""
        return self.headers_for(candidate_member_paths(self.requests))

    @cached_property
    def r1_headers(self) -> DataFrame:
        """Headers of the requested R1 files: their lane names the companions."""
        r1 = self.requests.select(F.col("r1_path").alias("path"))
        return self.request_headers.join(r1, "path", "left_semi")

    def _materialize(self, df: DataFrame) -> DataFrame:
        """Checkpoint a frame that several jobs read, cutting its lineage."""
        shared_dir(self.spark)
        return df.checkpoint(eager=True)

    @cached_property
    def members(self) -> DataFrame:
        return self._materialize(expand_read_sets(self.requests, self.r1_headers))

    @cached_property
    def claimable_destinations(self) -> DataFrame:
        """Archive folders requests could write to, known before the listing is read."""
        return archive_destinations(self.requests, None, self.r1_headers, self.machine_types)

    @cached_property
    def request_paths(self) -> DataFrame:
        """Every path a request names: members (R1 included), sheets and archive folders."""
        return (
            self.members.select("path")
            .unionByName(self.requests.select(F.col("sample_sheet_path").alias("path")))
            .unionByName(
                self.claimable_destinations.select(F.col("archive_path").alias("path")).where(F.col("path").isNotNull())
            )
            .distinct()
        )

    @cached_property
    def request_fs(self) -> DataFrame:
        """Listing rows of requested paths only: the one scan of the listing request jobs need."""
        return self._materialize(self.fs.join(self.request_paths, "path", "left_semi"))

    @cached_property
    def request_file_paths(self) -> DataFrame:
        return listed_file_paths(self.request_fs)

    @cached_property
    def request_listing(self) -> DataFrame:
        return current_listing(self.request_fs)

    @cached_property
    def request_catalog(self) -> DataFrame:
        return self._materialize(
            build_wide_catalog(fastq_paths(self.request_fs), self.request_headers, self.machine_types)
        )

    @cached_property
    def request_checks(self) -> DataFrame:
        return check_path_vs_header(self.request_catalog)

    @cached_property
    def mixed_runs(self) -> DataFrame:
        return mixed_run_sets(self.members, self.request_headers)

    @cached_property
    def member_facts(self) -> DataFrame:
        return member_facts(
            self.members,
            self.request_file_paths,
            self.request_listing,
            self.request_checks,
            self.request_headers,
            missing_barcodes(self.request_headers),
        )

    @cached_property
    def set_summary(self) -> DataFrame:
        return read_set_summary(self.member_facts, self.mixed_runs)

    @cached_property
    def destinations(self) -> DataFrame:
        listed = self.request_fs.select("path")
        return self._materialize(archive_destinations(self.requests, listed, self.r1_headers, self.machine_types))

    @cached_property
    def destination_dirs(self) -> DataFrame:
        """Listed directories that some request would write to."""
        wanted = self.destinations.select(F.col("archive_path").alias("path")).where(F.col("path").isNotNull())
        taken = listed_dir_paths(self.request_fs.join(wanted, "path", "left_semi"))
        if self._claimed_paths is not None:
            taken = taken.unionByName(self._claimed_paths.select("path")).distinct()
        return taken

    @cached_property
    def unresolved(self) -> DataFrame:
        return unresolved_companions(self.members, self.r1_headers)

    @cached_property
    def sheets_missing(self) -> DataFrame:
        return missing_sample_sheets(self.requests, self.request_file_paths)

    @cached_property
    def verdicts(self) -> DataFrame:
        errors = member_errors(self.members, self.request_file_paths, self.request_catalog)
        return request_verdicts(
            self.requests,
            errors,
            self.set_summary,
            self.sheets_missing,
            non_digit_lanes(self.r1_headers),
            self.unresolved,
            self.destinations,
            self.destination_dirs,
        )

    @cached_property
    def plan(self) -> DataFrame:
        return plan_archive_files(self.members, self.destinations, self.requests)
