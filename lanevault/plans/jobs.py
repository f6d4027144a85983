"""Entry points: one function per question, each taking ``(spark, root)``.

``root`` is the folder holding the estate tables (``fs_entries.parquet`` and
so on). Jobs that keep or publish state write it under the session's shared
folder (``spark.checkpoint.dir``), each run in a fresh sub-folder unless the
caller passes a state location to the library function directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanevault.config import DEFAULT_MIN_FILE_SIZE, job_dir
from lanevault.operators import (
    checks,
    checksums,
    components,
    copylog,
    destinations,
    estate as estate_ops,
    headers,
    lanes,
    names,
    readsets,
    requests as request_ops,
    runs,
    samples,
    state,
    verdicts,
)
from lanevault.operators.catalog import CATALOG_COLUMNS
from lanevault.plans.archive import write_manifests
from lanevault.plans.estate import Estate
from lanevault.streaming import copies as stream_copies
from lanevault.streaming import listing as stream_listing
from lanevault.streaming import verdicts as stream_verdicts
from lanevault.streaming.sources import read_table_stream
from lanevault.sources.heads import read_first_lines as _read_first_lines
from lanevault.sources.machine_types import load_machine_types as _load_machine_types
from lanevault.sources.tables import read_table, table_path


def _estate(spark: SparkSession, root: str) -> Estate:
    return Estate.open(spark, root)


# ----------------------------------------------------------------- sources


def load_machine_types(spark: SparkSession, root: str) -> DataFrame:
    """Instrument code -> sequencer model, cleaned from the raw TSV lines (bundled codes as fallback)."""
    return _load_machine_types(_estate(spark, root).table("machine_type_lines"))


def read_first_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every captured FASTQ head with its decoded first line or the reason it cannot be read."""
    return _read_first_lines(_estate(spark, root).heads.select("path", "head_gz", "captured_at"))


def ingest_listing(spark: SparkSession, root: str, kept: str | None = None) -> DataFrame:
    """Merge the listing into a current-state table (one row per path), quarantining invalid rows.

    ``kept`` is the folder of an earlier run's state to go on from; without it the state starts empty.
    """
    return state.ingest_listing(_estate(spark, root).fs, kept or job_dir(spark, "listing_state", fresh=True))


def header_table_upsert(spark: SparkSession, root: str, kept: str | None = None) -> DataFrame:
    """Merge head captures into a header table keyed by path; later captures win.

    ``kept`` is the folder of an earlier run's table to go on from; without it the table starts empty.
    """
    e = _estate(spark, root)
    return state.header_table_upsert(e.heads, e.machine_types, kept or job_dir(spark, "header_table", fresh=True))


# ----------------------------------------------------------------- parsing


def parse_fastq_headers(spark: SparkSession, root: str) -> DataFrame:
    """The eight header fields, file id and header error of each path's latest capture."""
    return _estate(spark, root).headers


def locate_runs(spark: SparkSession, root: str) -> DataFrame:
    """The run folder (outermost run-shaped component) of every listed path."""
    e = _estate(spark, root)
    return runs.locate_runs(e.fs.select("path").distinct(), e.machine_types)


def parse_run_names(spark: SparkSession, root: str) -> DataFrame:
    """Every listed folder name parsed as a run name, or its first error."""
    e = _estate(spark, root)
    return runs.parse_run_names(e.fs, e.machine_types)


def classify_fastq_names(spark: SparkSession, root: str) -> DataFrame:
    """Lane, read-or-index and read number of every listed file name."""
    return _estate(spark, root).name_fields


def header_machine_types(spark: SparkSession, root: str) -> DataFrame:
    """The sequencer model named by each file's own header."""
    e = _estate(spark, root)
    return headers.header_machine_types(e.headers, e.machine_types)


def catalog_fastq_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalog clustered by path and return the written table."""
    e = _estate(spark, root)
    target = job_dir(spark, "catalog", fresh=True)
    cat = e.wide_catalog.select(*CATALOG_COLUMNS)
    cat.repartition("path").sortWithinPartitions("path").write.parquet(target)
    return spark.read.parquet(target)


def non_digit_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Headers whose lane is not a plain ASCII number."""
    return _estate(spark, root).bad_lanes


def missing_barcodes(spark: SparkSession, root: str) -> DataFrame:
    """Headers without an index barcode."""
    return _estate(spark, root).barcodes_missing


# ----------------------------------------------------------------- checks


def check_path_vs_header(spark: SparkSession, root: str) -> DataFrame:
    """Five run fields compared between each cleanly parsed file's header and its path."""
    return checks.check_path_vs_header(_estate(spark, root).wide_catalog)


def mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Every header field that disagrees with the file's folder or name, with both values."""
    return checks.mismatch_report(_estate(spark, root).wide_catalog)


def undersized_files(spark: SparkSession, root: str, min_file_size: int = DEFAULT_MIN_FILE_SIZE) -> DataFrame:
    """FASTQ files whose current size is not above the minimum archive size."""
    e = _estate(spark, root)
    return checks.undersized_files(e.listing, names.with_name_fields(e.listing.select("path")), min_file_size)


# ----------------------------------------------------------------- read sets


def expand_read_sets(spark: SparkSession, root: str) -> DataFrame:
    """The member files each archive request must contain, in role order."""
    return _estate(spark, root).members.select(*readsets.MEMBER_COLUMNS)


def missing_companions(spark: SparkSession, root: str) -> DataFrame:
    """Expected member files that are not listed."""
    e = _estate(spark, root)
    return readsets.missing_companions(e.members, e.request_file_paths)


def mixed_run_sets(spark: SparkSession, root: str) -> DataFrame:
    """Members whose header names another run than their R1's header."""
    return _estate(spark, root).mixed_runs


def missing_sample_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose sample sheet is not a listed file."""
    return _estate(spark, root).sheets_missing


def unresolved_companions(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose companion names collapse onto the R1 file."""
    return _estate(spark, root).unresolved


def read_set_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-file checks rolled up to one row per request."""
    return _estate(spark, root).set_summary


def archive_destinations(spark: SparkSession, root: str) -> DataFrame:
    """The archive folder and manifest each request would write (dry run)."""
    return _estate(spark, root).destinations.select(*destinations.DESTINATION_COLUMNS)


def destination_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose folder exists or is claimed by an earlier request."""
    e = _estate(spark, root)
    return destinations.destination_conflicts(e.destinations, e.destination_dirs)


def plan_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Destination name of every member file and sheet of each request (dry run)."""
    return _estate(spark, root).plan.select(*destinations.PLAN_COLUMNS)


def request_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The archive gate: accepted or not, first fatal reason and warnings per request."""
    return _estate(spark, root).verdicts


def verdict_summary(spark: SparkSession, root: str) -> DataFrame:
    """Request outcomes counted per policy and reason."""
    e = _estate(spark, root)
    return verdicts.verdict_summary(e.verdicts, e.requests)


# ----------------------------------------------------------------- request queue


def effective_requests(spark: SparkSession, root: str) -> DataFrame:
    """The submission that counts per R1 file, with defaults filled in."""
    return request_ops.effective_requests(_estate(spark, root).requests)


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine malformed requests to a table and return the problem rows.

    The others are saved beside it (see ``save_checked_requests``), where the gate can take them from.
    """
    tables = job_dir(spark, "checked_requests", fresh=True)
    return save_checked_requests(_estate(spark, root).requests, tables).select("request_id", "problem")


def save_checked_requests(requests: DataFrame, tables: str) -> DataFrame:
    """Write ``archive_requests.parquet``, the valid requests, and ``quarantine.parquet`` to ``tables``; return the latter."""
    valid, quarantine = request_ops.validate_requests(requests)
    valid.write.parquet(table_path(tables, "archive_requests"))
    quarantine.write.parquet(table_path(tables, "quarantine"))
    return read_table(requests.sparkSession, tables, "quarantine")


def derive_requests_from_listing(spark: SparkSession, root: str, queue: str | None = None) -> DataFrame:
    """Append default requests for unrequested R1 files to a request queue and return the queue.

    ``queue`` is the table to append to; R1 files that it holds are left out. Without it a new one is begun.
    """
    e = _estate(spark, root)
    new = request_ops.derive_requests_from_listing(e.listing, e.requests, e.machine_types)
    queued = spark.read.parquet(queue) if queue else None
    queue = queue or job_dir(spark, "request_queue", fresh=True)
    request_ops.append_to_queue(new, queued).write.mode("append").parquet(queue)
    return spark.read.parquet(queue)


def premature_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests submitted before their R1 file reached its final size."""
    e = _estate(spark, root)
    return request_ops.premature_requests(e.requests, e.fs)


# ----------------------------------------------------------------- copy log


def copy_throughput_daily(spark: SparkSession, root: str) -> DataFrame:
    """Copy activity per UTC day from the copy workers' log."""
    return copylog.copy_throughput_daily(_estate(spark, root).copy_events)


def copy_retry_stats(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, failures and publication per archive folder."""
    return copylog.copy_retry_stats(_estate(spark, root).copy_events)


def resume_interrupted_archives(spark: SparkSession, root: str) -> DataFrame:
    """Folders whose copying never reached publication, with where it stopped."""
    return copylog.resume_interrupted_archives(_estate(spark, root).copy_events)


def archive_lag(spark: SparkSession, root: str) -> DataFrame:
    """Hours from each published folder's R1 modification to its publication."""
    e = _estate(spark, root)
    return copylog.archive_lag(e.copy_events, e.listing)


def copy_size_drift(spark: SparkSession, root: str) -> DataFrame:
    """Archived files whose source changed size or disappeared after the copy."""
    e = _estate(spark, root)
    return copylog.copy_size_drift(e.copy_events, e.listing)


def reconcile_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every published or listed archive folder: complete, damaged, lost or unrecorded."""
    e = _estate(spark, root)
    return copylog.reconcile_archives(e.copy_events, e.table("job_copies"), e.fs)


def archive_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Read files and bytes archived per UTC day by the archive job."""
    return copylog.archive_throughput(_estate(spark, root).table("job_copies"))


def request_latency(spark: SparkSession, root: str) -> DataFrame:
    """Hours from each archived request's submission to its folder's publication."""
    e = _estate(spark, root)
    return copylog.request_latency(e.requests, e.table("job_copies"))


# ----------------------------------------------------------------- estate reports


def load_samples(spark: SparkSession, root: str) -> DataFrame:
    """Every sample of the captured sample sheets; sheets without any are saved as a quarantine table."""
    e = _estate(spark, root)
    base = job_dir(spark, "samples", fresh=True)
    samples.read_sheets(e.small_files, e.machine_types).write.parquet(f"{base}/sheets")
    sheets = spark.read.parquet(f"{base}/sheets")
    samples.sheets_without_samples(sheets).write.parquet(f"{base}/quarantine")
    return samples.sample_table(sheets, e.fs, e.machine_types)


def reclaimable_space(spark: SparkSession, root: str) -> DataFrame:
    """Per run folder, the lane files that have an intact archive copy and their size."""
    e = _estate(spark, root)
    return estate_ops.reclaimable_space(e.listing, e.machine_types)


def run_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes, lanes, machine type and run date per run folder under /seq/."""
    e = _estate(spark, root)
    return estate_ops.run_inventory(e.located_listing, e.machine_types)


def storage_by_machine_month(spark: SparkSession, root: str) -> DataFrame:
    """Stored bytes and runs per machine type and month."""
    e = _estate(spark, root)
    return estate_ops.storage_by_machine_month(estate_ops.run_inventory_full(e.located_listing, e.machine_types))


def instrument_activity(spark: SparkSession, root: str) -> DataFrame:
    """Runs and stored bytes per instrument and year."""
    e = _estate(spark, root)
    return estate_ops.instrument_activity(estate_ops.run_inventory_full(e.located_listing, e.machine_types))


def unknown_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Instrument codes of run-shaped folders that the machine table lacks."""
    e = _estate(spark, root)
    return runs.unknown_instruments(e.fs, e.machine_types)


def flowcell_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Flow cells that appear in more than one run folder."""
    e = _estate(spark, root)
    return estate_ops.flowcell_reuse(runs.parse_run_names(e.fs, e.machine_types))


def run_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in each instrument's sequence of run numbers."""
    e = _estate(spark, root)
    return estate_ops.run_number_gaps(runs.parse_run_names(e.fs, e.machine_types))


def lane_size_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each lane's R1 size against the median R1 size of its run."""
    e = _estate(spark, root)
    return estate_ops.lane_size_balance(e.located_listing, e.machine_types)


def growing_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose listed size changed between crawls."""
    return estate_ops.growing_files(_estate(spark, root).fs)


def crawler_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Exact re-emissions per crawler."""
    return estate_ops.crawler_repeats(_estate(spark, root).fs)


def parse_error_profile(spark: SparkSession, root: str) -> DataFrame:
    """Parse failures counted by stage and reason."""
    e = _estate(spark, root)
    return estate_ops.parse_error_profile(runs.parse_run_names(e.fs, e.machine_types), e.headers, e.name_fields)


def reread_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive folders mapped back to their run and lane."""
    e = _estate(spark, root)
    return estate_ops.reread_archives(estate_ops.archive_folder_contents(e.dir_paths, e.file_paths), e.machine_types)


def partial_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive folders left empty or without a manifest."""
    e = _estate(spark, root)
    return estate_ops.partial_archives(estate_ops.archive_folder_contents(e.dir_paths, e.file_paths))


def unarchived_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Lane R1 files under /seq/ whose archive folder does not exist."""
    e = _estate(spark, root)
    return estate_ops.unarchived_lanes(e.file_paths, e.dir_paths, e.headers, e.machine_types)


def archive_copy_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Archived files whose source is missing or has another size."""
    e = _estate(spark, root)
    return estate_ops.archive_copy_mismatches(e.located_listing, e.machine_types)


def sample_sheet_presence(spark: SparkSession, root: str) -> DataFrame:
    """Which sample sheet each run folder holds, and whether it is empty or captured."""
    e = _estate(spark, root)
    return estate_ops.sample_sheet_presence(e.located_listing, e.small_files.select("path"), e.machine_types)


def approx_top_run_folders(spark: SparkSession, root: str) -> DataFrame:
    """The ten run folders holding the most listed files."""
    e = _estate(spark, root)
    return estate_ops.top_run_folders(e.fs, e.machine_types)


def approx_distinct_flowcells(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flow cells and runs per machine type."""
    e = _estate(spark, root)
    return estate_ops.distinct_flowcells(runs.parse_run_names(e.fs, e.machine_types))


def approx_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """p50, p90 and p99 file sizes per machine type and read-or-index."""
    e = _estate(spark, root)
    return estate_ops.size_quantiles(e.located_listing, e.machine_types)


def flowcell_run_components(spark: SparkSession, root: str) -> DataFrame:
    """Run folders grouped into families linked by flow cell or instrument run."""
    e = _estate(spark, root)
    return components.flowcell_run_components(runs.parse_run_names(e.fs, e.machine_types))


# ----------------------------------------------------------------- checksums


def file_checksums(spark: SparkSession, root: str) -> DataFrame:
    """MD5 and size of every captured small file."""
    return checksums.file_checksums(_estate(spark, root).small_files)


def verify_archive_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Captured archive manifests checked against the captured file bodies."""
    return checksums.verify_archive_manifests(_estate(spark, root).small_files)


# ----------------------------------------------------------------- manifests and streams


def publish_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Build manifests from the copy log and write them under a fresh storage folder."""
    manifests = copylog.manifests_from_events(_estate(spark, root).copy_events)
    base = job_dir(spark, "publish_manifests", fresh=True)
    saved = f"{base}/manifests"
    manifests.write.parquet(saved)
    manifests = spark.read.parquet(saved)
    written = write_manifests(manifests, f"{base}/storage", f"{base}/written").where("write_status = 'written'")
    return manifests.join(written, ["archive_path", "manifest_name"], "left_semi")


def stream_listing_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: each distinct listing row once, whatever its arrival order or delay."""
    base = job_dir(spark, "stream_listing_dedup", fresh=True)
    stream = read_table_stream(spark, root, "fs_entries")
    return stream_listing.stream_listing_dedup(stream, f"{base}/rows", f"{base}/checkpoint")


def stream_new_r1_files(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: announce each lane R1 file under /seq/ once, with its first sighting."""
    base = job_dir(spark, "stream_new_r1_files", fresh=True)
    stream = read_table_stream(spark, root, "fs_entries")
    return stream_listing.stream_new_r1_files(stream, f"{base}/out", f"{base}/checkpoint")


def stream_ready_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: when each lane's files and sample sheet were listed at their final sizes."""
    base = job_dir(spark, "stream_ready_lanes", fresh=True)
    stream = read_table_stream(spark, root, "fs_entries")
    return stream_listing.stream_ready_lanes(stream, _estate(spark, root).machine_types, f"{base}/sizes", f"{base}/checkpoint")


def stream_copy_progress(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: live copy state of every archive folder from the copy log."""
    base = job_dir(spark, "stream_copy_progress", fresh=True)
    stream = read_table_stream(spark, root, "copy_events")
    return stream_copies.stream_copy_progress(stream, f"{base}/out", f"{base}/checkpoint")


def stream_request_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: decide requests as they, their files' listing rows and their headers arrive."""
    base = job_dir(spark, "stream_request_verdicts", fresh=True)
    streams = [read_table_stream(spark, root, name) for name in ("archive_requests", "fs_entries", "fastq_heads")]
    return stream_verdicts.stream_request_verdicts(*streams, load_machine_types(spark, root), f"{base}/out", f"{base}/checkpoint")


def lane_status(spark: SparkSession, root: str) -> DataFrame:
    """Per sequenced lane: files on disk, effective request and verdict, archive and copy state."""
    e = _estate(spark, root)
    return lanes.lane_status(
        e.located_listing,
        e.file_paths,
        e.dir_paths,
        e.headers,
        request_ops.effective_requests(e.requests),
        e.verdicts,
        e.copy_events,
        e.machine_types,
    )
