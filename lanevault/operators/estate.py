"""Estate-wide reports over the listing: runs, storage, instruments, archives.

All jobs start from the listing and aggregate with map-side partial
aggregation, so a hot run folder holding a large share of all files is
reduced on every executor before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanevault.functions.text import base_name, pad_lane, parent_path, with_fields_once
from lanevault.operators.names import with_name_fields
from lanevault.operators.runs import locate_runs, with_run_fields
from lanevault.sources.machine_types import MachineTypes

# Archive folder: '/archive/<name>' with a name holding no '/'.
ARCHIVE_DIR_PATTERN = "^/archive/[^/]+\\z"


def located(df: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """``df`` with run folder and file-name columns, reusing them when already present."""
    if "run_folder" not in df.columns:
        df = locate_runs(df, machine_types)
    if "name_error" not in df.columns:
        df = with_name_fields(df)
    return df


def located_listing(listing: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """The current listing with run folder, run name and file-name columns."""
    return located(listing, machine_types)


def seq_files(listing: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Current files under ``/seq/`` with their run folder (rows without one dropped)."""
    files = listing.where(~F.col("is_dir") & F.col("path").startswith("/seq/"))
    return located(files, machine_types).where(F.col("run_folder").isNotNull())


def run_inventory_full(listing: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Run inventory with the parsed run columns kept (``instrument`` etc.)."""
    files = seq_files(listing, machine_types)
    per = files.groupBy("run_folder").agg(
        F.count("*").alias("files"),
        F.sum(F.coalesce("size_bytes", F.lit(0))).cast("bigint").alias("total_bytes"),
        F.count(F.when(F.col("name_error").isNull(), 1)).alias("undetermined_files"),
        # At most eight lane values per folder: counted from a set in the same aggregation.
        F.size(F.collect_set("name_lane")).cast("bigint").alias("lanes"),
    )
    per = per.withColumn("run_name", base_name("run_folder"))
    return with_run_fields(per, "run_name", machine_types)


def run_inventory(listing: DataFrame, machine_types: MachineTypes) -> DataFrame:
    inv = run_inventory_full(listing, machine_types)
    return inv.select(
        "run_folder", "run_name", "files", "total_bytes", "undetermined_files", "lanes", "machine_type", "run_day", "parse_error"
    )


def _dated_runs(inventory_full: DataFrame) -> DataFrame:
    return inventory_full.where(F.col("parse_error").isNull() & F.col("run_day").isNotNull())


def storage_by_machine_month(inventory_full: DataFrame) -> DataFrame:
    runs = _dated_runs(inventory_full)
    return runs.groupBy("machine_type", F.trunc("run_day", "month").alias("month")).agg(
        F.count("*").alias("runs"),
        F.sum("files").cast("bigint").alias("files"),
        F.sum("total_bytes").cast("bigint").alias("total_bytes"),
    )


def instrument_activity(inventory_full: DataFrame) -> DataFrame:
    runs = _dated_runs(inventory_full)
    return runs.groupBy("instrument", F.year("run_day").alias("year")).agg(
        F.count("*").alias("runs"),
        F.sum("total_bytes").cast("bigint").alias("total_bytes"),
        F.min("run_day").alias("first_day"),
        F.max("run_day").alias("last_day"),
    )


def flowcell_reuse(run_names: DataFrame) -> DataFrame:
    """Flow cells held by two or more run folder names."""
    ok = run_names.where(F.col("parse_error").isNull())
    return (
        ok.groupBy("flowcell_id")
        .agg(F.count_distinct("name").alias("runs"), F.sort_array(F.collect_set("name")).alias("run_names"))
        .where(F.col("runs") >= 2)
    )


GAP_BLOCK = 4096


def run_number_gaps(run_names: DataFrame, block: int = GAP_BLOCK) -> DataFrame:
    """Gaps between consecutive distinct run numbers of each instrument.

    Consecutive pairs are found in two levels so no instrument's whole run
    history is sorted in one task: inside fixed-width number blocks, and
    between the last number of a block and the first of the next non-empty
    block.
    """
    ok = run_names.where(F.col("parse_error").isNull()).select(
        "instrument", F.col("run_number").try_cast("bigint").alias("n")
    )
    nums = ok.where(F.col("n").isNotNull()).distinct().withColumn("blk", F.floor(F.col("n") / F.lit(block)))
    inner_w = Window.partitionBy("instrument", "blk").orderBy("n")
    inner = nums.withColumn("b", F.lead("n").over(inner_w)).where(F.col("b").isNotNull()).select(
        "instrument", F.col("n").alias("a"), "b"
    )
    bounds = nums.groupBy("instrument", "blk").agg(F.min("n").alias("lo"), F.max("n").alias("hi"))
    outer_w = Window.partitionBy("instrument").orderBy("blk")
    across = bounds.withColumn("b", F.lead("lo").over(outer_w)).where(F.col("b").isNotNull()).select(
        "instrument", F.col("hi").alias("a"), "b"
    )
    pairs = inner.unionByName(across).where(F.col("b") > F.col("a") + 1)
    return pairs.select(
        "instrument",
        F.col("a").alias("after_run"),
        F.col("b").alias("before_run"),
        (F.col("b") - F.col("a") - 1).alias("missing"),
    )


def lane_size_balance(listing: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Each lane's R1 size against the median R1 size of its run."""
    files = seq_files(listing, machine_types)
    r1 = files.where(
        (F.col("read_or_index") == "R") & (F.col("read") == "1") & F.col("name_lane").isNotNull() & F.col("size_bytes").isNotNull()
    ).select("run_name", F.col("name_lane").alias("lane"), "path", F.col("size_bytes").alias("r1_bytes"))
    med = r1.groupBy("run_name").agg(F.median("r1_bytes").alias("median_bytes"), F.count("*").alias("__n"))
    out = r1.join(med.where(F.col("__n") >= 2), "run_name")
    return out.select(
        "run_name", "lane", "path", "r1_bytes", "median_bytes", (F.col("r1_bytes") / F.col("median_bytes")).alias("ratio")
    )


def growing_files(fs_entries: DataFrame) -> DataFrame:
    """Files listed with more than one distinct size."""
    files = fs_entries.where(~F.col("is_dir"))
    size_desc = F.struct(
        F.col("listed_at"), F.col("size_bytes").isNull().alias("n"), (-F.col("size_bytes")).alias("s"), F.col("size_bytes").alias("v")
    )
    # A path has only a handful of distinct sizes, so a set counts them in the
    # same aggregation instead of a second shuffle of the listing.
    per = files.groupBy("path").agg(
        F.size(F.collect_set("size_bytes")).cast("bigint").alias("sizes"),
        F.min(size_desc).alias("__first"),
        F.max(F.struct("listed_at", "size_bytes")).alias("__last"),
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
    )
    return per.where(F.col("sizes") > 1).select(
        "path",
        F.col("__first.v").alias("first_size"),
        F.col("__last.size_bytes").alias("last_size"),
        "sizes",
        "first_listed_at",
        "last_listed_at",
    )


def crawler_repeats(fs_entries: DataFrame) -> DataFrame:
    """Rows, distinct rows and exact re-emissions per crawler."""
    cols = ["path", "size_bytes", "is_dir", "modified_at", "listed_at", "crawler"]
    distinct_rows = fs_entries.groupBy(*cols).agg(F.count("*").alias("__n"))
    return distinct_rows.groupBy("crawler").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct("path").alias("paths"),
    ).select("crawler", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "paths")


def parse_error_profile(run_names: DataFrame, headers: DataFrame, name_fields: DataFrame) -> DataFrame:
    parts = [
        run_names.select(F.lit("run_name").alias("stage"), F.col("parse_error").alias("error")),
        headers.select(F.lit("header").alias("stage"), F.col("header_error").alias("error")),
        name_fields.select(F.lit("file_name").alias("stage"), F.col("name_error").alias("error")),
    ]
    allrows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allrows.groupBy("stage", F.coalesce("error", F.lit("ok")).alias("error")).agg(F.count("*").alias("rows"))


def archive_folder_contents(dir_paths: DataFrame, file_paths: DataFrame) -> DataFrame:
    """Listed archive folders with their direct file count and manifest flag."""
    dirs = dir_paths.where(F.col("path").rlike(ARCHIVE_DIR_PATTERN)).select(
        F.col("path").alias("archive_path"), base_name("path").alias("folder_name")
    )
    inside = file_paths.where(F.col("path").startswith("/archive/")).select(
        parent_path("path").alias("archive_path"), base_name("path").alias("file_name")
    )
    per = inside.groupBy("archive_path").agg(
        F.count("*").alias("files"), F.collect_set(F.when(F.col("file_name").endswith(".md5"), F.col("file_name"))).alias("__md5")
    )
    out = dirs.join(per, "archive_path", "left")
    return out.select(
        "archive_path",
        "folder_name",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.array_contains("__md5", F.concat("folder_name", F.lit(".md5"))), F.lit(False)).alias("has_manifest"),
    )


def reread_archives(contents: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Archive folders mapped back to their run and lane."""
    named = contents.where(F.col("folder_name").rlike("_L[0-9]{3,}\\z")).select(
        "archive_path",
        F.regexp_extract("folder_name", "^(.*)_L([0-9]{3,})\\z", 1).alias("run_name"),
        F.regexp_extract("folder_name", "^(.*)_L([0-9]{3,})\\z", 2).try_cast("int").alias("lane"),
        "files",
        "has_manifest",
    )
    parsed = with_run_fields(named, "run_name", machine_types).where(F.col("parse_error").isNull())
    return parsed.select("archive_path", "run_name", "lane", "files", "has_manifest", "machine_type", "run_day")


def partial_archives(contents: DataFrame) -> DataFrame:
    reason = F.when(F.col("files") == 0, F.lit("empty")).when(~F.col("has_manifest"), F.lit("no_manifest"))
    return contents.select("archive_path", "files", reason.alias("reason")).where(F.col("reason").isNotNull())


def unarchived_lanes(
    file_paths: DataFrame, dir_paths: DataFrame, headers: DataFrame, machine_types: MachineTypes
) -> DataFrame:
    """R1 files under ``/seq/`` whose lane has no archive folder."""
    seq = file_paths.where(F.col("path").startswith("/seq/"))
    r1 = with_name_fields(locate_runs(seq, machine_types)).where(
        F.col("run_name").isNotNull() & (F.col("read_or_index") == "R") & (F.col("read") == "1")
    )
    lanes = headers.select("path", F.col("lane").alias("__hlane"))
    r1 = r1.join(lanes, "path", "left").withColumn(
        "lane", F.when(F.col("laneless"), F.col("__hlane")).otherwise(F.col("name_lane"))
    ).where(F.col("lane").isNotNull())
    r1 = r1.withColumn("archive_path", F.concat(F.lit("/archive/"), F.col("run_name"), F.lit("_L"), pad_lane("lane")))
    dirs = dir_paths.select(F.col("path").alias("archive_path"))
    return r1.join(dirs, "archive_path", "left_anti").select("path", "run_name", "lane", "archive_path")


def archived_sources(listing: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Every archived file but manifests with its source under ``/seq/``: ``archive_file, source_path, archive_bytes, source_bytes``."""
    files = listing.where(~F.col("is_dir"))
    pattern = "^/archive/([^/]*_L([0-9]{3}))/([^/]+)\\z"
    copies = files.where(F.col("path").rlike(pattern)).select(
        F.col("path").alias("archive_file"),
        F.col("size_bytes").alias("archive_bytes"),
        F.regexp_extract("path", pattern, 1).alias("folder"),
        F.regexp_extract("path", pattern, 2).alias("digits"),
        F.regexp_extract("path", pattern, 3).alias("x"),
    ).where(F.col("x") != F.concat("folder", F.lit(".md5")))
    copies = copies.withColumn("r", F.expr("substring(folder, 1, length(folder) - 5)")).withColumn(
        "x_laneless", F.replace("x", F.concat(F.lit("_S0_L"), F.col("digits"), F.lit("_")), F.lit("_S0_"))
    )
    src = seq_files(listing, machine_types).select(
        "run_name", base_name("path").alias("file_name"), "path", "size_bytes"
    )
    src = src.groupBy("run_name", "file_name").agg(F.min(F.struct("path", "size_bytes")).alias("s"))
    laned = src.select(F.col("run_name").alias("r"), F.col("file_name").alias("x"), F.col("s").alias("s1"))
    laneless = src.select(F.col("run_name").alias("r"), F.col("file_name").alias("x_laneless"), F.col("s").alias("s2"))
    out = copies.join(laned, ["r", "x"], "left").join(laneless, ["r", "x_laneless"], "left")
    source = F.coalesce("s1", "s2")
    return out.select("archive_file", source["path"].alias("source_path"), "archive_bytes", source["size_bytes"].alias("source_bytes"))


def archive_copy_mismatches(listing: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Archived files whose source under ``/seq/`` is missing or has another size."""
    problem = F.when(F.col("source_path").isNull(), F.lit("no_source")).when(
        ~F.col("archive_bytes").eqNullSafe(F.col("source_bytes")), F.lit("size_differs")
    )
    return archived_sources(listing, machine_types).withColumn("problem", problem).where(F.col("problem").isNotNull())


def sample_sheet_presence(listing: DataFrame, small_files: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Which sample sheet each run folder under ``/seq/`` holds, its size and whether its body was captured."""
    seq = listing.where(F.col("path").startswith("/seq/"))
    folders = located(seq, machine_types).where(F.col("run_folder").isNotNull()).select("run_folder").distinct()
    files = listing.where(~F.col("is_dir")).select("path", "size_bytes")
    lower = files.select(F.col("path").alias("__p1"), F.col("size_bytes").alias("__s1"))
    upper = files.select(F.col("path").alias("__p2"), F.col("size_bytes").alias("__s2"))
    f = folders.join(lower, F.concat("run_folder", F.lit("/sample_sheet.csv")) == F.col("__p1"), "left").join(
        upper, F.concat("run_folder", F.lit("/SampleSheet.csv")) == F.col("__p2"), "left"
    )
    f = f.withColumn("sheet_path", F.coalesce("__p1", "__p2")).withColumn(
        "sheet_bytes", F.when(F.col("__p1").isNotNull(), F.col("__s1")).otherwise(F.col("__s2"))
    )
    captured = small_files.select(F.col("path").alias("sheet_path"), F.lit(True).alias("captured"))
    f = f.join(captured, "sheet_path", "left")
    return f.select(
        "run_folder",
        "sheet_path",
        "sheet_bytes",
        (F.col("sheet_bytes") == 0).alias("empty"),
        F.coalesce("captured", F.lit(False)).alias("captured"),
    )


TOP_FOLDERS = 10


def top_run_folders(fs_entries: DataFrame, machine_types: MachineTypes, k: int = TOP_FOLDERS) -> DataFrame:
    """The ``k`` run folders with the most distinct listed files.

    The counts are exact: distinct paths, then a partially aggregated count
    per folder, then a bounded top-k, which costs no more than a sketch here.
    """
    paths = fs_entries.where(~F.col("is_dir")).select("path").distinct()
    located = locate_runs(paths, machine_types).where(F.col("run_folder").isNotNull())
    counts = located.groupBy("run_folder").agg(F.count("*").alias("files_estimate"))
    return counts.orderBy(F.desc("files_estimate"), F.asc("run_folder")).limit(k)


def distinct_flowcells(run_names: DataFrame) -> DataFrame:
    """Distinct flow cells and run names per machine type.

    The flow cell count is exact: distinct ``(machine_type, flowcell_id)``
    pairs are reduced map-side before counting, so no group's values are
    ever held together.
    """
    ok = run_names.where(F.col("parse_error").isNull())
    return ok.groupBy("machine_type").agg(
        F.count_distinct("flowcell_id").alias("flowcells"), F.count("*").alias("runs")
    )


QUANTILE_ACCURACY = 10_000


def size_quantiles(listing: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Approximate p50/p90/p99 file sizes per machine type and read-or-index.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    1/``QUANTILE_ACCURACY`` of the group size) and merges partial sketches.
    """
    files = listing.where(~F.col("is_dir") & F.col("size_bytes").isNotNull())
    named = located(files, machine_types).where(F.col("run_name").isNotNull() & F.col("name_error").isNull())
    parsed = with_run_fields(named.select("run_name", "read_or_index", "size_bytes"), "run_name", machine_types)
    parsed = parsed.where(F.col("parse_error").isNull())
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = parsed.groupBy("machine_type", "read_or_index").agg(F.count("*").alias("files"), q.alias("__q"))
    return per.select(
        "machine_type",
        "read_or_index",
        "files",
        F.get("__q", 0).alias("p50"),
        F.get("__q", 1).alias("p90"),
        F.get("__q", 2).alias("p99"),
    )


def reclaimable_space(listing: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Per run folder under ``/seq/``, the lane files with an intact archive copy and the space they take.

    A copy is intact if it has its source's size and lies in an archive folder of
    the run that also holds its manifest. Archiving may have put the lane into the name.
    """
    pattern = "^/archive/([^/]*)_L([0-9]{3})/([^/]+)\\z"
    parts = {name: F.regexp_extract("path", pattern, n + 1) for n, name in enumerate(["run_name", "digits", "name"])}
    archived = with_fields_once(listing.where(~F.col("is_dir") & F.col("path").rlike(pattern)), parts)
    is_manifest = F.col("name") == F.concat("run_name", F.lit("_L"), "digits", F.lit(".md5"))
    complete = archived.where(is_manifest).select("run_name", "digits")
    copies = archived.join(complete, ["run_name", "digits"], "left_semi")
    lane_part = F.concat(F.lit("Undetermined_S0_L"), "digits", F.lit("_"))
    laneless = F.concat(F.lit("Undetermined_S0_"), F.expr("substring(name, 22)"))
    was_laneless = F.startswith("name", lane_part) & laneless.rlike("(?s)^Undetermined_S0_[RI]")
    names = F.array_compact(F.array("name", F.when(was_laneless, laneless)))
    copies = copies.select("run_name", F.explode(names).alias("file_name"), "size_bytes").distinct()
    sources = seq_files(listing, machine_types).where(F.col("name_error").isNull())
    sources = sources.select("run_folder", "run_name", base_name("path").alias("file_name"), "size_bytes")
    marked = sources.join(copies.withColumn("safe", F.lit(True)), ["run_name", "file_name", "size_bytes"], "left")
    return marked.groupBy("run_folder", "run_name").agg(
        F.count("*").alias("files"),
        F.count("safe").alias("archived_files"),
        F.sum(F.coalesce("size_bytes", F.lit(0))).alias("total_bytes"),
        F.sum(F.when(F.col("safe"), F.col("size_bytes")).otherwise(0)).alias("reclaimable_bytes"),
        (F.count("*") == F.count("safe")).alias("complete"),
    )
