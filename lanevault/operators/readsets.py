"""Read sets: the files one archive request must contain, and their checks.

A request names a lane's R1 file. Its companions (R2, then I1 and I2 when
the lane has index reads) are derived from that name in the same folder:
for a laned name the ``L00<lane>_R1_001.fastq.gz`` ending is rewritten, using
the lane from R1's own header; for a laneless name every ``R1`` is replaced.
A laned name whose ending does not match collapses every companion onto R1
itself, which the gate later rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanevault.config import DEFAULT_HAS_INDEX, DEFAULT_MIN_FILE_SIZE, DEFAULT_ALLOW_CHECK_FAILURES
from lanevault.functions.text import base_name, parent_path
from lanevault.operators.names import with_name_fields

R1_ANCHOR_PATTERN = "(?s)R1_001.fastq"


def with_request_defaults(requests: DataFrame) -> DataFrame:
    """Fill null options with their defaults."""
    return (
        requests.withColumn("has_index", F.coalesce("has_index", F.lit(DEFAULT_HAS_INDEX)))
        .withColumn("min_file_size", F.coalesce("min_file_size", F.lit(DEFAULT_MIN_FILE_SIZE).cast("bigint")))
        .withColumn(
            "allow_check_failures", F.coalesce("allow_check_failures", F.lit(DEFAULT_ALLOW_CHECK_FAILURES))
        )
    )


def _quote_regex(c: Column) -> Column:
    """Quote a value for literal use inside a Java regex."""
    return F.concat(F.lit("\\Q"), F.replace(c, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def expand_read_sets(requests: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per expected member: ``request_id, ordinal, role, path, expand_error``.

    A request whose file name is not an R1 name gets a single R1 row with
    ``not_r1``; a laned R1 without a parsed header lane gets ``r1_header_missing``.
    Extra request columns (options, ``r1_path``) are carried along.
    """
    r1_lane = headers.select(F.col("path").alias("__r1"), F.col("lane").alias("r1_lane"))
    req = with_request_defaults(requests).join(r1_lane, F.col("r1_path") == F.col("__r1"), "left").drop("__r1")
    name = base_name("r1_path")
    has_l = name.contains("_L")
    expand_error = (
        F.when(~name.rlike(R1_ANCHOR_PATTERN), F.lit("not_r1"))
        .when(F.col("r1_lane").isNull() & has_l, F.lit("r1_header_missing"))
    )
    roles = (
        F.when(expand_error.isNotNull(), F.array(F.lit("R1")))
        .when(F.col("has_index"), F.array(*[F.lit(r) for r in ("R1", "R2", "I1", "I2")]))
        .otherwise(F.array(F.lit("R1"), F.lit("R2")))
    )
    exploded = req.withColumn("expand_error", expand_error).select(
        "*", F.posexplode(roles).alias("ordinal", "role")
    )
    ending = F.concat(F.lit("(?s)(L00"), _quote_regex(F.col("r1_lane")), F.lit("_)R1(_001.fastq.gz)\\z"))
    laned = F.when(F.regexp_like(name, ending), F.regexp_replace(name, ending, F.concat(F.lit("$1"), F.col("role"), F.lit("$2"))))
    companion = (
        F.when(~has_l, F.concat(parent_path("r1_path"), F.lit("/"), F.replace(name, F.lit("R1"), F.col("role"))))
        .when(laned.isNotNull(), F.concat(parent_path("r1_path"), F.lit("/"), laned))
        .otherwise(F.col("r1_path"))
    )
    path = F.when(F.col("ordinal") == 0, F.col("r1_path")).otherwise(companion)
    return exploded.withColumn("path", path).withColumn("ordinal", F.col("ordinal").cast("int"))


MEMBER_COLUMNS = ["request_id", "ordinal", "role", "path", "expand_error"]


def possible_members(r1_path: str) -> Column:
    """Every path a member of the set of ``r1_path`` can have, known before R1's header is read.

    A laned companion either rewrites the ``R1`` of the name's fixed ending,
    whatever the lane, or collapses onto R1 itself; a laneless companion
    replaces every ``R1``. So R1 plus these rewrites covers all members, and
    the heads of a request's files can be decoded in one pass.
    """
    name = base_name(r1_path)
    folder = parent_path(r1_path)
    roles = F.array(*[F.lit(r) for r in ("R2", "I1", "I2")])
    rewritten = F.transform(
        roles,
        lambda role: F.when(
            name.contains("_L"),
            F.concat(folder, F.lit("/"), F.regexp_replace(name, "(?s)_R1(_001.fastq.gz)\\z", F.concat(F.lit("_"), role, F.lit("$1")))),
        ).otherwise(F.concat(folder, F.lit("/"), F.replace(name, F.lit("R1"), role))),
    )
    return F.array_union(F.array(F.col(r1_path)), rewritten)


def candidate_member_paths(requests: DataFrame) -> DataFrame:
    """The distinct ``path`` of all files that ``requests`` can ask for."""
    paths = requests.select(possible_members("r1_path").alias("__c"))
    return paths.select(F.explode("__c").alias("path")).where(F.col("path").isNotNull()).distinct()


def expanded_members(members: DataFrame) -> DataFrame:
    """Members of requests that expanded without error."""
    return members.where(F.col("expand_error").isNull())


def missing_companions(members: DataFrame, file_paths: DataFrame) -> DataFrame:
    """Expected members that no listing row shows as a file."""
    m = expanded_members(members).select("request_id", "ordinal", "role", "path")
    return m.join(file_paths, "path", "left_anti").select("request_id", "ordinal", "role", "path")


RUN_KEYS = ["run_number", "instrument", "flowcell_id"]


def mixed_run_sets(members: DataFrame, headers: DataFrame) -> DataFrame:
    """Members whose header names another run than their request's R1 header."""
    ok = headers.where(F.col("header_error").isNull()).select("path", *RUN_KEYS)
    m = expanded_members(members).select("request_id", "ordinal", "path", "r1_path")
    own = m.join(ok, "path")
    r1 = ok.select(F.col("path").alias("r1_path"), *[F.col(k).alias(f"r1_{k}") for k in RUN_KEYS])
    both = own.join(r1, "r1_path").where(F.col("ordinal") > 0)
    differs = F.array_compact(F.array(*[F.when(F.col(k) != F.col(f"r1_{k}"), F.lit(k)) for k in RUN_KEYS]))
    return both.withColumn("differs", differs).where(F.size("differs") > 0).select(
        "request_id", "ordinal", "path", "differs"
    )


def missing_sample_sheets(requests: DataFrame, file_paths: DataFrame) -> DataFrame:
    """Requests whose sample sheet is not a listed file (an empty sheet counts as present)."""
    sheets = file_paths.select(F.col("path").alias("sample_sheet_path"))
    return requests.join(sheets, "sample_sheet_path", "left_anti").select("request_id", "sample_sheet_path")


def unresolved_companions(members: DataFrame, headers: DataFrame) -> DataFrame:
    """Requests with a companion that collapsed onto the R1 path; the requested name counts, listed or not."""
    m = expanded_members(members)
    hit = m.where((F.col("ordinal") > 0) & (F.col("path") == F.col("r1_path"))).select("request_id", "r1_path").distinct()
    lanes = headers.select(F.col("path").alias("r1_path"), F.col("lane").alias("header_lane"))
    named = with_name_fields(hit, "r1_path").select("request_id", "r1_path", "name_lane")
    return named.join(lanes, "r1_path", "left").select("request_id", "r1_path", "header_lane", "name_lane")


def member_facts(
    members: DataFrame,
    file_paths: DataFrame,
    listing: DataFrame,
    checks: DataFrame,
    headers: DataFrame,
    barcodes_missing: DataFrame,
) -> DataFrame:
    """Expanded members with presence, size, match, barcode and header facts."""
    m = expanded_members(members)
    present = file_paths.select("path", F.lit(True).alias("present"))
    sizes = listing.where(~F.col("is_dir")).select("path", "size_bytes")
    matches = checks.select("path", F.col("all_match").alias("member_match"))
    heads = headers.select("path", "fastq_id", F.col("header_error").isNull().alias("header_ok"))
    no_bc = barcodes_missing.select("path", F.lit(True).alias("no_barcode"))
    out = (
        m.join(present, "path", "left")
        .join(sizes, "path", "left")
        .join(matches, "path", "left")
        .join(heads, "path", "left")
        .join(no_bc, "path", "left")
    )
    return (
        out.withColumn("present", F.coalesce("present", F.lit(False)))
        .withColumn("member_match", F.coalesce("member_match", F.lit(False)))
        .withColumn("size_ok", F.coalesce(F.col("size_bytes") > F.col("min_file_size"), F.lit(False)))
        .withColumn(
            "barcoded", F.coalesce("header_ok", F.lit(False)) & F.col("no_barcode").isNull()
        )
    )


def read_set_summary(facts: DataFrame, mixed: DataFrame) -> DataFrame:
    """One row per expanded request with its rolled-up checks.

    Sets have at most four members, so ordered lists are built with
    ``collect_list`` of ``(ordinal, value)`` and sorted per group.
    """
    ordered = F.array_sort(
        F.collect_list(F.struct("ordinal", "size_ok", F.when(~F.col("member_match"), F.col("fastq_id")).alias("bad_id")))
    )
    summary = facts.groupBy("request_id").agg(
        F.count("*").cast("int").alias("members"),
        F.sum(F.col("present").cast("int")).cast("int").alias("present"),
        F.bool_and("member_match").alias("all_match"),
        ordered.alias("__o"),
        F.bool_and("size_ok").alias("all_large"),
        F.bool_and("barcoded").alias("all_barcoded"),
    )
    mixed_ids = mixed.select("request_id", F.lit(True).alias("__mixed")).distinct()
    return (
        summary.join(mixed_ids, "request_id", "left")
        .withColumn("all_same_run", F.col("__mixed").isNull())
        .withColumn("size_ok", F.transform("__o", lambda s: s["size_ok"]))
        .withColumn("mismatching_ids", F.array_compact(F.transform("__o", lambda s: s["bad_id"])))
        .select(
            "request_id",
            "members",
            "present",
            "all_match",
            "size_ok",
            "all_large",
            "all_barcoded",
            "all_same_run",
            "mismatching_ids",
        )
    )
