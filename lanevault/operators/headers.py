"""FASTQ header lines: the eight run fields of a file's first record.

A header reads ``@instrument:run:flowcell:lane:tile:x:y read:filtered:control:index``.
Word one gives the first four fields, word two the last four; tile and
coordinates are dropped. Fields stay strings, with case and leading zeros
unchanged, because they are compared as text with the folder name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.functions.text import drop_ascii_digits, strip_ascii_space
from lanevault.sources.heads import latest_captures, read_first_lines
from lanevault.sources.machine_types import MachineTypes

WORD1_FIELDS = ["instrument", "run_number", "flowcell_id", "lane"]
WORD2_FIELDS = ["read", "is_filtered", "control_number", "index_reads"]
HEADER_FIELDS = WORD1_FIELDS + WORD2_FIELDS


def with_header_fields(df: DataFrame) -> DataFrame:
    """Split ``header_line`` (with ``read_error``) into the header columns.

    Adds the eight fields, ``fastq_id`` and ``header_error``: the read error,
    ``not_fastq_header`` when the stripped line lacks the leading ``@``, or
    ``incomplete_header`` when a field is missing. Fields found before a
    missing one are kept.
    """
    out = df.withColumn("__line", strip_ascii_space(F.col("header_line")))
    line = F.col("__line")
    out = out.withColumn("__fastq", F.col("read_error").isNull() & line.startswith("@")).withColumn(
        "__body", F.when(F.col("__fastq"), line.substr(F.lit(2), F.length(line)))
    )
    body = F.col("__body")
    cut = F.instr(body, " ")
    out = out.withColumn("__w1", F.split(F.when(cut > 0, body.substr(F.lit(1), cut - 1)).otherwise(body), ":")).withColumn(
        "__w2", F.split(F.when(cut > 0, body.substr(cut + 1, F.length(body))).otherwise(F.lit("")), ":")
    )
    fields = [F.get(F.col("__w1"), i).alias(n) for i, n in enumerate(WORD1_FIELDS)] + [
        F.when(F.col("__fastq"), F.get(F.col("__w2"), i)).alias(n) for i, n in enumerate(WORD2_FIELDS)
    ]
    out = out.select(*[c for c in df.columns if c not in HEADER_FIELDS], "__line", *fields)
    any_missing = F.greatest(*[F.col(c).isNull() for c in HEADER_FIELDS])
    error = (
        F.when(F.col("read_error").isNotNull(), F.col("read_error"))
        .when(~F.col("__line").startswith("@"), F.lit("not_fastq_header"))
        .when(any_missing, F.lit("incomplete_header"))
    )
    fastq_id = F.concat(
        F.col("instrument"), F.lit("_"), F.col("run_number"), F.lit("_"),
        F.col("flowcell_id"), F.lit("_"), F.col("lane"),
    )
    return out.withColumn("fastq_id", fastq_id).withColumn("header_error", error).drop("__line")


def decoded_latest_heads(fastq_heads: DataFrame) -> DataFrame:
    """Per path, the latest capture decoded: ``path, captured_at, header_line, read_error``."""
    return read_first_lines(latest_captures(fastq_heads.select("path", "head_gz", "captured_at")))


PARSED_HEADER_COLUMNS = ["path", *HEADER_FIELDS, "fastq_id", "header_error"]


def parse_fastq_headers(decoded: DataFrame) -> DataFrame:
    """One row per path: the header fields, ``fastq_id`` and ``header_error``."""
    return with_header_fields(decoded).select(*PARSED_HEADER_COLUMNS)


def header_machine_types(headers: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """The model named by each file's own header instrument; null when unknown."""
    rows = headers.where(F.col("instrument").isNotNull()).select(
        "path", "instrument", drop_ascii_digits("instrument").alias("instrument_code")
    )
    return machine_types.attach(rows, "instrument_code", "machine_type")


def non_digit_lanes(headers: DataFrame) -> DataFrame:
    """Cleanly parsed headers whose lane is empty or not made of ASCII digits."""
    ok = headers.where(F.col("header_error").isNull())
    return ok.where(~F.coalesce(F.col("lane").rlike("^[0-9]+\\z"), F.lit(False))).select("path", "lane")


def missing_barcodes(headers: DataFrame) -> DataFrame:
    """Cleanly parsed headers whose index field has two characters or fewer."""
    ok = headers.where(F.col("header_error").isNull())
    return ok.where(F.length("index_reads") <= 2).select("path", "index_reads")
