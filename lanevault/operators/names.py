"""FASTQ file names: lane, read-or-index and read number.

Only the demultiplexer's ``Undetermined_S0_...`` names are accepted. The
pattern is anchored at the start only and its dots match any character, so a
``.bak`` copy of a file still classifies like the file itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.functions.text import base_name, with_fields_once

# Accepted FASTQ file name: optional lane part, role letter, read digit.
FASTQ_NAME_PATTERN = "(?s)^Undetermined_S0_(L00([1-8])_)?([RI])([12])_001.fastq.gz"

# An R1 file of a lane, laned or laneless.
R1_NAME_PATTERN = "(?s)^Undetermined_S0_(L00[1-8]_)?R1_001.fastq.gz"

NAME_FIELDS = ["file_name", "name_lane", "laneless", "read_or_index", "read", "name_error"]


def with_name_fields(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add the file-name columns of ``path_col``; unmatched names get ``bad_file_name``."""
    name = F.col("file_name")
    out = df.withColumn("file_name", base_name(F.col(path_col))).withColumn(
        "__ok", name.rlike(FASTQ_NAME_PATTERN)
    )
    ok = F.col("__ok")
    lane = F.regexp_extract(name, FASTQ_NAME_PATTERN, 2)
    fields = {
        "name_lane": F.when(ok & (lane != ""), lane),
        "laneless": F.when(ok, F.regexp_extract(name, FASTQ_NAME_PATTERN, 1) == ""),
        "read_or_index": F.when(ok, F.regexp_extract(name, FASTQ_NAME_PATTERN, 3)),
        "read": F.when(ok, F.regexp_extract(name, FASTQ_NAME_PATTERN, 4)),
        "name_error": F.when(~ok, F.lit("bad_file_name")),
    }
    return with_fields_once(out, fields).drop("__ok")


def classify_fastq_names(fs_entries: DataFrame) -> DataFrame:
    """One row per distinct listed file path with its name fields."""
    paths = fs_entries.where(~F.col("is_dir")).select("path").distinct()
    return with_name_fields(paths).select("path", *NAME_FIELDS)
