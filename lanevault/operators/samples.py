"""Sample sheets: which samples a run held, and the read files of each.

A sheet is a small CSV file in its run folder. The lines after ``[Data]`` name
one sample each; a sample's number is its place among them, and its read files
begin with its name and number.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.functions.text import base_name, parent_path
from lanevault.operators.runs import locate_runs, with_run_fields
from lanevault.sources.listing import listed_file_paths
from lanevault.sources.machine_types import MachineTypes

SHEET_NAMES = ["sample_sheet.csv", "SampleSheet.csv"]
ASCII_SPACE = " \t\n\v\f\r"
PARSED = "array<struct<sample_no int, sample_id string, sample_name string, barcode string>>"


def parse_sheet(content: bytes) -> list[tuple[int, str | None, str | None, str | None]] | None:
    """``(sample_no, sample_id, sample_name, barcode)`` of each sample; None if the sheet is not UTF-8 CSV."""
    try:
        text = content.decode("utf-8-sig")
        csv.field_size_limit(max(len(text), 1 << 17))
        lines = [[cell.strip(ASCII_SPACE) for cell in line] for line in csv.reader(io.StringIO(text, newline=""))]
    except (UnicodeDecodeError, csv.Error):
        return None
    rest = (line for line in lines if line not in ([], [""]))
    for line in rest:
        if line[0] == "[Data]":
            break
    names = next(rest, ["["])
    samples: list[tuple[int, str | None, str | None, str | None]] = []
    if names[0].startswith("["):
        return samples
    for line in rest:
        if line[0].startswith("["):
            break
        cells = dict(zip(reversed(names[: len(line)]), reversed(line[: len(names)])))
        index, index2 = cells.get("index"), cells.get("index2")
        barcode = f"{index}+{index2}" if index and index2 else index or None
        samples.append((len(samples) + 1, cells.get("Sample_ID") or None, cells.get("Sample_Name") or None, barcode))
    return samples


def _parse_all(contents: pd.Series) -> pd.Series:
    return contents.map(parse_sheet)


def read_sheets(small_files: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """``sheet_path, run_folder, run_name, samples`` of every captured sheet; ``samples`` is null if unreadable."""
    name = base_name("path")
    sheets = small_files.where(F.col("path").startswith("/seq/") & name.isin(SHEET_NAMES)).select("path", "content")
    sheets = locate_runs(sheets, machine_types).where(F.col("run_folder") == parent_path("path"))
    samples = F.pandas_udf(_parse_all, PARSED)("content")
    return sheets.select(F.col("path").alias("sheet_path"), "run_folder", "run_name", samples.alias("samples"))


def sheets_without_samples(sheets: DataFrame) -> DataFrame:
    """``sheet_path, problem`` of the sheets that give no sample: ``unreadable`` or ``no_samples``."""
    problem = F.when(F.col("samples").isNull(), "unreadable").when(F.size("samples") == 0, "no_samples")
    return sheets.select("sheet_path", problem.alias("problem")).where(F.col("problem").isNotNull())


def sample_table(sheets: DataFrame, fs_entries: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """One row per sample with its run, machine and number of listed read files."""
    samples = sheets.select("sheet_path", "run_folder", "run_name", F.inline("samples"))
    samples = with_run_fields(samples, "run_name", machine_types)
    samples = samples.withColumn("stem", F.concat("sample_name", F.lit("_S"), "sample_no", F.lit("_")))
    # every beginning of a file name that ends in a sample number can be a sample's
    files = listed_file_paths(fs_entries.where(F.col("path").startswith("/seq/") & base_name("path").contains(".fastq")))
    parts = F.split(base_name("path"), "_")
    numbered = F.filter(F.sequence(F.lit(1), F.size("parts")), lambda n: (n < F.size("parts")) & F.get("parts", n - 1).rlike("^S[0-9]+\\z"))
    stems = F.transform(numbered, lambda n: F.concat(F.array_join(F.slice("parts", F.lit(1), n), "_"), F.lit("_")))
    files = files.select(parent_path("path").alias("run_folder"), parts.alias("parts")).select("run_folder", F.explode(stems).alias("stem"))
    counts = files.groupBy("run_folder", "stem").agg(F.count("*").alias("found"))
    traced = samples.join(counts, ["run_folder", "stem"], "left")
    columns = ["sheet_path", "sample_no", "run_name", "machine_type", "run_day", "sample_id", "sample_name", "barcode"]
    return traced.select(*columns, F.coalesce("found", F.lit(0)).cast("long").alias("fastq_files"))
