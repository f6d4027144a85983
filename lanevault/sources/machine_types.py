"""The instrument-code dimension: code -> sequencer model.

The table is read from raw TSV lines (one row per line, with its line number)
so that dirty input - a header row, blank lines, padded cells, comments,
duplicates - is cleaned by the same rules wherever it comes from.
"""

from __future__ import annotations

import csv
import warnings
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanevault.config import BUNDLED_MACHINE_TYPES, MAX_INLINE_CODES
from lanevault.functions.text import strip_ascii_space

MACHINE_TYPES_SCHEMA = T.StructType(
    [
        T.StructField("instrument_code", T.StringType(), False),
        T.StructField("machine_type", T.StringType(), False),
        T.StructField("source", T.StringType(), False),
    ]
)

HEADER_CELLS = ["instrument_code", "code"]


def parse_machine_type_lines(lines: DataFrame) -> DataFrame:
    """Clean raw ``(line_no, line)`` rows into usable ``(instrument_code, machine_type, line_no)`` rows.

    Cells are split at tabs with CSV double-quote quoting; a first line whose
    untrimmed, lowercased first cell is a header name is skipped; cells are
    trimmed of ASCII white space and a line needs two non-empty cells.
    """
    cells = F.from_csv(
        F.col("line"),
        "c0 STRING, c1 STRING",
        {"sep": "\t", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": "\u0000null\u0000"},
    )
    first_no = lines.agg(F.min("line_no").alias("n")).collect()[0]["n"]
    parsed = lines.select("line_no", cells.alias("cells"))
    is_header = (F.col("line_no") == F.lit(first_no)) & F.lower(F.col("cells.c0")).isin(HEADER_CELLS)
    return (
        parsed.where(~F.coalesce(is_header, F.lit(False)))
        .select(
            "line_no",
            strip_ascii_space(F.col("cells.c0")).alias("instrument_code"),
            strip_ascii_space(F.col("cells.c1")).alias("machine_type"),
        )
        .where((F.length("instrument_code") > 0) & (F.length("machine_type") > 0))
    )


def load_machine_types(lines: DataFrame | None, spark: SparkSession | None = None) -> DataFrame:
    """One row per distinct code with the type of its last usable line.

    Falls back to the bundled table, with a ``RuntimeWarning``, when there is
    no usable line. A loaded table replaces the bundled one entirely.
    """
    loaded = None
    if lines is not None:
        spark = lines.sparkSession
        loaded = _loaded_types(lines)
        if loaded.limit(1).count() == 0:
            loaded = None
    if loaded is None:
        _warn_fallback()
        rows = [(code, model, "bundled") for code, model in BUNDLED_MACHINE_TYPES]
        return spark.createDataFrame(rows, MACHINE_TYPES_SCHEMA)
    return loaded


def _loaded_types(lines: DataFrame) -> DataFrame:
    usable = parse_machine_type_lines(lines)
    return usable.groupBy("instrument_code").agg(
        F.max_by("machine_type", "line_no").alias("machine_type")
    ).select("instrument_code", "machine_type", F.lit("loaded").alias("source"))


def parse_machine_type_file(content: bytes) -> dict[str, str]:
    """Code and type of each usable row of a TSV file, the last one of a code; empty if it is not UTF-8."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return {}
    csv.field_size_limit(max(len(text), 1 << 17))
    rows = list(csv.reader(text.splitlines(), delimiter="\t"))
    if rows and rows[0] and rows[0][0].lower() in HEADER_CELLS:
        del rows[0]
    pairs = ([cell.strip(" \t\n\v\f\r") for cell in row[:2]] for row in rows)
    return {pair[0]: pair[1] for pair in pairs if len(pair) == 2 and all(pair)}


def load_machine_types_file(spark: SparkSession, path: str) -> DataFrame:
    """The instrument codes of one TSV file, or the bundled ones if it is missing or has no usable row."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                found = parse_machine_type_file(content)
                yield pd.DataFrame({"instrument_code": list(found), "machine_type": list(found.values()), "source": "loaded"}, dtype=object)

    try:
        loaded = spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, MACHINE_TYPES_SCHEMA)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return load_machine_types(None, spark)
    return load_machine_types(None, spark) if loaded.isEmpty() else loaded


def _warn_fallback() -> None:
    warnings.warn(
        "no usable instrument-code line; falling back to the bundled machine types",
        RuntimeWarning,
        stacklevel=3,
    )


@dataclass
class MachineTypes:
    """The dimension plus, when it is small, an inline copy for projections.

    The table holds one row per instrument model and does not grow with the
    data. When it has at most ``MAX_INLINE_CODES`` rows it is inlined as a
    literal map, so lookups are plain projections with no join or shuffle;
    a larger table is joined instead.
    """

    df: DataFrame
    mapping: dict[str, str] | None = field(default=None)

    @classmethod
    def of(cls, df: DataFrame) -> "MachineTypes":
        head = df.select("instrument_code", "machine_type").limit(MAX_INLINE_CODES + 1).collect()
        if len(head) <= MAX_INLINE_CODES:
            return cls(df, {r["instrument_code"]: r["machine_type"] for r in head})
        return cls(df, None)

    @classmethod
    def load(cls, lines: DataFrame) -> "MachineTypes":
        """Load from raw lines with one bounded collect when the table is small.

        Same rows as ``load_machine_types``, including the bundled fallback and
        its warning; a small table is kept as driver-side rows, so later
        lookups start no Spark job.
        """
        spark = lines.sparkSession
        loaded = _loaded_types(lines)
        head = loaded.limit(MAX_INLINE_CODES + 1).collect()
        if len(head) > MAX_INLINE_CODES:
            return cls(loaded, None)
        if not head:
            _warn_fallback()
            rows = [(code, model, "bundled") for code, model in BUNDLED_MACHINE_TYPES]
        else:
            rows = [(r["instrument_code"], r["machine_type"], r["source"]) for r in head]
        return cls(spark.createDataFrame(rows, MACHINE_TYPES_SCHEMA), {code: model for code, model, _ in rows})

    @property
    def inline(self) -> bool:
        return self.mapping is not None

    def codes_literal(self) -> Column:
        codes = sorted(self.mapping) if self.mapping else []
        return F.array(*[F.lit(c) for c in codes]) if codes else F.array().cast("array<string>")

    def map_literal(self) -> Column:
        items = sorted(self.mapping.items()) if self.mapping else []
        if not items:
            return F.create_map().cast("map<string,string>")
        return F.create_map(*[F.lit(x) for kv in items for x in kv])

    def attach(self, df: DataFrame, code_col: str, out_col: str) -> DataFrame:
        """Add ``out_col``: the model of ``code_col``, null when the code is unknown."""
        if self.inline:
            return df.withColumn(out_col, F.try_element_at(self.map_literal(), F.col(code_col)))
        dim = self.df.select(
            F.col("instrument_code").alias("__mt_code"), F.col("machine_type").alias(out_col)
        )
        return df.join(dim, df[code_col].eqNullSafe(dim["__mt_code"]) & df[code_col].isNotNull(), "left").drop(
            "__mt_code"
        )
