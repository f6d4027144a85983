"""Run folders: finding them in paths and parsing their names.

A run folder is named ``date_instrument_runnumber_flowcell``. Finding the run
of a path is looser than parsing the name: the outermost path component with
at least four ``_`` segments, digit segments 0 and 2 and a known instrument
code in segment 1 is the run, and a deeper component is never tried even if
that one then fails to parse. Both steps are column expressions, so they run
inside the scan's stage with no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanevault.config import FLOWCELL_PREFIX_CODES
from lanevault.functions.text import (
    with_fields_once,
    all_ascii_digits,
    base_name,
    drop_ascii_digits,
    strip_leading_zeros,
)
from lanevault.sources.machine_types import MachineTypes


def _segments(c: Column) -> Column:
    return F.split(c, "_")


def _looks_like_run(component: Column) -> Column:
    """Shape test of a run candidate, without the instrument lookup."""
    s = _segments(component)
    return (F.size(s) >= 4) & all_ascii_digits(F.get(s, 0)) & all_ascii_digits(F.get(s, 2))


def _candidate_code(component: Column) -> Column:
    return drop_ascii_digits(F.get(_segments(component), 1))


def code_segment_pattern(code: str) -> str | None:
    """Regex for a name segment whose digit-free form is ``code``.

    ``LH`` gives ``[0-9]*L[0-9]*H[0-9]*``. Codes that no segment can reduce to
    (empty, or holding digits, '_' or '/') give None.
    """
    if not code or any(ch.isascii() and ch.isdigit() for ch in code) or "_" in code or "/" in code:
        return None
    return "[0-9]*" + "".join(re.escape(ch) + "[0-9]*" for ch in code)


def run_component_pattern(codes: list[str]) -> str | None:
    """Regex for one path component that looks like a run folder of a known code."""
    alts = sorted({p for p in (code_segment_pattern(c) for c in codes) if p})
    if not alts:
        return None
    return "[0-9]+_(?:" + "|".join(alts) + ")_[0-9]+_[^/]*"


def locate_runs(paths: DataFrame, machine_types: MachineTypes, path_col: str = "path") -> DataFrame:
    """Add ``run_name`` and ``run_folder`` to every row of ``paths``.

    ``run_name`` is the first path component that looks like a run folder;
    ``run_folder`` is the path up to and including it. Both are null when no
    component qualifies. With an inlined instrument table this is a single
    regular expression over the path (a lazy prefix of whole components, then
    the run component), evaluated in generated code with no join.
    """
    if machine_types.inline:
        component = run_component_pattern(list(machine_types.mapping))
        if component is None:
            return paths.withColumn("run_folder", F.lit(None).cast("string")).withColumn(
                "run_name", F.lit(None).cast("string")
            )
        pattern = f"(?s)^((?:[^/]*/)*?{component})(?=/|\\z)"
        found = F.nullif(F.regexp_extract(F.col(path_col), pattern, 1), F.lit(""))
        return with_fields_once(paths, {"run_folder": found, "run_name": base_name(found)})
    return _locate_runs_by_join(paths, machine_types, path_col)


def _locate_runs_by_join(paths: DataFrame, machine_types: MachineTypes, path_col: str) -> DataFrame:
    """Join form for an instrument table too large to inline.

    Only components that already look like a run are exploded, so the join
    input is about one row per path; the aggregate keeps the outermost one.
    """
    keys = paths.select(F.col(path_col).alias("__p")).distinct()
    comps = keys.select("__p", F.posexplode(F.split("__p", "/")).alias("i", "x")).where(_looks_like_run(F.col("x")))
    codes = machine_types.df.select(F.col("instrument_code").alias("__code"))
    hits = comps.join(codes, _candidate_code(F.col("x")) == F.col("__code"), "left_semi")
    first = hits.groupBy("__p").agg(F.min(F.struct("i", "x")).alias("__run"))
    located = first.select(
        "__p",
        F.col("__run.x").alias("run_name"),
        F.array_join(F.slice(F.split("__p", "/"), F.lit(1), F.col("__run.i") + 1), "/").alias("run_folder"),
    )
    return paths.join(located, paths[path_col] == located["__p"], "left").drop("__p")


def with_run_fields(df: DataFrame, name_col: str, machine_types: MachineTypes) -> DataFrame:
    """Parse ``name_col`` as a run name into the run columns and ``parse_error``.

    Adds ``run_date`` (ISO text), ``run_day`` (date, null when not a real
    date), ``instrument``, ``instrument_code``, ``machine_type``,
    ``run_number`` (leading zeros dropped), ``flowcell_id`` and
    ``parse_error``. Checks run in order and the first failure wins; with an
    error every parsed column is null. Intermediate values are columns of
    their own, so each is computed once and the stage compiles to one
    generated function.
    """
    s = F.col("__s")
    s0, s1, s2, s3 = (F.get(s, i) for i in range(4))
    out = df.withColumn("__s", _segments(F.col(name_col)))
    out = out.withColumn(
        "__date",
        F.when(F.length(s0) == 8, F.concat(s0.substr(1, 4), F.lit("-"), s0.substr(5, 2), F.lit("-"), s0.substr(7, 2)))
        .when(F.length(s0) == 6, F.concat(F.lit("20"), s0.substr(1, 2), F.lit("-"), s0.substr(3, 2), F.lit("-"), s0.substr(5, 2))),
    ).withColumn("__code", drop_ascii_digits(s1))
    out = machine_types.attach(out, "__code", "__model")
    error = (
        F.when(F.col("__date").isNull(), F.lit("bad_date"))
        .when(s1.isNull(), F.lit("too_few_parts"))
        .when(F.col("__model").isNull(), F.lit("unknown_instrument"))
        .when(s2.isNull(), F.lit("too_few_parts"))
        .when(~all_ascii_digits(s2), F.lit("bad_run_number"))
        .when(s3.isNull(), F.lit("too_few_parts"))
        .when(F.size(s) > 4, F.lit("extra_parts"))
    )
    out = out.withColumn("parse_error", error)
    ok = F.col("parse_error").isNull()
    flowcell = F.when(F.col("__code").isin(FLOWCELL_PREFIX_CODES), s3.substr(F.lit(2), F.length(s3))).otherwise(s3)
    fields = {
        "run_date": F.when(ok, F.col("__date")),
        "run_day": F.when(ok, F.try_to_date(F.col("__date"), "yyyy-MM-dd")),
        "instrument": F.when(ok, s1),
        "instrument_code": F.when(ok, F.col("__code")),
        "machine_type": F.when(ok, F.col("__model")),
        "run_number": F.when(ok, strip_leading_zeros(s2)),
        "flowcell_id": F.when(ok, flowcell),
        "parse_error": F.col("parse_error"),
    }
    out = with_fields_once(out, fields)
    return out.select(*[c for c in df.columns if c not in RUN_FIELDS], *RUN_FIELDS)


RUN_FIELDS = [
    "run_date",
    "run_day",
    "instrument",
    "instrument_code",
    "machine_type",
    "run_number",
    "flowcell_id",
    "parse_error",
]


def parse_run_names(fs_entries: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """One row per distinct final component of a listed directory, parsed as a run name."""
    names = fs_entries.where(F.col("is_dir")).select(base_name("path").alias("name")).distinct()
    return with_run_fields(names, "name", machine_types).select("name", *RUN_FIELDS)


def unknown_instruments(fs_entries: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Instrument codes of run-shaped folder names that the machine table lacks."""
    names = fs_entries.where(F.col("is_dir")).select(base_name("path").alias("name")).distinct()
    shaped = names.where(_looks_like_run(F.col("name"))).withColumn("instrument_code", _candidate_code(F.col("name")))
    shaped = machine_types.attach(shaped, "instrument_code", "__model").where(F.col("__model").isNull())
    return shaped.groupBy("instrument_code").agg(
        F.count("*").alias("folders"), F.min("name").alias("example")
    )
