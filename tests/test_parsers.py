"""Run names, run finding, file names, headers and the instrument table."""

from __future__ import annotations

import warnings

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanevault.operators.headers import with_header_fields
from lanevault.operators.names import with_name_fields
from lanevault.operators.runs import locate_runs, with_run_fields
from lanevault.sources.machine_types import MachineTypes, load_machine_types

# Made up for the tests, one run per instrument code: folder, first header, date, run number, flow cell.
RUNS = [
    ("231130_A01677_0350_AHV9WYDSX7", "@A01677:350:HV9WYDSX7:1:1103:2817:1470 1:N:0:CGTTAGCA+TTGACCAG", "2023-11-30", "350", "HV9WYDSX7"),
    ("220305_D01188_0264_BHX7PLBCX3", "@D01188:264:HX7PLBCX3:1:1204:5120:1998 1:N:0:GATTACAG+ACCTTGGA", "2022-03-05", "264", "HX7PLBCX3"),
    ("20240611_LH00219_0147_B23RMKZLT4", "@LH00219:147:23RMKZLT4:1:1110:3344:1215 1:N:0:TGCATGCA+GGAACCTT", "2024-06-11", "147", "23RMKZLT4"),
    ("240822_M07715_0091_000000000-KQ4TZ", "@M07715:91:000000000-KQ4TZ:1:1102:9045:1733 1:N:0:ACGTTGCA+CATGGTAC", "2024-08-22", "91", "000000000-KQ4TZ"),
    ("200716_NB502044_0233_BHM3QTAFX4", "@NB502044:233:HM3QTAFX4:1:12105:7781:1066 1:N:0:CCGGTTAA+AGTCAGTC", "2020-07-16", "233", "HM3QTAFX4"),
    ("230914_VH00417_0058_AAF2K7QM5", "@VH00417:58:AAF2K7QM5:1:1201:6420:1312 1:N:0:TTAACCGG+GCATGCAT", "2023-09-14", "58", "AAF2K7QM5"),
    ("20251002_SH00131_0012_BSC3318842-SC2", "@SH00131:12:SC3318842-SC2:1:1105:4509:1877 1:N:0:GGTTCCAA+TCAGTCAG", "2025-10-02", "12", "SC3318842-SC2"),
]


@pytest.fixture(scope="module")
def bundled(spark):
    lines = spark.createDataFrame([(1, "")], "line_no int, line string")
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        return MachineTypes.of(load_machine_types(lines))


def parse_names(spark, bundled, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    return {r.name: r for r in with_run_fields(df, "name", bundled).collect()}


def test_seven_machine_runs_parse(spark, bundled):
    got = parse_names(spark, bundled, [r[0] for r in RUNS])
    for name, _, date, run_number, flowcell in RUNS:
        row = got[name]
        assert row.parse_error is None
        assert (row.run_date, row.run_number, row.flowcell_id) == (date, run_number, flowcell)
        assert row.machine_type is not None


def test_run_name_errors_in_order(spark, bundled):
    got = parse_names(
        spark,
        bundled,
        ["2501011_M1_0001_X", "250101", "250101_M1", "250101_ZZ1_1_X", "250101_M1_1a_X", "250101_M1_1", "250101_M1_1_X_rerun",
         "991399_M1_0001_X", "abcdef_M1_0001_X", "250101_M07715R_1_X"],
    )
    assert got["2501011_M1_0001_X"].parse_error == "bad_date"
    assert got["250101"].parse_error == "too_few_parts"
    assert got["250101_M1"].parse_error == "too_few_parts"
    assert got["250101_ZZ1_1_X"].parse_error == "unknown_instrument"
    assert got["250101_M1_1a_X"].parse_error == "bad_run_number"
    assert got["250101_M1_1"].parse_error == "too_few_parts"
    assert got["250101_M1_1_X_rerun"].parse_error == "extra_parts"
    # Only the length of the date is checked.
    assert got["991399_M1_0001_X"].run_date == "2099-13-99" and got["991399_M1_0001_X"].run_day is None
    assert got["abcdef_M1_0001_X"].run_date == "20ab-cd-ef"
    # Digits are removed everywhere, so M07715R is code MR, which is unknown.
    assert got["250101_M07715R_1_X"].parse_error == "unknown_instrument"
    assert got["250101_M1_1_X_rerun"].run_date is None


def test_run_number_keeps_last_zero(spark, bundled):
    got = parse_names(spark, bundled, ["250101_M1_0000_X", "250101_M1_0443_X"])
    assert got["250101_M1_0000_X"].run_number == "0"
    assert got["250101_M1_0443_X"].run_number == "443"


def test_locate_takes_the_outermost_run_component(spark, bundled):
    paths = [
        "/seq/240822_M07715_0091_000000000-KQ4TZ/Undetermined_S0_L001_R1_001.fastq.gz",
        "/seq/legacy runs/240822_M07715_0091_X/sub/250101_A1_1_Y/f.txt",
        "/archive/240822_M07715_0091_X_L001/f.fastq.gz",
        "/seq/250407_ZZ1_0443_X/f",
        "/seq/240822_M07715_0091_X",
        "/seq/250407_M1_12_/x",
        "relative/250407_M1_12_Q/x",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.path: (r.run_name, r.run_folder) for r in locate_runs(df, bundled).collect()}
    assert got[paths[0]] == ("240822_M07715_0091_000000000-KQ4TZ", "/seq/240822_M07715_0091_000000000-KQ4TZ")
    assert got[paths[1]] == ("240822_M07715_0091_X", "/seq/legacy runs/240822_M07715_0091_X")
    # Archive folders are candidates too: found here, rejected by the name parser later.
    assert got[paths[2]] == ("240822_M07715_0091_X_L001", "/archive/240822_M07715_0091_X_L001")
    assert got[paths[3]] == (None, None)
    assert got[paths[4]] == ("240822_M07715_0091_X", "/seq/240822_M07715_0091_X")
    assert got[paths[5]] == ("250407_M1_12_", "/seq/250407_M1_12_")
    assert got[paths[6]] == ("250407_M1_12_Q", "relative/250407_M1_12_Q")


def test_file_names(spark):
    names = [
        "Undetermined_S0_L003_I2_001.fastq.gz",
        "Undetermined_S0_R1_001.fastq.gz",
        "Undetermined_S0_L001_R1_001.fastq.gz.bak",
        "Undetermined_S0_L009_R1_001.fastq.gz",
        "lib-01_S3_L003_R1_001.fastq.gz",
        "undetermined_S0_L001_R1_001.fastq.gz",
    ]
    df = spark.createDataFrame([(f"/seq/r/{n}",) for n in names], "path string")
    got = {r.file_name: r for r in with_name_fields(df).collect()}
    assert (got[names[0]].name_lane, got[names[0]].read_or_index, got[names[0]].read, got[names[0]].laneless) == ("3", "I", "2", False)
    assert (got[names[1]].name_lane, got[names[1]].laneless, got[names[1]].read) == (None, True, "1")
    assert got[names[2]].name_error is None
    for bad in names[3:]:
        assert got[bad].name_error == "bad_file_name" and got[bad].read is None


def headers_of(spark, lines):
    df = spark.createDataFrame([(i, line, None) for i, line in enumerate(lines)], "i int, header_line string, read_error string")
    return {r.i: r for r in with_header_fields(df).collect()}


def test_headers(spark):
    lines = [
        RUNS[3][1],
        "  " + RUNS[0][1] + "\t\r",
        RUNS[0][1][1:],
        "@A1:1:FC:1:1:1:1",
        "@A1:1:FC",
        "@A1:0443:fc:١:1:1:1 1:N:0:",
        "@A1:1:FC:1 1:N:0:ACGT extra words",
    ]
    got = headers_of(spark, lines)
    assert got[0].fastq_id == "M07715_91_000000000-KQ4TZ_1" and got[0].header_error is None
    assert got[0].index_reads == "ACGTTGCA+CATGGTAC"
    assert got[1].header_error is None and got[1].instrument == "A01677"
    assert got[2].header_error == "not_fastq_header" and got[2].instrument is None
    assert got[3].header_error == "incomplete_header" and got[3].read == "" and got[3].lane == "1"
    assert got[4].header_error == "incomplete_header" and got[4].fastq_id is None
    assert got[5].header_error is None and got[5].run_number == "0443" and got[5].lane == "١" and got[5].index_reads == ""
    # Only the first space splits the line; later spaces stay inside word two.
    assert got[6].index_reads == "ACGT extra words"


def test_machine_table_cleaning(spark):
    # Made-up TSV lines with the usual dirt: header, blanks, padding, comments, duplicates.
    lines = [
        "instrument_code\tmachine_type",
        " NB \t MiniSeq ",
        "",
        "M\tMiSeq Dx",
        "SH\tMiSeq i100\r",
        "FS\t",
        "\tUnnamed",
        "# comment line",
        "KX",
        "M\tMiSeq\textra cell",
        "nb\tlowercase",
        "ZZ\t\"Quoted\ttype\"",
    ]
    df = spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no int, line string")
    got = {r.instrument_code: (r.machine_type, r.source) for r in load_machine_types(df).collect()}
    assert got == {
        "NB": ("MiniSeq", "loaded"),
        "M": ("MiSeq", "loaded"),
        "SH": ("MiSeq i100", "loaded"),
        "nb": ("lowercase", "loaded"),
        "ZZ": ("Quoted\ttype", "loaded"),
    }


def test_header_row_only_skipped_on_the_first_line(spark):
    df = spark.createDataFrame([(1, "A\tNovaSeq"), (2, "code\tcode type")], "line_no int, line string")
    got = {r.instrument_code for r in load_machine_types(df).collect()}
    assert got == {"A", "code"}


def test_fallback_warns_and_returns_bundled_rows(spark):
    df = spark.createDataFrame([(1, "instrument_code\tmachine_type"), (2, "")], "line_no int, line string")
    with pytest.warns(RuntimeWarning):
        rows = load_machine_types(df).collect()
    assert {(r.instrument_code, r.source) for r in rows} == {
        (c, "bundled") for c in ["VH", "D", "M", "A", "NB", "LH", "SH"]
    }


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=40), min_size=1, max_size=20))
def test_any_string_gets_a_result_never_a_failure(spark, bundled, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    parsed = with_run_fields(df, "name", bundled).collect()
    assert all((r.parse_error is None) == (r.run_date is not None) for r in parsed)
    heads = spark.createDataFrame([(n, None) for n in names], "header_line string, read_error string")
    assert all(r.header_error is not None or r.fastq_id is not None for r in with_header_fields(heads).collect())


def test_loading_into_lookups_matches_the_table(spark):
    lines = spark.createDataFrame([(1, "code\ttype"), (2, "M\tMiSeq"), (3, "M\tMiSeq v2"), (4, "QZ\tProto")], "line_no int, line string")
    mt = MachineTypes.load(lines)
    assert mt.mapping == {"M": "MiSeq v2", "QZ": "Proto"}
    assert {(r.instrument_code, r.machine_type, r.source) for r in mt.df.collect()} == {
        (r.instrument_code, r.machine_type, r.source) for r in load_machine_types(lines).collect()
    }
    empty = spark.createDataFrame([(1, "")], "line_no int, line string")
    with pytest.warns(RuntimeWarning):
        assert MachineTypes.load(empty).mapping["SH"] == "Illumina-MiSeq"


def test_doubled_quotes_and_backslashes_in_machine_types(spark):
    lines = spark.createDataFrame([(1, 'Q\t"Say ""hi"" x"'), (2, 'R\t"c:\\"')], "line_no int, line string")
    assert {r.instrument_code: r.machine_type for r in load_machine_types(lines).collect()} == {"Q": 'Say "hi" x', "R": "c:\\"}
