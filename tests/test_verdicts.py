"""Read sets and the archive gate on small estates built by hand."""

from __future__ import annotations

import pytest

from lanevault.plans.estate import Estate
from tests.estate_builder import EstateBuilder, lane_set, record

RUN = "240822_M07715_0091_000000000-KQ4TZ"
FOLDER = f"/seq/{RUN}"
SHEET = f"{FOLDER}/sample_sheet.csv"
MISMATCHED = "221019_M06020_0314_000000000-LW2PD"


@pytest.fixture(scope="module")
def estate(spark):
    b = EstateBuilder()
    b.folder(FOLDER)
    lane_set(b, RUN, "M07715", "91", "000000000-KQ4TZ", 1)
    lane_set(b, RUN, "M07715", "91", "000000000-KQ4TZ", 2)
    b.file(SHEET, 0)
    ids = {}
    ids["lane1"] = b.request(f"{FOLDER}/Undetermined_S0_L001_R1_001.fastq.gz", SHEET, min_file_size=100)
    ids["lane2"] = b.request(f"{FOLDER}/Undetermined_S0_L002_R1_001.fastq.gz", SHEET, min_file_size=100)
    ids["lane3"] = b.request(f"{FOLDER}/Undetermined_S0_L003_R1_001.fastq.gz", SHEET, min_file_size=100)
    ids["r2_anchor"] = b.request(f"{FOLDER}/Undetermined_S0_L001_R2_001.fastq.gz", SHEET)
    ids["no_index"] = b.request(f"{FOLDER}/Undetermined_S0_L001_R1_001.fastq.gz", SHEET, has_index=False, request_id=50)
    ids["too_small"] = b.request(f"{FOLDER}/Undetermined_S0_L002_R1_001.fastq.gz", SHEET, min_file_size=600_000_000)
    ids["no_sheet"] = b.request(f"{FOLDER}/Undetermined_S0_L001_R1_001.fastq.gz", f"{FOLDER}/SampleSheet.csv")

    # A run whose headers all carry another flow cell (every file) and the wrong read digit (R2, I2).
    mm_folder = f"/seq/{MISMATCHED}"
    b.folder(mm_folder)
    for role in ("R1", "R2", "I1", "I2"):
        b.fastq(f"{mm_folder}/Undetermined_S0_L001_{role}_001.fastq.gz", "@M06020:314:000000000-QQ9RN:1:1107:3210:1544 1:N:0:GTCAGT", 10)
    b.file(f"{mm_folder}/sample_sheet.csv", 0)
    ids["strict_mismatch"] = b.request(f"{mm_folder}/Undetermined_S0_L001_R1_001.fastq.gz", f"{mm_folder}/sample_sheet.csv", min_file_size=1)
    ids["lenient_mismatch"] = b.request(
        f"{mm_folder}/Undetermined_S0_L001_R1_001.fastq.gz", f"{mm_folder}/sample_sheet.csv", min_file_size=1, allow_check_failures=True
    )

    # Laneless files of a second run; one of its lanes is already archived.
    lf_run = "231130_A01677_0350_AHV9WYDSX7"
    b.folder(f"/seq/{lf_run}")
    lane_set(b, lf_run, "A01677", "350", "HV9WYDSX7", 1, laneless=True)
    b.file(f"/seq/{lf_run}/sample_sheet.csv", 10)
    ids["laneless"] = b.request(f"/seq/{lf_run}/Undetermined_S0_R1_001.fastq.gz", f"/seq/{lf_run}/sample_sheet.csv", dest_dir="/archive/")

    exists_run = "230914_VH00417_0058_AAF2K7QM5"
    lane_set(b, exists_run, "VH00417", "58", "AAF2K7QM5", 3)
    b.file(f"/seq/{exists_run}/sample_sheet.csv", 10)
    b.folder(f"/archive/{exists_run}_L003")
    ids["exists"] = b.request(f"/seq/{exists_run}/Undetermined_S0_L003_R1_001.fastq.gz", f"/seq/{exists_run}/sample_sheet.csv")

    # Barcode too short: a warning only.
    bc_run = "220305_D01188_0264_BHX7PLBCX3"
    for role in ("R1", "R2", "I1", "I2"):
        b.fastq(f"/seq/{bc_run}/Undetermined_S0_L004_{role}_001.fastq.gz", f"@D01188:264:HX7PLBCX3:4:1101:1:1 {role[1]}:N:0:12")
    b.file(f"/seq/{bc_run}/sample_sheet.csv", 10)
    ids["no_barcode"] = b.request(f"/seq/{bc_run}/Undetermined_S0_L004_R1_001.fastq.gz", f"/seq/{bc_run}/sample_sheet.csv")

    # Header lane differs from the name's lane: companions collapse onto R1.
    cl_run = "200716_NB502044_0233_BHM3QTAFX4"
    for role in ("R1", "R2", "I1", "I2"):
        b.fastq(f"/seq/{cl_run}/Undetermined_S0_L001_{role}_001.fastq.gz", f"@NB502044:233:HM3QTAFX4:2:1101:1:1 {role[1]}:N:0:ACGTACGT")
    b.file(f"/seq/{cl_run}/sample_sheet.csv", 10)
    ids["collapsed_lenient"] = b.request(
        f"/seq/{cl_run}/Undetermined_S0_L001_R1_001.fastq.gz", f"/seq/{cl_run}/sample_sheet.csv", allow_check_failures=True
    )

    # Unreadable R1 head (made-up corrupt capture).
    bad_run = "20240611_LH00219_0147_B23RMKZLT4"
    b.fastq(f"/seq/{bad_run}/Undetermined_S0_L001_R1_001.fastq.gz", None, head=b"\x1f\x8b\x08garbage")
    b.file(f"/seq/{bad_run}/sample_sheet.csv", 10)
    ids["unreadable"] = b.request(f"/seq/{bad_run}/Undetermined_S0_L001_R1_001.fastq.gz", f"/seq/{bad_run}/sample_sheet.csv")

    # Two requests for one lane: the smaller r1_path (then id) keeps the folder.
    dup_run = "20251002_SH00131_0012_BSC3318842-SC2"
    lane_set(b, dup_run, "SH00131", "12", "SC3318842-SC2", 1)
    b.file(f"/seq/{dup_run}/sample_sheet.csv", 10)
    ids["dup_first"] = b.request(f"/seq/{dup_run}/Undetermined_S0_L001_R1_001.fastq.gz", f"/seq/{dup_run}/sample_sheet.csv", request_id=90)
    ids["dup_second"] = b.request(f"/seq/{dup_run}/Undetermined_S0_L001_R1_001.fastq.gz", f"/seq/{dup_run}/sample_sheet.csv", request_id=91)

    root = b.write(spark)
    return Estate(spark, root), ids


def verdicts_by_id(estate):
    e, ids = estate
    rows = {r.request_id: r for r in e.verdicts.collect()}
    return {name: rows[i] for name, i in ids.items()}


def test_verdicts(estate):
    v = verdicts_by_id(estate)
    assert v["lane1"].accepted and v["lane1"].archive_path == f"/archive/{RUN}_L001"
    assert v["lane2"].accepted and v["lane2"].archive_path == f"/archive/{RUN}_L002"
    assert v["lane3"].reason == "missing_file"
    assert v["r2_anchor"].reason == "not_r1"
    # The default minimum size rejects nothing here: files are 600 MB.
    assert v["no_index"].reason == "destination_exists"  # lane 1 is held by request 'lane1'
    assert v["too_small"].reason == "file_too_small"
    assert v["no_sheet"].reason == "sample_sheet_missing"
    assert v["strict_mismatch"].reason == "path_header_mismatch" and v["strict_mismatch"].warnings == []
    # The strict request for the same lane is rejected, so the lenient one has no competitor.
    assert v["lenient_mismatch"].accepted and v["lenient_mismatch"].warnings == ["path_header_mismatch"]
    assert v["laneless"].accepted and v["laneless"].archive_path == "/archive/231130_A01677_0350_AHV9WYDSX7_L001"
    assert v["exists"].reason == "destination_exists"
    assert v["no_barcode"].accepted and v["no_barcode"].warnings == ["no_index_barcodes"]
    assert v["collapsed_lenient"].reason == "companion_unresolved"
    assert v["collapsed_lenient"].warnings == ["path_header_mismatch"]
    assert v["unreadable"].reason == "unreadable"
    assert v["dup_first"].accepted and v["dup_second"].reason == "destination_exists"


def test_members(estate):
    e, ids = estate
    members = {}
    for r in e.members.collect():
        members.setdefault(r.request_id, []).append((r.ordinal, r.role, r.path, r.expand_error))
    one = sorted(members[ids["lane1"]])
    assert [m[1] for m in one] == ["R1", "R2", "I1", "I2"]
    assert [m[2].rsplit("/", 1)[1] for m in one] == [f"Undetermined_S0_L001_{r}_001.fastq.gz" for r in ("R1", "R2", "I1", "I2")]
    assert [m[1] for m in sorted(members[ids["no_index"]])] == ["R1", "R2"]
    assert sorted(members[ids["r2_anchor"]]) == [(0, "R1", f"{FOLDER}/Undetermined_S0_L001_R2_001.fastq.gz", "not_r1")]
    assert [m[2].rsplit("/", 1)[1] for m in sorted(members[ids["laneless"]])] == [
        f"Undetermined_S0_{r}_001.fastq.gz" for r in ("R1", "R2", "I1", "I2")
    ]
    collapsed = sorted(members[ids["collapsed_lenient"]])
    assert {m[2] for m in collapsed} == {collapsed[0][2]}


def test_summary_and_mismatches(estate):
    e, ids = estate
    summary = {r.request_id: r for r in e.set_summary.collect()}
    mm = summary[ids["strict_mismatch"]]
    assert (mm.members, mm.present, mm.all_match, mm.all_large) == (4, 4, False, True)
    assert mm.mismatching_ids == ["M06020_314_000000000-QQ9RN_1"] * 4
    assert summary[ids["too_small"]].size_ok == [False, False, False, False]
    # A missing laned R1 has no header lane, so its set cannot be expanded or summarized.
    assert ids["lane3"] not in summary
    assert [r.expand_error for r in e.members.collect() if r.request_id == ids["lane3"]] == ["r1_header_missing"]
    mixed = e.mixed_runs.collect()
    assert all(r.request_id != ids["lane1"] for r in mixed)


def test_plan_names_and_sheet(estate):
    e, ids = estate
    plan = sorted((r.ordinal, r.kind, r.dest_name, r.read_only) for r in e.plan.collect() if r.request_id == ids["laneless"])
    assert plan == [
        (0, "fastq", "Undetermined_S0_L001_R1_001.fastq.gz", True),
        (1, "fastq", "Undetermined_S0_L001_R2_001.fastq.gz", True),
        (2, "fastq", "Undetermined_S0_L001_I1_001.fastq.gz", True),
        (3, "fastq", "Undetermined_S0_L001_I2_001.fastq.gz", True),
        (4, "sheet", "sample_sheet.csv", False),
    ]


def test_r1_heads_decoded_once(estate, spark):
    e, _ = estate
    counts = e.request_headers.groupBy("path").count().where("count > 1").count()
    assert counts == 0


def test_record_helper_round_trip():
    assert record("@x").startswith(b"\x1f\x8b")
