"""Jobs on real files: crawling, archiving, restoring; and the reports that follow archived lanes."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import os
import subprocess
import sys

import pandas as pd
import pytest
from lanevault.operators.estate import reclaimable_space
from lanevault.operators.samples import parse_sheet, read_sheets, sample_table, sheets_without_samples
from lanevault.plans.audit import audit_archives
from lanevault.plans.crawl import crawl_storage
from lanevault.plans.disk import archive_from_disk
from lanevault.plans.repair import repair_archives
from lanevault.plans.restore import restore_archives
from lanevault.sources.machine_types import MachineTypes, load_machine_types, load_machine_types_file, parse_machine_type_file

RUN = "240911_M05513_0042_000000000-WX3RT"
HEADER = b"@M05513:42:000000000-WX3RT:3:1101:1000:1000 1:N:0:ACGTTGCA\n"


def put(root: str, path: str, content: bytes) -> None:
    os.makedirs(os.path.dirname(root + path), exist_ok=True)
    with open(root + path, "wb") as file:
        file.write(content)


@pytest.fixture
def types(spark):
    return MachineTypes.of(load_machine_types(None, spark))


def test_crawl_sees_all_files_and_whole_first_lines(spark, scratch):
    disk = f"{scratch}/disk"
    late = gzip.compress(b"") + b"\0" * 40_000 + gzip.compress(b"@" + b"x" * 90_000 + b"\nACGT")
    put(disk, "/seq/ä b/.late.fastq.gz", late)
    put(disk, "/seq/_none.fastq", b"")
    put(disk, "/top", b"abc")
    rows = {r.path: r for r in crawl_storage(spark, f"{scratch}/tables", disk).collect()}
    assert rows.keys() == {"/seq", "/seq/ä b", "/seq/ä b/.late.fastq.gz", "/seq/_none.fastq", "/top"}
    assert rows["/seq/ä b/.late.fastq.gz"].header_line == "@" + "x" * 90_000
    assert rows["/seq/_none.fastq"].read_error == "empty_file"
    assert (rows["/top"].size_bytes, rows["/top"].header_line, rows["/seq"].size_bytes) == (3, None, None)


def test_archives_files_as_they_are_and_only_once(spark, scratch):
    disk, r1 = f"{scratch}/disk", f"/seq/{RUN}/Undetermined_S0_L003_R1_001.fastq.gz"
    bodies = {role: gzip.compress(HEADER.replace(b" 1:", b" %d:" % number)) for role, number in (("R1", 1), ("R2", 2))}
    for role, body in bodies.items():
        put(disk, r1.replace("R1", role), body)
    put(disk, f"/seq/{RUN}/sheet.csv", b"")
    schema = "request_id long, r1_path string, sample_sheet_path string, dest_dir string, has_index boolean, min_file_size long, allow_check_failures boolean, submitted_by string, submitted_at timestamp"
    now = dt.datetime(2024, 9, 20)
    requests = spark.createDataFrame([(1, r1, f"/seq/{RUN}/sheet.csv", "/archive", False, 10, False, "ann", now)], schema)
    codes = load_machine_types(None, spark)
    (row,) = archive_from_disk(requests, codes, disk, f"{scratch}/one").collect()
    lines = [f"Undetermined_S0_L003_{role}_001.fastq.gz\t{hashlib.md5(body).hexdigest()}\n" for role, body in bodies.items()]
    assert (row.accepted, row.archive_path, row.files, row.manifest_text) == (True, f"/archive/{RUN}_L003", 4, "".join(lines))
    (again,) = archive_from_disk(requests, codes, disk, f"{scratch}/two").collect()
    assert (again.accepted, again.reason, again.files) == (False, "destination_exists", None)


def plan_rows(folders: list[str]) -> pd.DataFrame:
    return pd.DataFrame(
        [(n, f, 0, "fastq", "/source", "a.gz", f"{f}/a.gz", True) for n, f in enumerate(folders)],
        columns=["request_id", "archive_path", "ordinal", "kind", "src_path", "dest_name", "dest_path", "read_only"],
    )


DIES = """
import os, sys, pandas as pd
from lanevault.plans import folders
def die(*names):
    os._exit(9)
def claim(staging, final):
    os.rename = die  # the process ends after it made the empty folder
    return publish(staging, final)
publish, folders.publish_folder = folders.publish_folder, claim
rows = pd.read_json(sys.argv[1]).assign(md5="x", copy_error=None)
folders.settle_folder(rows, sys.argv[2], "dead", "m.md5", False)
"""


def test_audit_names_the_damaged_blocks(spark, scratch, types):
    good = bytes(range(256)) * 40  # 10,240 bytes: ten full blocks of 1,000 and a short one
    bad = good[:2500] + b"?" + good[2501:7999] + b"!" + good[8000:]
    archive, names = f"/archive/{RUN}_L003", [f"Undetermined_S0_L003_{role}_001.fastq.gz" for role in ("R1", "R2", "I1")]
    for name, copy in zip(names, (good, bad, good[:9000])):
        put(scratch, f"/disk/seq/{RUN}/{name}", good)
        put(scratch, f"/disk{archive}/{name}", copy)
    put(scratch, f"/disk{archive}/sheet.csv", b"")
    digest = hashlib.md5(good).hexdigest()
    put(scratch, f"/disk{archive}/{RUN}_L003.md5", "".join(f"{name}\t{digest}\n" for name in names).encode())
    rows = {r["name"]: r for r in audit_archives(types.df, f"{scratch}/disk", f"{scratch}/job", block_bytes=1000).collect()}
    found = {name: (r.state, r.blocks, r.damaged_blocks) for name, r in rows.items()}
    assert found == {
        names[0]: ("intact", 11, None),
        names[1]: ("checksum_mismatch", 11, [2, 7]),
        names[2]: ("checksum_mismatch", 9, [9, 10]),
        "sheet.csv": ("unlisted", 1, None),
    }
    assert rows[names[0]].md5 == digest
    parts = [hashlib.sha256(good[k : k + 1000]).hexdigest() for k in range(0, len(good), 1000)]
    tree = "".join(parts)
    for _ in range(3):
        tree = hashlib.sha256(tree.encode()).hexdigest()
    assert rows[names[0]].tree_sha256 == tree


def test_damaged_copies_are_replaced_from_sources(spark, scratch):
    good, disk = bytes(range(256)) * 100, f"{scratch}/disk"
    digest, other = hashlib.md5(good).hexdigest(), hashlib.md5(b"reads").hexdigest()
    for name in ("b", "a"):
        put(disk, f"/seq/run/{name}.gz", good)
    put(disk, "/archive/F/intact.gz", b"reads")
    put(disk, "/archive/F/changed.gz", good[:5000] + b"?" + good[5001:20_000])
    put(disk, "/archive/F/gone.gz", b"no source has this")
    lines = [f"intact.gz\t{other}", f"changed.gz\t{digest}", f"missing.gz\t{digest}", f"gone.gz\t{'0' * 32}"]
    put(disk, "/archive/F/F.md5", "\n".join(lines).encode())
    put(disk, "/archive/twice/twice.md5", f"x\t{digest}\nx\t{digest}\n".encode())
    put(disk, "/archive/outside/outside.md5", f"../x\t{digest}\n".encode())
    put(disk, "/archive/bare/x", b"")

    def run(number: int) -> dict:
        rows = repair_archives(spark, disk, f"{scratch}/job{number}").collect()
        return {(r.archive_path[9:], r["name"]): tuple(r)[2:] for r in rows}

    alone = {("twice", None): "bad_manifest", ("outside", None): "bad_manifest", ("bare", None): "no_manifest", ("F", "gone.gz"): "lost", ("F", "intact.gz"): "intact"}
    expected = {key: (status, None, None, None) for key, status in alone.items()}
    assert run(1) == expected | {
        ("F", "changed.gz"): ("repaired", "/seq/run/a.gz", 4, 1),  # one changed block, a short one and two missing ones
        ("F", "missing.gz"): ("repaired", "/seq/run/a.gz", 7, 0),
    }
    for name in ("changed.gz", "missing.gz"):
        assert open(f"{disk}/archive/F/{name}", "rb").read() == good
        assert os.stat(f"{disk}/archive/F/{name}").st_mode & 0o777 == 0o444
    assert open(f"{disk}/archive/F/gone.gz", "rb").read() == b"no source has this"
    assert sorted(os.listdir(f"{disk}/archive/F")) == ["F.md5", "changed.gz", "gone.gz", "intact.gz", "missing.gz"]
    intact = ("intact", None, None, None)
    assert run(2) == expected | {("F", "changed.gz"): intact, ("F", "missing.gz"): intact}


def test_restores_only_intact_archives(spark, scratch):
    good = hashlib.md5(b"reads").hexdigest()
    manifests = {
        "intact": f"x.gz\t{good}", "changed": f"x.gz\t{'0' * 32}\n", "lost": f"x.gz\t{good}\ny.gz\t{good}\n",
        "empty": "", "odd": f"x.gz\t{good}\n\n", "bare": None,
    }
    for name, text in manifests.items():
        put(scratch, f"/archive/{name}/x.gz", b"reads")
        put(scratch, f"/archive/{name}/sheet.csv", b"")
        if text is not None:
            put(scratch, f"/archive/{name}/{name}.md5", text.encode())
    folders = spark.createDataFrame([(f"/archive/{name}",) for name in manifests], "archive_path string")
    rows = restore_archives(folders, scratch, f"{scratch}/work", f"{scratch}/results").collect()
    assert {os.path.basename(r.archive_path): r.reason for r in rows} == {
        "intact": None, "changed": "checksum_mismatch", "lost": "missing_file",
        "empty": "bad_manifest", "odd": "bad_manifest", "bare": "no_manifest",
    }
    assert [(r.files, r.total_bytes, r.unverified) for r in rows if r.restored] == [(2, 5, 1)]
    assert os.listdir(f"{scratch}/work") == ["intact"]
    assert sorted(os.listdir(f"{scratch}/work/intact")) == ["sheet.csv", "x.gz"]


def test_reads_codes_from_a_file(spark, scratch):
    text = 'code\ttype\n QX \t"Say ""hi"" x"\x0bZZ\tc:\\\nQX\t"a\tb\nc"\trest\nonly\n'
    assert parse_machine_type_file(text.encode()) == {"QX": "a\tbc", "ZZ": "c:\\"}
    assert parse_machine_type_file(b"QX\t\xff") == {}
    put(scratch, "/codes.tsv", text.encode())
    assert {tuple(r) for r in load_machine_types_file(spark, f"{scratch}/codes.tsv").collect()} == {("QX", "a\tbc", "loaded"), ("ZZ", "c:\\", "loaded")}
    with pytest.warns(RuntimeWarning):
        assert load_machine_types_file(spark, f"{scratch}/missing.tsv").count() == 7


def test_sample_sheets(spark, types):
    sheet = b'[Header]\r\n\r\n[Data]\r\nSample_ID,Sample_Name,index,index2\r\n1," lib_S9 ",AC,GT\r\n\r\n2,,AC\r\n[End]\r\n3,x'
    assert parse_sheet(sheet) == [(1, "1", "lib_S9", "AC+GT"), (2, "2", None, "AC")]
    assert parse_sheet(b"\xff") is None and parse_sheet(b"") == [] and parse_sheet(b"[Data]") == []
    folder = f"/seq/{RUN}"
    files = [(f"{folder}/sample_sheet.csv", sheet), (f"{folder}/SampleSheet.csv", b"\xff"), (f"{folder}/deeper/SampleSheet.csv", sheet)]
    sheets = read_sheets(spark.createDataFrame(files, "path string, content binary"), types)
    assert [tuple(r) for r in sheets_without_samples(sheets).collect()] == [(f"{folder}/SampleSheet.csv", "unreadable")]
    names = ["lib_S9_S1_L001_R1.fastq.gz", "lib_S9_S1_L001_R1.fastq.gz", "lib_S9_S1_R2.fastq", "lib_S9_S10_R1.fastq", "lib_S9_S1_R1.txt"]
    listing = spark.createDataFrame([(f"{folder}/{name}", False) for name in names], "path string, is_dir boolean")
    found = sorted(tuple(r) for r in sample_table(sheets, listing, types).select("sample_no", "run_name", "machine_type", "fastq_files").collect())
    assert found == [(1, RUN, "Illumina-MiSeq", 2), (2, RUN, "Illumina-MiSeq", 0)]


def test_space_of_lanes_with_intact_copies(spark, types):
    seq, archive = f"/seq/{RUN}", f"/archive/{RUN}_L001"
    rows = [
        (f"{seq}/Undetermined_S0_R1_001.fastq.gz", 10), (f"{archive}/Undetermined_S0_L001_R1_001.fastq.gz", 10),
        (f"{seq}/Undetermined_S0_L001_R2_001.fastq.gz", 20), (f"{archive}/Undetermined_S0_L001_R2_001.fastq.gz", 21),
        (f"{seq}/Undetermined_S0_L002_R2_001.fastq.gz", None), (f"{archive}/{RUN}_L001.md5", 5),
        (f"{seq}/other.fastq.gz", 7),
    ]
    listing = spark.createDataFrame([(path, size, False) for path, size in rows], "path string, size_bytes long, is_dir boolean")
    assert [tuple(r) for r in reclaimable_space(listing, types).collect()] == [(seq, RUN, 3, 1, 30, 10, False)]
