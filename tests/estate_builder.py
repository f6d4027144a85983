"""Build small estates by hand: rows in Python, tables as Parquet in a fresh folder."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile

from pyspark.sql import SparkSession

SCHEMAS = {
    "fs_entries": "path string, size_bytes bigint, is_dir boolean, modified_at timestamp, listed_at timestamp, crawler string",
    "fastq_heads": "path string, head_gz binary, captured_at timestamp",
    "archive_requests": (
        "request_id bigint, r1_path string, dest_dir string, sample_sheet_path string, has_index boolean, "
        "min_file_size bigint, allow_check_failures boolean, submitted_at timestamp, submitted_by string"
    ),
    "machine_type_lines": "line_no int, line string",
    "small_files": "path string, content binary, captured_at timestamp",
    "copy_events": (
        "event_id bigint, archive_path string, dest_name string, src_path string, attempt int, status string, "
        "bytes_copied bigint, md5 string, event_time timestamp"
    ),
}

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

BUNDLED_LINES = [
    "instrument_code\tmachine_type",
    "VH\tIllumina-NextSeq",
    "D\tIllumina-HiSeq",
    "M\tIllumina-MiSeq",
    "A\tIllumina-NovaSeq",
    "NB\tIllumina-MiniSeq",
    "LH\tIllumina-NovaSeqX",
    "SH\tIllumina-MiSeq",
]


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def gz(text: str) -> bytes:
    return gzip.compress(text.encode())


def record(header: str) -> bytes:
    return gz(f"{header}\nACGT\n+\nFFFF\n")


class EstateBuilder:
    """Collects rows per table and writes them as an estate folder."""

    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}
        self.rows["machine_type_lines"] = [(i + 1, line) for i, line in enumerate(BUNDLED_LINES)]
        self._next_request = 1

    def folder(self, path: str, hours: float = 0.0) -> "EstateBuilder":
        self.rows["fs_entries"].append((path, None, True, at(hours), at(hours + 1), "crawl-a"))
        return self

    def file(self, path: str, size: int | None = 600_000_000, hours: float = 0.0, crawler: str = "crawl-a") -> "EstateBuilder":
        self.rows["fs_entries"].append((path, size, False, at(hours), at(hours + 1), crawler))
        return self

    def fastq(self, path: str, header: str | None, size: int = 600_000_000, head: bytes | None = None) -> "EstateBuilder":
        self.file(path, size)
        if header is not None or head is not None:
            self.rows["fastq_heads"].append((path, head if head is not None else record(header), at(2)))
        return self

    def request(self, r1_path: str, sheet: str, **options) -> int:
        rid = options.pop("request_id", self._next_request)
        self._next_request = max(self._next_request, rid) + 1
        self.rows["archive_requests"].append(
            (
                rid,
                r1_path,
                options.pop("dest_dir", "/archive"),
                sheet,
                options.pop("has_index", None),
                options.pop("min_file_size", None),
                options.pop("allow_check_failures", None),
                options.pop("submitted_at", at(5)),
                "tester",
            )
        )
        assert not options, options
        return rid

    def write(self, spark: SparkSession, root: str | None = None) -> str:
        root = root or tempfile.mkdtemp(prefix="lanevault-estate-")
        for name, schema in SCHEMAS.items():
            df = spark.createDataFrame(self.rows[name], schema)
            df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
        return root


def lane_set(builder: EstateBuilder, run: str, instrument: str, run_number: str, flowcell: str, lane: int,
             size: int = 600_000_000, laneless: bool = False, roles=("R1", "R2", "I1", "I2"), folder: str = "/seq") -> dict:
    """Add one lane's files with matching headers; returns role -> path."""
    paths = {}
    for role in roles:
        read = role[1]
        name = f"Undetermined_S0_{role}_001.fastq.gz" if laneless else f"Undetermined_S0_L00{lane}_{role}_001.fastq.gz"
        path = f"{folder}/{run}/{name}"
        header = f"@{instrument}:{run_number}:{flowcell}:{lane}:1101:1000:1000 {read}:N:0:ACGTACGT+TGCATGCA"
        builder.fastq(path, header, size)
        paths[role] = path
    return paths
