"""Reads whole FASTQ files to find what their first line does not show."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from io import BufferedReader
from itertools import groupby, islice, zip_longest
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.operators.names import FASTQ_NAME_PATTERN, with_name_fields
from lanevault.sources.files import in_frames, local_path

BUFFER = 32 * 1024
SPACE = b" \t\n\r\x0b\x0c"
SCANNED = "path string, error string, reads long, foreign_reads long, unpaired_reads long"


class FastqReads:
    """The header lines of a gzipped FASTQ file, one read at a time.

    After the last one, ``error`` says whether the file is ``missing``, ``unreadable``, ``empty_file`` or
    has a ``bad_record``. A file is read to its end even then: damage further on counts more.
    """

    def __init__(self, path: str):
        self._path = path
        self.error: str | None = None

    def __iter__(self) -> Iterator[bytes]:
        self.error = "empty_file"
        try:
            with BufferedReader(gzip.open(self._path), BUFFER) as file:
                lines = (line.strip(SPACE) for line in file)
                while read := list(islice(lines, 4)):
                    if self.error == "bad_record":
                        continue
                    whole = len(read) == 4 and read[0][:1] == b"@" and read[2][:1] == b"+" and len(read[1]) == len(read[3])
                    self.error = None if whole else "bad_record"
                    if whole:
                        yield read[0]
        except FileNotFoundError:
            self.error = "missing"
        except (OSError, EOFError, zlib.error):
            self.error = "unreadable"


def _origin(header: bytes) -> list[bytes]:
    """Instrument, run number, flow cell and lane."""
    return header[1:].split(b" ", 1)[0].split(b":")[:4]


Found = tuple[str | None, int | None, int | None, int | None]


def scan_lane(r1_path: str, paths: list[str]) -> list[Found]:
    """``error, reads, foreign_reads, unpaired_reads`` of each file, all read side by side with their common R1."""
    first = FastqReads(r1_path)
    files = [first if path == r1_path else FastqReads(path) for path in paths]
    others = [file for file in files if file is not first]
    reads, foreign, unpaired = (dict.fromkeys([first, *others], 0) for _ in range(3))
    origins: dict[FastqReads, list[bytes]] = {}
    for headers in zip_longest(first, *others):
        r1_name = headers[0] and headers[0].split(b" ", 1)[0]
        for file, header in zip((first, *others), headers):
            name = header and header.split(b" ", 1)[0]
            if header is not None:
                reads[file] += 1
                origin = _origin(header)
                foreign[file] += origin != origins.setdefault(file, origin)
            unpaired[file] += name != r1_name
    return [
        (file.error, None, None, None) if file.error else (None, reads[file], foreign[file], None if first.error else unpaired[file])
        for file in files
    ]


def scan_fastq_files(paths: DataFrame, storage_root: str = "", tasks: int | None = None) -> DataFrame:
    """One row per lane file among ``paths(path)``: its ``error``, or how many reads it holds.

    ``foreign_reads`` come from another instrument, run, flow cell or lane than the first
    one. ``unpaired_reads`` have another name than the read at the same place of the lane's
    R1 file, or none there; null if R1 is missing or faulty. The files of a lane are read
    by one task, once and line by line, so their size does not matter to memory.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        pairs = (pair for batch in batches for pair in zip(batch["r1_path"], batch["path"]))
        for r1_path, lane in groupby(pairs, key=itemgetter(0)):
            files = [path for _, path in lane]
            found = scan_lane(local_path(storage_root, r1_path), [local_path(storage_root, path) for path in files])
            yield from ((path, *about) for path, about in zip(files, found))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from in_frames(scan(batches), ["path", "error", "reads", "foreign_reads", "unpaired_reads"])

    named = with_name_fields(paths.select("path").distinct()).where("name_error IS NULL")
    role_at = F.length("path") - F.length("file_name") + F.length(F.regexp_extract("file_name", FASTQ_NAME_PATTERN, 1)) + F.lit(len("Undetermined_S0_") + 1)
    r1_path = F.overlay("path", F.lit("R1"), role_at)
    tasks = tasks or 4 * paths.sparkSession.sparkContext.defaultParallelism
    spread = named.select("path", r1_path.alias("r1_path")).repartition(tasks, "r1_path")
    return spread.sortWithinPartitions("r1_path").mapInPandas(run, SCANNED)
