"""``spark.readStream.format("disk_changes")``: files on a disk as they appear or change.

Register it with ``spark.dataSource.register(DiskChangeSource)``. Offsets are times:
a micro-batch holds the files whose last change lies between two of them, so a
file comes once for each trigger that finds it changed, also after a restart.
Each folder directly below the loaded one is listed by a task of its own.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "path string, size_bytes long, modified_at timestamp, changed_at timestamp"
#: A change counts once it is this old, in nanoseconds: clocks of files run slightly behind.
SETTLED = 500_000_000


@dataclass
class Changes(InputPartition):
    """A folder and the times between which its files changed; with ``whole`` false only files directly in it count."""

    folder: str
    start: int
    end: int
    whole: bool


class DiskChangeSource(DataSource):
    """Option ``path`` is the folder to watch."""

    @classmethod
    def name(cls) -> str:
        return "disk_changes"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema: object) -> DiskChangeReader:
        return DiskChangeReader(self.options["path"].removeprefix("file://"))


class DiskChangeReader(DataSourceStreamReader):
    def __init__(self, root: str):
        self._root = root

    def initialOffset(self) -> dict:
        return {"changed_ns": 0}

    def latestOffset(self) -> dict:
        return {"changed_ns": time.time_ns() - SETTLED}

    def partitions(self, start: dict, end: dict) -> list[Changes]:
        between = start["changed_ns"], end["changed_ns"]
        with os.scandir(self._root) as entries:
            folders = sorted(entry.path for entry in entries if entry.is_dir(follow_symlinks=False))
        return [Changes(self._root, *between, whole=False), *(Changes(folder, *between, whole=True) for folder in folders)]

    def read(self, partition: Changes) -> Iterator[tuple]:
        for at, folders, names in os.walk(partition.folder):
            if not partition.whole:
                folders.clear()
            for name in names:
                path = os.path.join(at, name)
                try:
                    found = os.stat(path, follow_symlinks=False)
                except FileNotFoundError:
                    continue  # gone since its folder was listed
                if partition.start < found.st_ctime_ns <= partition.end:
                    times = (dt.datetime.fromtimestamp(seconds, dt.timezone.utc) for seconds in (found.st_mtime, found.st_ctime))
                    yield path, found.st_size, *times
