"""``spark.read.format("fastq_headers")``: the first line of every FASTQ file below a folder.

Register it with ``spark.dataSource.register(FastqHeaderSource)``. Each folder
directly below the loaded one, such as a run folder, is a partition, which lists
and opens its own files. A filter on ``folder`` (``=`` or ``IN``) is applied
before that, so other folders are not even listed; it needs
``spark.sql.python.filterPushdown.enabled``.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from lanevault.sources.files import HEAD_BYTES, first_line_bytes
from lanevault.sources.heads import decode_first_line

SCHEMA = "folder string, path string, size_bytes long, header_line string, read_error string"


@dataclass
class Folder(InputPartition):
    """One folder to read; with ``whole`` false only the files that lie directly in it."""

    name: str | None
    path: str
    whole: bool = True


class FastqHeaderSource(DataSource):
    """Options: ``path`` is the folder to load, ``pattern`` what a file name must contain (``.fastq``)."""

    @classmethod
    def name(cls) -> str:
        return "fastq_headers"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> FastqHeaderReader:
        return FastqHeaderReader(self.options["path"].removeprefix("file://"), self.options.get("pattern", ".fastq"))


class FastqHeaderReader(DataSourceReader):
    def __init__(self, root: str, pattern: str):
        self._root = root
        self._pattern = pattern
        self._wanted: set[str] | None = None

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over filters that name folders; Spark applies the others."""
        for found in filters:
            match found:
                case EqualTo(("folder",), str(name)):
                    names = {name}
                case In(("folder",), values):
                    names = set(values)
                case _:
                    yield found
                    continue
            self._wanted = names if self._wanted is None else self._wanted & names

    def partitions(self) -> list[Folder]:
        if self._wanted is not None:
            places = ((name, os.path.join(self._root, name)) for name in sorted(self._wanted - {None}) if "/" not in name and name not in ("", ".", ".."))
            return [Folder(name, path) for name, path in places if os.path.isdir(path)] or [Folder(None, "")]
        with os.scandir(self._root) as entries:
            folders = sorted((entry.name, entry.path) for entry in entries if entry.is_dir(follow_symlinks=False))
        return [Folder(None, self._root, whole=False), *(Folder(name, path) for name, path in folders)]

    def read(self, partition: Folder) -> Iterator[tuple]:
        for at, folders, names in os.walk(partition.path) if partition.path else ():
            if not partition.whole:
                folders.clear()
            folders.sort()
            for name in sorted(names):
                if self._pattern not in name:
                    continue
                path = os.path.join(at, name)
                try:
                    with open(path, "rb") as file:
                        size = os.fstat(file.fileno()).st_size
                        yield partition.name, path, size, *decode_first_line(first_line_bytes(file, HEAD_BYTES))
                except OSError:
                    yield partition.name, path, None, None, "unreadable"
