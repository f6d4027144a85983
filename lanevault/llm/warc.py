"""WARC archives of crawled pages: writing, and reading them record by record.

Each record is a gzip member of its own. The reader inflates members one after
another in small steps, takes as many bytes as the record's length field says
and checks them against the record's digest, so an archive of any size is read
in the memory of its largest record.

Pages with equal payloads are stored once: one of them as a response, the others
as revisits that name it and keep only the HTTP header.
"""

from __future__ import annotations

import hashlib
import time
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanevault.llm import storage

#: Shorter payloads are always stored in full: a revisit would save nothing.
MIN_REVISIT_BYTES = 1000
STEP = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"


class DamagedArchive(ValueError):
    """An archive that ends early, or a record that does not match its length or digest."""


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def _digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def _lines(fields: dict[str, object]) -> str:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record; a page that refers to another becomes a revisit of it."""
    http = f"HTTP/1.1 200 OK\r\n{_lines({'Content-Type': 'text/html; charset=utf-8', 'Content-Length': len(payload)})}\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()),
        "WARC-Target-URI": None if url is None else "".join(url.splitlines()),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{_lines(fields)}\r\n".encode() + block + END) + packer.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The inflated pieces of each gzip member of the stream, in order."""
    rest = stream.read(STEP)
    while rest:
        unpacker = zlib.decompressobj(wbits=31)

        def pieces() -> Iterator[bytes]:
            nonlocal rest
            while not unpacker.eof:
                if not rest and not (rest := stream.read(STEP)):
                    raise DamagedArchive("the archive ends inside a record")
                piece = unpacker.decompress(rest, STEP)
                rest = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
                if piece:
                    yield piece

        yield pieces()
        rest = rest or stream.read(STEP)


def _parse(lines: bytes) -> dict[str, str]:
    fields = (line.partition(":") for line in lines.decode(errors="replace").split("\r\n")[1:] if line)
    return {name: value.strip() for name, _, value in fields}


def _agrees(data: bytes, digest: str | None) -> bool:
    """Whether a stated SHA-1 is right; archives may state none, or use another algorithm."""
    return digest is None or not digest.lower().startswith("sha1:") or digest[5:].upper() == _digest(data)[5:]


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order; raises ``DamagedArchive`` at the first that is not whole."""
    for pieces in _members(stream):
        data = bytearray()
        while (head := data.find(END)) < 0:
            if not (piece := next(pieces, b"")):
                raise DamagedArchive("a record has no end of header")
            data += piece
        headers = _parse(bytes(data[:head]))
        start = head + len(END)
        stop = start + int(headers["Content-Length"])
        for piece in pieces:
            data += piece
            if len(data) > stop + len(END):
                break
        if len(data) != stop + len(END) or data[stop:] != END:
            raise DamagedArchive(f"record {headers.get('WARC-Record-ID')} does not have the length it states")
        block = bytes(data[start:stop])
        if not _agrees(block, headers.get("WARC-Block-Digest")):
            raise DamagedArchive(f"record {headers.get('WARC-Record-ID')} does not match its digest")
        http, _, payload = block.partition(END)
        if headers.get("WARC-Type") == "response" and not _agrees(payload, headers.get("WARC-Payload-Digest")):
            raise DamagedArchive(f"the payload of record {headers.get('WARC-Record-ID')} does not match its digest")
        yield Record(headers, _parse(http), payload)


def write_archives(pages: DataFrame) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to archives and return ``(path, n_records)``, one row per file.

    Among equal payloads of at least ``MIN_REVISIT_BYTES`` bytes the largest
    page_id is the response. A null html is an empty payload. Repeated rows
    with the same page_id are all stored in full.
    """
    folder = storage.new_folder(pages.sparkSession, "warc")
    body = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    marked = pages.select("page_id", "url", body.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    long_enough = F.length(F.encode("html", "UTF-8")) >= MIN_REVISIT_BYTES
    same = pages.where(long_enough).groupBy(F.sha2(F.encode("html", "UTF-8"), 256).alias("digest"))
    same = same.agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first_id")
    refers_to = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    rows = marked.join(same, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, n = "", None, 0
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    path, out = storage.create(folder, ".warc.gz")
                out.write(record_bytes(*values))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    return rows.mapInArrow(run, "path string, n_records long").checkpoint()


def read_archives(files: DataFrame) -> DataFrame:
    """One row per record of the archives in ``files(path)``, each file read by one task.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) describe the
    page's full payload, also for revisits, which do not hold it.
    """

    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
            found = []
            with storage.read(path) as stream:
                for record in read_records(stream):
                    headers = record.headers
                    digest = b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    size = int(record.http_headers["Content-Length"])
                    found.append((page(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], page(headers.get("WARC-Refers-To"))))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    kinds = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return files.select("path").mapInArrow(run, kinds)
