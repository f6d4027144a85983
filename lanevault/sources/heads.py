"""First lines of gzipped FASTQ files.

Only the first line of a FASTQ file carries run metadata, so a file's head
(the first few hundred compressed bytes) is all that is ever decoded. Spark
has no gzip expression, so decoding is the one Python step of the catalog; it
runs as an Arrow-batched pandas UDF and never sees more than a head.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GZIP_MAGIC = b"\x1f\x8b"

FIRST_LINE_TYPE = T.StructType(
    [T.StructField("header_line", T.StringType()), T.StructField("read_error", T.StringType())]
)


def _inflate(data: bytes, step: int | None):
    """Decode gzip members from ``data``.

    Returns ``(decoded, state)`` where state is 'line' (a line feed was decoded
    before any problem), 'complete' (every member ended cleanly), 'short' (the
    input ends inside a member) or 'corrupt'. With ``step`` the input is fed
    in pieces of that size so output decoded before a corrupt byte survives.
    """
    out = bytearray()
    pos, n = 0, len(data)
    first = True
    while True:
        if not first:
            while pos < n and data[pos] == 0:
                pos += 1
            if pos >= n:
                return out, "complete"
        if data[pos:pos + 2] != GZIP_MAGIC:
            if first and n - pos < 2 and GZIP_MAGIC.startswith(data[pos:]):
                return out, "short"
            return out, "corrupt"
        first = False
        d = zlib.decompressobj(wbits=31)
        member = data[pos:]
        size = step or len(member)
        fed = 0
        try:
            while fed < len(member) and not d.eof:
                piece = member[fed:fed + size]
                out += d.decompress(piece)
                fed += len(piece)
                if b"\n" in out:
                    return out, "line"
        except zlib.error:
            return out, "corrupt"
        if not d.eof:
            return out, "short"
        pos += fed - len(d.unused_data)


def decode_first_line(data: bytes | None) -> tuple[str | None, str | None]:
    """``(header_line, read_error)`` for one captured head."""
    if data is None:
        return None, "unreadable"
    data = bytes(data)
    if len(data) == 0:
        return None, "empty_file"
    out, state = _inflate(data, None)
    if state == "corrupt":
        out, state = _inflate(data, 1)
    if state == "line":
        raw = bytes(out[: out.index(b"\n")])
    elif state == "complete":
        if not out:
            return None, "empty_file"
        raw = bytes(out)
    else:
        return None, "unreadable"
    try:
        return raw.decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "unreadable"


@F.pandas_udf(FIRST_LINE_TYPE)
def first_line(heads: pd.Series) -> pd.DataFrame:
    pairs = [decode_first_line(h) for h in heads]
    return pd.DataFrame(pairs, columns=["header_line", "read_error"])


def read_first_lines(heads: DataFrame) -> DataFrame:
    """Every capture with its decoded first line or the reason it cannot be read."""
    decoded = heads.select("path", "captured_at", first_line(F.col("head_gz")).alias("h"))
    return decoded.select("path", "captured_at", "h.header_line", "h.read_error")


def latest_captures(heads: DataFrame) -> DataFrame:
    """Per path, the capture with the greatest ``captured_at``.

    Ties go to the smallest ``head_gz`` in byte order, nulls last. One
    aggregation with a map-side partial step, so repeated captures of a hot
    folder are reduced before the shuffle.
    """
    key = F.struct(
        (-F.unix_micros("captured_at")).alias("neg_ts"),
        F.col("head_gz").isNull().alias("null_head"),
        F.col("head_gz").alias("head_gz"),
    )
    best = heads.groupBy("path").agg(F.min(F.struct(key.alias("k"), F.col("captured_at"))).alias("b"))
    return best.select("path", F.col("b.captured_at").alias("captured_at"), F.col("b.k.head_gz").alias("head_gz"))
