"""Decoding the first line of captured gzip heads, including broken captures."""

from __future__ import annotations

import gzip
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from lanevault.sources.heads import decode_first_line, read_first_lines

HEADER = "@M07715:91:000000000-KQ4TZ:1:1102:9045:1733 1:N:0:ACGTTGCA+CATGGTAC"
RECORD = f"{HEADER}\nACGT\n+\nFFFF\n"


def gz(text: str | bytes) -> bytes:
    data = text.encode() if isinstance(text, str) else text
    return gzip.compress(data)


def test_first_line_of_a_record():
    assert decode_first_line(gz(RECORD)) == (HEADER, None)


def test_null_and_empty_heads():
    assert decode_first_line(None) == (None, "unreadable")
    assert decode_first_line(b"") == (None, "empty_file")
    assert decode_first_line(gz(b"")) == (None, "empty_file")


def test_plain_text_is_unreadable():
    # Made-up capture: an uncompressed FASTQ head stored without gzip.
    assert decode_first_line(RECORD.encode()) == (None, "unreadable")


def test_cut_short_after_the_line_still_reads():
    import random

    rng = random.Random(7)
    body = "".join(f"{HEADER}\n{''.join(rng.choice('ACGT') for _ in range(150))}\n+\n{'F' * 150}\n" for _ in range(40))
    data = gz(body)
    assert decode_first_line(data[: len(data) // 2]) == (HEADER, None)


def test_cut_short_before_a_line_feed_is_unreadable():
    data = gz("@" + "A" * 5000)
    assert decode_first_line(data[:40]) == (None, "unreadable")
    assert decode_first_line(data[:5]) == (None, "unreadable")


def test_complete_stream_without_line_feed_yields_everything():
    assert decode_first_line(gz("@only one line")) == ("@only one line", None)


def test_carriage_return_and_spaces_are_kept():
    assert decode_first_line(gz(" @x y\t\r\nACGT\n")) == (" @x y\t\r", None)


def test_multi_member_stream():
    data = gz(b"") + gz("@first") + gz(" half\nrest\n")
    assert decode_first_line(data) == ("@first half", None)


def test_corruption_after_the_line_is_ignored_before_it_is_not():
    good = gz(RECORD)
    broken = bytearray(good)
    broken[-8:] = b"\x00" * 8  # wrong CRC and size trailer
    assert decode_first_line(bytes(broken)) == (HEADER, None)
    garbage = good[:10] + b"\xff" * 30
    assert decode_first_line(garbage) == (None, "unreadable")


def test_zero_padding_between_members_and_trailing_garbage():
    assert decode_first_line(gz("@a") + b"\x00\x00" + gz("b\n")) == ("@ab", None)
    assert decode_first_line(gz("@a") + b"junk") == (None, "unreadable")


def test_invalid_utf8_before_the_line_feed_is_unreadable():
    assert decode_first_line(gz(b"@\xff\xfe\nACGT\n")) == (None, "unreadable")
    assert decode_first_line(gz(b"@ok\n\xff\xfe\n")) == ("@ok", None)


def test_raw_deflate_without_gzip_header_is_unreadable():
    raw = zlib.compress(RECORD.encode())
    assert decode_first_line(raw) == (None, "unreadable")


def test_spark_job_keeps_every_capture(spark):
    rows = [
        ("/seq/r/a.fastq.gz", gz(RECORD), None),
        ("/seq/r/a.fastq.gz", gz(RECORD), None),
        ("/seq/r/b.fastq.gz", None, None),
        ("/seq/r/c.fastq.gz", b"", None),
    ]
    df = spark.createDataFrame(rows, "path string, head_gz binary, captured_at timestamp")
    out = sorted((r.path, r.header_line, r.read_error) for r in read_first_lines(df).collect())
    assert out == [
        ("/seq/r/a.fastq.gz", HEADER, None),
        ("/seq/r/a.fastq.gz", HEADER, None),
        ("/seq/r/b.fastq.gz", None, "unreadable"),
        ("/seq/r/c.fastq.gz", None, "empty_file"),
    ]


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=300), st.integers(min_value=0, max_value=300))
def test_any_bytes_give_a_line_or_a_reason(data, cut):
    # Made-up heads: random bytes, and real gzip streams cut at random points.
    for head in (data, gz(data)[:cut], gz(RECORD.encode() + data)[:cut]):
        line, error = decode_first_line(head)
        assert (line is None) != (error is None)
        assert error in (None, "unreadable", "empty_file")
        if line is not None:
            assert "\n" not in line
