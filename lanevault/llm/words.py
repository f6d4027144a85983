"""The word rule shared by the text operators.

A word is a run of characters other than ASCII white space (space and the
control characters tab to carriage return). No-break spaces and other Unicode
spaces belong to words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
words_of: Callable[[str], list[str]] = re.compile(WORD).findall

#: Lower-cases A-Z and nothing else, for ``str.translate``.
ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


class Remembered[Answer]:
    """Answers worked out for earlier texts. When memory is full, those not asked for lately are forgotten."""

    def __init__(self, limit: int):
        self.answers: dict[str, Answer] = {}
        self._older: dict[str, Answer] = {}
        self._limit = limit // 2

    def lacking(self, needed: set[str]) -> list[str]:
        """Which of the needed answers must be worked out and put into ``answers``; all others are there."""
        missing = needed - self.answers.keys()
        if len(self.answers) + len(missing) > self._limit:
            self.answers, self._older, missing = {}, self.answers, needed
        known = missing & self._older.keys()
        self.answers.update((key, self._older[key]) for key in known)
        return list(missing - known)


def per_text(describe: Callable[[str], tuple], schema: pa.Schema):
    """A ``mapInArrow`` function: ``describe`` turns each text into the columns of ``schema`` after the first.

    The first column is passed through unchanged; a null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [describe(text or "") for text in batch.column(1).to_pylist()]
            columns = list(zip(*rows)) or [()] * (len(schema) - 1)
            arrays = [pa.array(values, type=field.type) for values, field in zip(columns, list(schema)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], schema=schema)

    return run
