"""Reference SQL for checking jobs against DuckDB.

Each ``<query>.sql`` file beside the job code states, in DuckDB SQL over the
estate tables registered as views under their names, what that job returns.
Tests run both and compare; jobs whose result cannot be stated in plain SQL
(decoding gzip heads, writing files, streaming state) have no file.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent


DECODED_DIR = PACKAGE_DIR / "operators" / "decoded"


def reference_queries() -> dict[str, str]:
    """``{query name: SQL text}`` for every ``.sql`` file over the estate tables alone."""
    return {
        p.stem: p.read_text(encoding="utf-8")
        for p in sorted(PACKAGE_DIR.rglob("*.sql"))
        if DECODED_DIR not in p.parents
    }


def decoded_reference_queries() -> dict[str, str]:
    """SQL that also needs ``heads_decoded``: every ``fastq_heads`` row with its decoded
    ``header_line`` and ``read_error``, which plain SQL cannot compute from gzip bytes."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(DECODED_DIR.glob("*.sql"))}
