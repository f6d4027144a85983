"""lanevault: catalog, validate and archive DNA sequencing run output with Spark.

The package turns a storage estate (crawler listings, captured FASTQ heads,
archive requests, copy-worker logs) into DataFrames and answers the questions an
archiving service asks of it: which files belong to which run and lane, which
read sets are complete and consistent, which ones may be archived, and what
the archive already holds.

Layout:

* ``functions``  column expressions shared by every job (parsers, patterns)
* ``sources``    readers for the estate tables and the real file system
* ``operators``  table-level jobs, one function per question
* ``plans``      the end-to-end archive job and the per-dataset job registry
* ``streaming``  Structured Streaming versions of the listing and copy jobs
"""

from lanevault.config import (
    BUNDLED_MACHINE_TYPES,
    DEFAULT_HAS_INDEX,
    DEFAULT_ALLOW_CHECK_FAILURES,
    DEFAULT_MIN_FILE_SIZE,
)

__all__ = [
    "BUNDLED_MACHINE_TYPES",
    "DEFAULT_HAS_INDEX",
    "DEFAULT_ALLOW_CHECK_FAILURES",
    "DEFAULT_MIN_FILE_SIZE",
]
