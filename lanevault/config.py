"""Constants, defaults and session helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Request options that are null fall back to these values.
DEFAULT_HAS_INDEX = True
DEFAULT_MIN_FILE_SIZE = 500_000_000  # bytes, compressed size; a file must be strictly larger
DEFAULT_ALLOW_CHECK_FAILURES = False  # strict mode

# Bundled instrument-code table, used when no usable TSV row is available.
BUNDLED_MACHINE_TYPES = [
    ("VH", "Illumina-NextSeq"),
    ("D", "Illumina-HiSeq"),
    ("M", "Illumina-MiSeq"),
    ("A", "Illumina-NovaSeq"),
    ("NB", "Illumina-MiniSeq"),
    ("LH", "Illumina-NovaSeqX"),
    ("SH", "Illumina-MiSeq"),
]

# Instrument codes whose folder flow cell id carries a one-character position prefix.
FLOWCELL_PREFIX_CODES = ["D", "A", "NB", "LH", "SH"]

# Read roles of a lane, in archive order.
READ_ROLES = ["R1", "R2"]
INDEX_ROLES = ["I1", "I2"]

# Instrument tables above this many codes are joined instead of being inlined
# into expressions as a literal map.
MAX_INLINE_CODES = 10_000


def local_session(app_name: str = "lanevault", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables: ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. In
    local mode, when nothing is set, a fresh temporary folder is taken and
    registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return _strip_scheme(sc.getCheckpointDir() or configured)
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="lanevault-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def _strip_scheme(path: str) -> str:
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def job_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared folder for a job's tables.

    With ``fresh`` a new, never used sub-folder is returned, so concurrent or
    repeated runs never share scratch space.
    """
    base = os.path.join(shared_dir(spark), "tables", *parts)
    if fresh:
        base = os.path.join(base, uuid.uuid4().hex)
    return base
