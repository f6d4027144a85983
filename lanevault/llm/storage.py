"""Binary files that tasks write to the shared folder and later tasks read back.

Spark's own writers cover tables only. ``pyarrow.fs`` opens the same folder
from Python tasks, whichever store it lies in.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

from lanevault.config import job_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder in the shared folder, deleted when the Spark application ends."""
    folder = job_dir(spark, name, fresh=True)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(path)
    store.deleteOnExit(path)
    return folder


def create(folder: str, ending: str) -> tuple[str, NativeFile]:
    """A new file's path and stream. Each attempt at a task gets a name of its own, so attempts never meet."""
    path = f"{folder}/{uuid.uuid4().hex}{ending}"
    store, inner = fs.FileSystem.from_uri(path)
    return path, store.open_output_stream(inner, compression=None)


def read(path: str, random_access: bool = False) -> NativeFile:
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner) if random_access else store.open_input_stream(inner, compression=None)
