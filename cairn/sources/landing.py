"""Bundle files of a landing folder, listed and read by Spark tasks.

Spark's own file sources leave out empty files and names that begin with ``_``
or ``.``. A landing area may hold both, and an overlooked file is a patient
without records, so tasks list the folders themselves through Arrow's file
systems (local, HDFS and the usual object stores). The folders are dealt out, so
neither the driver nor one task holds the list of all files. Files are dealt out
by their bytes, and a file's content is read only where a query uses it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import checkpoint_root

#: Folders are split until there are so many, and a task reads about so many bytes of files.
LEAST_FOLDERS, TASK_BYTES = 64, 64_000_000
LISTING = "path string, size bigint, modified_at timestamp"


@lru_cache(maxsize=16)
def open_store(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address and the folder's path on it."""
    store, folder = fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root.removeprefix("file:"))
    return store, folder.rstrip("/")


def _folders(root: str, below: str) -> list[tuple[str, bool]]:
    """Folders to list and whether with all that is below them; together they hold each file once."""
    store, folder = open_store(root)
    done, ahead = [], [f"{folder}/{below}".rstrip("/")]
    while ahead and len(ahead) < LEAST_FOLDERS:
        found = [info.path for parent in ahead for info in store.get_file_info(fs.FileSelector(parent, allow_not_found=True))
                 if info.type == fs.FileType.Directory]
        done, ahead = [*done, *[(parent, False) for parent in ahead]], found
    return [*done, *[(parent, True) for parent in ahead]]


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Every file under ``root`` whose path, taken from there, begins with ``prefix``: path, size and modified_at.

    A folder that does not exist has no files.
    """
    folders = _folders(root, prefix.rpartition("/")[0])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_store(root)
        for batch in batches:
            for folder, deep in zip(batch["folder"].to_pylist(), batch["deep"].to_pylist()):
                found = [info for info in store.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=deep)) if info.type == fs.FileType.File]
                for at in range(0, len(found), 10_000):
                    some = found[at : at + 10_000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([info.path[len(top) + 1:] for info in some], pa.string()), pa.array([info.size for info in some], pa.int64()),
                        pa.array([info.mtime_ns // 1000 for info in some], pa.timestamp("us", "UTC"))], ["path", "size", "modified_at"])

    tasks = spark.createDataFrame(folders, "folder string, deep boolean").repartition(min(len(folders), LEAST_FOLDERS))
    return tasks.mapInArrow(listed, LISTING).where(F.col("path").startswith(prefix))


def read_landing(spark: SparkSession, root: str, prefix: str = "", suffix: str = ".json") -> DataFrame:
    """Files under ``root`` whose path ends in ``suffix``, one row each: path, modified_at and content.

    ``path`` starts below ``root``, so a prefix means the same for every way to address
    the folder. Bytes that are not UTF-8 become U+FFFD.
    """
    def content(path):
        store, folder = open_store(root)
        with store.open_input_stream(f"{folder}/{path}") as file:
            return file.read().decode("utf-8", "replace")

    checkpoint_root(spark)
    found = list_files(spark, root, prefix).where(F.col("path").endswith(suffix)).checkpoint()
    size = found.agg(F.sum("size")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, size // TASK_BYTES + 1)
    return found.repartition(tasks).select("path", "modified_at", F.udf(content, "string")("path").alias("content"))
