"""Files of a folder tree as rows.

Spark's file sources pass over names that begin with '.' or '_'.  Trees that
must be scanned whole are therefore stored with ``stored_name``, which Spark can
read back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import keep

TASK_FILES = 5_000
"""Files that one task reads."""

BATCH_BYTES = 16_000_000
"""Contents that a task gathers before it passes them on."""


def stored_name(path: str) -> str:
    """A relative path whose names every file system and Spark accept; ``scan_folder`` undoes it."""
    def name(part: str) -> str:
        out = quote(part, safe="")
        return f"%{ord(out[0]):02X}{out[1:]}" if out[:1] in (".", "_") else out

    return "/".join(map(name, path.split("/")))


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stands directly in each folder; as in Spark's readers, names that begin with '.' or '_' are passed over."""
    for b in batches:
        for folder in b["file"].to_pylist():
            with os.scandir(folder) as found:
                inside = [(e.path, e.is_dir()) for e in found if e.name[0] not in "._"]
            for at in range(0, len(inside), 10_000):
                files, folders = zip(*inside[at:at + 10_000])
                yield pa.RecordBatch.from_arrays([pa.array(files), pa.array(folders)], ["file", "is_folder"])


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(files), pa.array(map(len, contents), pa.int64()),
                                           pa.array(contents, pa.binary())], ["file", "size_bytes", "content"])

    files, contents, held = [], [], 0
    for b in batches:
        for file in b["file"].to_pylist():
            with open(file, "rb") as f:
                contents.append(f.read())
            files.append(file)
            held += len(contents[-1])
            if held >= BATCH_BYTES:
                yield batch()
                files, contents, held = [], [], 0
    if files:
        yield batch()


def _walk(spark: SparkSession, top: str) -> DataFrame:
    """(file, size_bytes, content) of every file below a folder that all executors have mounted.

    Tasks list the folders, one depth after the other, and read the files, so
    that no list of files passes through the driver.
    """
    tasks = spark.sparkContext.defaultParallelism
    level, levels, n = spark.range(1).select(F.lit(top).alias("file")), [], 1
    while n:
        levels.append(keep(level.repartition(min(n, 4 * tasks)).mapInArrow(_list_folders, "file string, is_folder boolean")))
        level = levels[-1].filter("is_folder").select("file")
        n = level.count()
    files = reduce(DataFrame.unionByName, levels).filter("NOT is_folder").select("file")
    parts = max(tasks, -(-files.count() // TASK_FILES))
    return files.repartition(parts, "file").mapInArrow(_read_files, "file string, size_bytes long, content binary")


def scan_folder(spark: SparkSession, root: str) -> DataFrame:
    """(path, size_bytes, content) of every file at any depth below ``root``; paths are relative to it.

    Stores that are not mounted as a file system are left to Spark's own reader,
    which lists all files in the driver.
    """
    top = spark._jvm.org.apache.hadoop.fs.Path(root)
    top = top.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(top).toString()
    if top.startswith("file:"):
        folder = top.removeprefix("file:")
        name = F.substring("file", F.lit(len(folder.rstrip("/")) + 2), F.char_length("file"))
        return _walk(spark, folder).select(F.url_decode(name).alias("path"), "size_bytes", "content")
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", F.col("length").alias("size_bytes"), "content"))
    # Spark lists empty files but makes no rows of them.
    name = F.regexp_replace(F.url_decode("path"), "^file:/+", "file:/").alias("path")
    listed = spark.createDataFrame([(f,) for f in found.inputFiles()], "path string").select(name)
    empty = listed.join(found.select("path"), "path", "left_anti").select(
        "path", F.lit(0).cast("long").alias("size_bytes"), F.lit(b"").alias("content"))
    below = F.substring("path", F.lit(len(top) + 2), F.char_length("path"))
    return found.unionByName(empty).select(F.url_decode(below).alias("path"), "size_bytes", "content")
