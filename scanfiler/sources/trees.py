"""Real folder trees: every entry listed, and files read with their bytes.

Spark's own file sources skip empty files and whatever starts with ``_`` or
``.``. Here the executors list the folders themselves, all folders of one level
at a time, so a tree of any size is listed by many tasks and nothing is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfiler.session import materialize, ship_package
from scanfiler.sources.pagefiles import TEMPORARY, filesystem_of

ENTRIES = "path string, parent string, name string, kind string, length long, modified timestamp"
FILES = "path string, length long, modified timestamp, content binary"

# Files are handed on once they add up to so many bytes.
FLUSH_BYTES = 32 * 1024 * 1024


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file and folder below ``root``: ``path, parent, name, kind, length, modified``.

    Paths are relative and ``/``-separated, a top-level entry's parent is ``""``,
    and folders have no length. Links are followed like what they point to. A
    root that doesn't exist has no entries.
    """

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, base = filesystem_of(root)
        for batch in batches:
            for folder in batch["folder"].to_pylist():
                where = f"{base.rstrip('/')}/{folder}".rstrip("/")
                found = filesystem.get_file_info(fs.FileSelector(where, allow_not_found=True))
                names = [info.path.rstrip("/").rsplit("/", 1)[-1] for info in found]
                is_file = [info.type == fs.FileType.File for info in found]
                yield pa.record_batch(
                    {
                        "path": pa.array([f"{folder}/{name}" if folder else name for name in names], pa.string()),
                        "parent": pa.array([folder] * len(names), pa.string()),
                        "name": pa.array(names, pa.string()),
                        "kind": pa.array(["file" if f else "dir" for f in is_file], pa.string()),
                        "length": pa.array([info.size if f else None for info, f in zip(found, is_file, strict=True)], pa.int64()),
                        "modified": pa.array([info.mtime for info in found], pa.timestamp("us", "UTC")),
                    }
                )

    ship_package(spark)
    levels, folders = [], spark.createDataFrame([("",)], "folder string")
    while not folders.isEmpty():
        levels.append(materialize(folders.repartition("folder").mapInArrow(list_folders, ENTRIES)))
        folders = levels[-1].where("kind = 'dir'").select(F.col("path").alias("folder"))
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    return every


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` with its bytes, hidden and empty ones included, but none that is still being written."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(root)
        for batch in batches:
            start, held, contents = 0, 0, []
            for at, path in enumerate(batch["path"].to_pylist(), 1):
                with filesystem.open_input_stream(f"{base.rstrip('/')}/{path}") as stream:
                    contents.append(stream.read())
                held += len(contents[-1])
                if held >= FLUSH_BYTES or at == batch.num_rows:
                    part = batch.slice(start, at - start)
                    yield pa.record_batch([*part.columns, pa.array(contents, pa.binary())], ["path", "length", "modified", "content"])
                    start, held, contents = at, 0, []

    files = list_tree(spark, root).where((F.col("kind") == "file") & ~F.col("name").startswith(TEMPORARY))
    return files.select("path", "length", "modified").repartition("path").mapInArrow(read, FILES)
