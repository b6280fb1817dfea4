"""A Spark data source that writes each row's bytes as its own file.

Spark's built-in ``binaryFile`` source can read a tree of files but not write
one, so filed pages are written by this Python data source::

    register(spark)
    pages.select("out_dir", "out_name", "content").write.format("pagefiles") \\
        .option("root", root).mode("append").save()

Each executor writes its rows straight to ``root/out_dir/out_name`` through
``pyarrow.fs`` (local paths or any URI pyarrow supports). A file is first
written under a temporary name in the same folder and then renamed, so a
reader never sees half a file. An existing target is never overwritten: the
row is skipped and counted, which makes a retried or replayed task harmless.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

FORMAT = "pagefiles"

# How the names of half-written files start.
TEMPORARY = ".writing-"


@dataclass
class WriteCounts(WriterCommitMessage):
    written: int
    skipped: int


def filesystem_of(root: str):
    """The pyarrow filesystem of a path or URI, and the path in it."""
    import re

    from pyarrow import fs

    if root.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", root)
    if "://" in root:
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), root


def target_path(root: str, out_dir: str | None, out_name: str) -> str:
    base = root.rstrip("/")
    return f"{base}/{out_dir}/{out_name}" if out_dir else f"{base}/{out_name}"


class PageFilesWriter(DataSourceWriter):
    def __init__(self, options: dict):
        self.root = options["root"]

    def write(self, rows):
        from pyarrow import fs as pafs

        filesystem, base = filesystem_of(self.root)
        written = skipped = 0
        made: set[str] = set()
        for row in rows:
            target = target_path(base, row.out_dir, row.out_name)
            folder = target.rsplit("/", 1)[0]
            if folder not in made:
                filesystem.create_dir(folder, recursive=True)
                made.add(folder)
            if filesystem.get_file_info(target).type != pafs.FileType.NotFound:
                skipped += 1
                continue
            temp = f"{folder}/{TEMPORARY}{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp) as out:
                out.write(row.content)
            if filesystem.get_file_info(target).type != pafs.FileType.NotFound:
                filesystem.delete_file(temp)
                skipped += 1
                continue
            filesystem.move(temp, target)
            written += 1
        return WriteCounts(written, skipped)


class PageFilesDataSource(DataSource):
    """Rows of ``out_dir string, out_name string, content binary`` become files under ``root``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "out_dir string, out_name string, content binary"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("page files are never overwritten; use mode('append')")
        return PageFilesWriter(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PageFilesDataSource)


def write_files(df, root: str) -> None:
    """Write ``out_dir, out_name, content`` rows as files under ``root``."""
    # Inside a stream's foreachBatch the batch runs in a session of its own,
    # and sources are registered per session.
    register(df.sparkSession)
    active = SparkSession.getActiveSession()
    if active is not None and active is not df.sparkSession:
        register(active)
    df.select("out_dir", "out_name", "content").write.format(FORMAT).option("root", root).mode("append").save()
