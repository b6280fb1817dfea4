"""Streaming sources of arriving inbox files and watcher records.

Two forms of arriving files are supported, both with the declared files
schema and a cap on files per micro-batch:

* ``binaryFile``: a real folder tree of documents. Spark's file source skips
  names starting with ``_`` or ``.`` and empty files, and it takes each path
  once; ``maxFileAge`` is raised so old file times are not dropped.
* ``parquet``: a growing table of files (``path, modified, length, content``)
  to which new Parquet parts are added, the archive's own table format.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfiler.session import ship_package
from scanfiler.sources.tables import FILES, SCHEMAS, table_path

EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"

# Files are taken however old their modification time is.
MAX_FILE_AGE = "36500d"

# The fixed schema of Spark's binaryFile source, declared as streams require.
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def inbox_stream(spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int = 100) -> DataFrame:
    """Arriving inbox files as a stream of ``path, modified, length, content``."""
    if fmt == "binaryFile":
        raw = (
            spark.readStream.format("binaryFile")
            .schema(BINARY_FILE)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.[pP][dD][fF]")
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", MAX_FILE_AGE)
            .load(source)
        )
        prefix = source.rstrip("/") + "/"
        rel = F.regexp_replace(F.col("path"), r"^file:(//)?", "")
        rel = F.when(rel.startswith(prefix), F.substring(rel, len(prefix) + 1, 1 << 30)).otherwise(rel)
        return raw.select(rel.alias("path"), F.col("modificationTime").alias("modified"), "length", "content")
    return (
        spark.readStream.schema(FILES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(source)
    )


def table_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A growing Parquet table of the archive (``size_polls``, ``watch_events``, ...) as a stream."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(source)
    )


def archive_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = 100) -> DataFrame:
    """A table of an archive folder as a stream.

    A table can be one file or a folder of them. Streams read a single file only
    by a pattern, so the last letter of its name is given as one.
    """
    return table_stream(spark, re.sub(r"(.)\Z", r"[\1]", table_path(root, name)), name, max_files_per_trigger)


def run_to_end(writer, timeout_s: float | None = None) -> None:
    """Process everything available now, then stop (``trigger(availableNow=True)``).

    State that expires by the clock asks for one more batch for ever, so batches
    without data are switched off while the stream starts; what has expired goes
    with the next data.
    """
    active = SparkSession.getActiveSession()
    if active is None:
        query = writer.trigger(availableNow=True).start()
    else:
        ship_package(active)
        before = active.conf.get(EMPTY_BATCHES)
        active.conf.set(EMPTY_BATCHES, "false")
        try:
            query = writer.trigger(availableNow=True).start()
        finally:
            active.conf.set(EMPTY_BATCHES, before)
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
