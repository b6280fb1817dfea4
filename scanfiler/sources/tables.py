"""The archive's tables, read with declared schemas.

An archive is a folder of Parquet tables, one per name below. Reading with a
declared schema skips inference and keeps the scan's column pruning and filter
pushdown intact.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modified", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "inbox_files": FILES,
    "filed_files": FILES,
    "folders": T.StructType(
        [
            T.StructField("path", T.StringType(), False),
            T.StructField("tree", T.StringType(), False),
            T.StructField("parent", T.StringType(), False),
            T.StructField("name", T.StringType(), False),
            T.StructField("modified", T.TimestampType()),
        ]
    ),
    "osd_trials": T.StructType(
        [
            T.StructField("path", T.StringType(), False),
            T.StructField("page_no", T.IntegerType()),
            T.StructField("trial", T.IntegerType()),
            T.StructField("dpi", T.IntegerType()),
            T.StructField("status", T.StringType()),
            T.StructField("rotate", T.IntegerType()),
            T.StructField("conf", T.DoubleType()),
            T.StructField("error", T.StringType()),
            T.StructField("scored_at", T.TimestampType()),
        ]
    ),
    "size_polls": T.StructType(
        [
            T.StructField("path", T.StringType(), False),
            T.StructField("poll_no", T.IntegerType()),
            T.StructField("polled_at", T.TimestampType()),
            T.StructField("size", T.LongType()),
            T.StructField("readable", T.BooleanType()),
        ]
    ),
    "watch_events": T.StructType(
        [
            T.StructField("event_id", T.LongType(), False),
            T.StructField("ts", T.TimestampType()),
            T.StructField("event", T.StringType()),
            T.StructField("path", T.StringType()),
            T.StructField("dest_path", T.StringType()),
            T.StructField("is_directory", T.BooleanType()),
        ]
    ),
    "done_ledger": T.StructType(
        [
            T.StructField("path", T.StringType(), False),
            T.StructField("status", T.StringType()),
            T.StructField("batch_id", T.LongType()),
            T.StructField("recorded_at", T.TimestampType()),
        ]
    ),
    "page_scans": T.StructType(
        [
            T.StructField("page_id", T.LongType(), False),
            T.StructField("path", T.StringType(), False),
            T.StructField("page_no", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("pixels", T.BinaryType()),
            T.StructField("checked_upright", T.BooleanType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the archive at ``root``."""
    from scanfiler.session import ship_package

    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Archive:
    """The tables of one archive, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        from scanfiler.session import ship_package

        self.spark = spark
        self.root = root
        ship_package(spark)

    @cached_property
    def inbox_files(self) -> DataFrame:
        return read_table(self.spark, self.root, "inbox_files")

    @cached_property
    def filed_files(self) -> DataFrame:
        return read_table(self.spark, self.root, "filed_files")

    @cached_property
    def folders(self) -> DataFrame:
        return read_table(self.spark, self.root, "folders")

    @cached_property
    def osd_trials(self) -> DataFrame:
        return read_table(self.spark, self.root, "osd_trials")

    @cached_property
    def size_polls(self) -> DataFrame:
        return read_table(self.spark, self.root, "size_polls")

    @cached_property
    def watch_events(self) -> DataFrame:
        return read_table(self.spark, self.root, "watch_events")

    @cached_property
    def done_ledger(self) -> DataFrame:
        return read_table(self.spark, self.root, "done_ledger")

    @cached_property
    def page_scans(self) -> DataFrame:
        return read_table(self.spark, self.root, "page_scans")
