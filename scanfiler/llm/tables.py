"""Shared steps of the corpus operators: stored tables and distributed ranks."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanfiler.session import work_dir

WHITE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, name: str, level: int = 3) -> DataFrame:
    """``df`` written once as Parquet to the session's shared work folder and read from there.

    It cuts the lineage: a lost executor costs a read of this table, and values
    such as row numbers stay the same in every branch that uses them. The
    returned frame reads the table lazily, so the table outlives the call; it
    lies under ``spark.checkpoint.dir`` and goes with that folder. ``level`` is
    how hard its pages are compressed.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", level).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, so that a task holds few texts as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def portions(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The batches cut where their ``column`` exceeds ``most`` bytes, each with those bytes and where every value begins and ends.

    A value longer than that is a portion of its own. There must be no nulls.
    """
    for batch in batches:
        values = batch[column].cast(pa.large_binary())
        offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
            first, last = int(offsets[start]), int(offsets[stop])
            data = np.frombuffer(values.buffers()[2], np.uint8)[first:last] if last > first else np.empty(0, np.uint8)
            yield batch.slice(start, stop - start), data, offsets[start : stop + 1] - first
            start = stop


def frequent(table: DataFrame, most: int, count: str = "n") -> DataFrame:
    """The rows of ``table`` with the largest counts, at most ``most`` of them.

    Rows of about the same count are taken or left together: a short histogram
    of the counts tells down to which one they fit, so no rows are sorted.
    """
    level = F.floor(F.log2(count) * 16)
    fits, lowest = 0, 1 << 20
    for row in sorted(table.groupBy(level.alias("level")).count().collect(), reverse=True):
        fits += row["count"]
        if fits > most:
            break
        lowest = row["level"]
    return table.where(level >= lowest)


def ascii_lower(text):
    """``text`` with only A-Z lower-cased; letters outside ASCII stay as they are."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def document_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``key`` made of doc_id and text, the same on every run.

    Only rows that repeat a document in full share a key, and what is found out
    about one of them holds for the other.
    """
    return docs.withColumn("key", F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit("|"), "text"))


def ranked(facts: DataFrame, group: list[str], order: list[str], name: str = "rank", weight: str | None = None) -> DataFrame:
    """``facts`` with the number of rows before each one in its group, in the given order.

    With ``weight``, it is the sum of that column over the rows before. ``facts``
    must be a stored table with a unique ``row`` and a hash ``key`` that orders
    ties; the group and order columns must not be null. No group is one task: each
    order value is cut into about sqrt(n) buckets. Values are summed up first, then
    the buckets of each value, and what stands before a row's bucket is added to
    its place there. So a window holds a row for each different value, or for
    each bucket of one.
    """
    buckets = isqrt(facts.count()) + 1
    keys = [*group, *order]
    dealt = facts.withColumn("_bucket", F.pmod("key", F.lit(buckets))).withColumn("_weight", F.col(weight) if weight else F.lit(1))
    earlier = lambda by, *sort: Window.partitionBy(*by).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    parts = dealt.groupBy(*keys, "_bucket").agg(F.sum("_weight").alias("_n"))
    starts = parts.select(*keys, "_bucket", before("_n", earlier(keys, "_bucket")).alias("_start"))
    if order:
        values = parts.groupBy(*keys).agg(F.sum("_n").alias("_n")).select(*keys, before("_n", earlier(group, *order)).alias("_value_start"))
        starts = starts.join(values, keys).select(*keys, "_bucket", (F.col("_start") + F.col("_value_start")).alias("_start"))
    place = before("_weight", earlier([*keys, "_bucket"], "key", "row"))
    return dealt.join(starts, [*keys, "_bucket"]).withColumn(name, F.col("_start") + place).drop("_bucket", "_weight", "_start")
