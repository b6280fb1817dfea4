"""Bloom filters of values that occur more than once, as a small table of bitmaps.

A value is hashed to one of ``bits`` cells. Cells hit at least twice are kept as
bitmaps of 32,768 bits, so the filter never exceeds ``bits / 8`` bytes however
many values there are, which makes it safe to broadcast. A value that occurs
twice always finds its cell set. One that occurs once finds it set only when
another value shares the cell; callers confirm exactly, so a crowded filter
costs time and never results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
BITMAP_BITS = 32_768


def cell(value: Column, seed: int, bits: int = BITS) -> Column:
    """The cell of a value; each seed gives an independent filter."""
    return F.pmod(F.xxhash64(value, F.lit(seed)), F.lit(bits))


def repeated(cells: DataFrame) -> DataFrame:
    """The filter ``(bucket, bitmap)`` of the values of ``cells.cell`` that are there at least twice."""
    return members(cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1"))


def members(cells: DataFrame) -> DataFrame:
    """The filter ``(bucket, bitmap)`` of all values of ``cells.cell``."""
    bucket = F.shiftright("cell", 15).alias("bucket")
    return cells.groupBy(bucket).agg(F.bitmap_construct_agg(F.col("cell").bitwiseAND(BITMAP_BITS - 1)).alias("bitmap"))


def with_hit(df: DataFrame, bitmaps: DataFrame, where: Column, name: str) -> DataFrame:
    """``df`` with a boolean column telling whether the cell ``where`` is set."""
    byte = F.shiftright(where.bitwiseAND(BITMAP_BITS - 1), 3).cast("int") + 1
    bits = F.conv(F.hex(F.substring("bitmap", byte, F.lit(1))), 16, 10).cast("int")
    bit = F.pow(F.lit(2), where.bitwiseAND(7)).cast("int")
    joined = df.withColumn("bucket", F.shiftright(where, 15)).join(F.broadcast(bitmaps), "bucket", "left")
    return joined.withColumn(name, F.coalesce(bits.bitwiseAND(bit) != 0, F.lit(False))).drop("bucket", "bitmap")


def apart(docs: DataFrame, changes: DataFrame, bits: int = BITS) -> tuple[DataFrame, DataFrame]:
    """``docs`` split by whether ``changes`` has something for their ``key``.

    The first part has nothing and needs no shuffle; the second comes joined
    with its changes, which are null where the filter erred. ``changes`` has one
    row for each key.
    """
    where = cell(F.col("key"), 0, bits)
    marked = with_hit(docs, members(changes.select(where.alias("cell"))), where, "changed")
    return marked.where("NOT changed").drop("changed"), marked.where("changed").drop("changed").join(changes, "key", "left")
