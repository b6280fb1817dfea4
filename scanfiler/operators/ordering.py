"""Positions and running values within ordered groups, safe for hot groups.

A plain ``row_number()`` over ``Window.partitionBy(keys)`` sends every row of a
group to one task, so a group holding a third of the data becomes a third of
the job on one core. These helpers range-partition the rows by ``(keys,
order)`` into a fixed number of slices first: a hot group is spread over many
slices, each slice computes local positions, and a small table of per-slice
totals (at most one row per group and slice) supplies the offsets.

Range bounds come from a sample, so a second evaluation could cut the slices
elsewhere. The rows are therefore stored once with their slice id, and both the
local positions and the totals are computed from that. The ordering must be
total within a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanfiler.session import materialize

_SLICE = "_slice"


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def _slices(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], slices: int | None) -> DataFrame:
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *_cols(keys), *_cols(order)).withColumn(_SLICE, F.spark_partition_id()))


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys`` and the slice id, treating null keys as equal."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(_SLICE).alias("_r_slice"), *[
        c for c in right.columns if c not in (*keys, _SLICE)
    ])
    cond = [left[_SLICE] == r["_r_slice"]] + [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    joined = left.join(r, reduce(lambda a, b: a & b, cond), "inner")
    return joined.drop("_r_slice", *[f"_r_{k}" for k in keys])


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    out: str = "rank",
    slices: int | None = None,
) -> DataFrame:
    """Add ``out``: each row's 1-based position in its ``keys`` group by ``order``."""
    parted = _slices(df, keys, order, slices)
    local = parted.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, _SLICE).orderBy(*_cols(order))))
    sizes = local.groupBy(*keys, _SLICE).agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, _SLICE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = _join_on(local, offsets, keys)
    return ranked.withColumn(out, (F.col("_local") + F.col("_offset")).cast("long")).drop("_local", "_offset", _SLICE)


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    out: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows of the group (null for the first)."""
    parted = _slices(df, keys, order, slices)
    earlier = Window.partitionBy(*keys, _SLICE).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = parted.withColumn("_local_max", F.max(value).over(earlier))
    tops = local.groupBy(*keys, _SLICE).agg(F.max(value).alias("_slice_max"))
    before = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(*keys, _SLICE, F.max("_slice_max").over(before).alias("_carried"))
    joined = _join_on(local, carried, keys)
    return joined.withColumn(out, F.greatest("_local_max", "_carried")).drop("_local_max", "_carried", _SLICE)
