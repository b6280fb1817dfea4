"""Ranks and running maxima within groups, including a group that holds most rows."""

import random

from pyspark.sql import functions as F

from scanfiler.operators.ordering import max_before, rank_within


def test_rank_within_hot_group_across_slices(spark):
    rng = random.Random(1)
    rows = [("hot", f"p{i:05d}", rng.randint(1, 3)) for i in range(3000)]
    rows += [("cold", f"q{i}", 1) for i in range(10)] + [(None, "n1", 1), (None, "n0", 2)]
    df = spark.createDataFrame(rows, "g string, path string, page int")
    got = rank_within(df, ["g"], ["path", "page"], out="r", slices=7).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.path, r.page, r.r))
    for g, items in by_group.items():
        items.sort()
        assert [x[2] for x in items] == list(range(1, len(items) + 1)), g
    assert len(got) == len(rows)


def test_global_rank_and_descending_order(spark):
    df = spark.range(1000).withColumn("v", (F.col("id") * 7919) % 1000)
    got = rank_within(df, [], [F.col("v").desc()], out="r", slices=5).collect()
    assert sorted((r.r, r.v) for r in got) == [(i + 1, 999 - i) for i in range(1000)]


def test_max_before(spark):
    rng = random.Random(2)
    values = [rng.randint(0, 10_000) for _ in range(2000)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long")
    got = {r.id: r.m for r in max_before(df, [], ["id"], "v", "m", slices=6).collect()}
    best = None
    for i, v in enumerate(values):
        assert got[i] == best
        best = v if best is None else max(best, v)


def test_no_row_is_lost_over_many_partitions_with_more_columns(spark):
    n = 400_000
    rows = spark.range(0, n, 1, 8).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("o"), F.col("id").alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    ranks = rank_within(rows, ["g"], ["o"], out="r").groupBy("g").agg(F.count("*").alias("n"), F.count_distinct("r").alias("d"), F.min("r").alias("low"), F.max("r").alias("high")).collect()
    assert sum(r.n for r in ranks) == n
    assert all((r.d, r.low, r.high) == (r.n, 1, r.n) for r in ranks)
    assert max_before(rows, [], ["v"], "v", "m").filter("v > 0 AND m = v - 1").count() == n - 1
