"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanfiler.llm.tables import document_key, ranked, stored

# Offsets that are drawn and compared for each source.
TRIALS = 64
SPREAD = 0.2

SPACE = r"[\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Each source's target, from ``(source, source_size)``.

    Sources in code point order, null last, take the weights in turn. A target
    is ``min(most * size, level * weight)``, with one level for all sources at
    which the targets add up to ``share`` of all sizes: the same as handing what
    a full source can't take to the others by weight, again and again. There is
    one row per source here, so the ordered windows are small.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    listed = sizes.withColumn("weight", turn).withColumn("cap", most * F.col("source_size"))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    full = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - full) / open_weight
    levels = listed.withColumn("level", level)
    fits = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    return levels.withColumn("fit", fits["level"]).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("fit") * F.col("weight"), "cap")).alias("target")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1
) -> DataFrame:
    """How many copies of each document the mix takes, so that each source comes near its target.

    Sizes are words. Every document of a source has the same expected number of
    copies, ``target / source_size``. The expectations are added up along the
    source, one random offset is added, and a document is taken once for each
    whole number that its stretch crosses. Documents stand in order of size, so
    that neighbours replace each other and the total misses the target by less
    than the longest document. Of ``TRIALS`` offsets drawn for each source, some
    with all expectations up to ``SPREAD`` higher or lower to make up for a very
    long document, the one whose total comes nearest is used. Nothing but the seed is random: reruns agree.

    Null text has size 0. Null sources form one source, the last. Repeated rows
    are documents of their own. Other columns are not read. An empty table gives
    an empty result.
    """
    named = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), "source"))
    facts = stored(
        document_key(docs).select(
            "doc_id", "key", "source", named.alias("source_key"),
            F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE), "")).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sizes",
    )
    sizes = facts.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumn(
        "source_key", F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), "source"))
    ).drop("source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    ordered = stored(ranked(facts, ["source_key"], ["size"]).join(targets, "source_key").withColumn("rate", rate), "expected-copies")

    def copies(offset: Column, scale: Column) -> Column:
        expected = F.least(F.col("rate") * scale, F.lit(most))
        return F.floor(offset + expected * (F.col("rank") + 1)) - F.floor(offset + expected * F.col("rank"))

    # All trials of a source are added up in one pass.
    drawn = [F.pmod(F.xxhash64("source_key", F.lit(seed), F.lit(i)), F.lit(1 << 20)) / float(1 << 20) for i in range(TRIALS)]
    scales = [F.lit(1 + SPREAD * (i % 9 - 4) / 4) for i in range(4, TRIALS + 4)]
    totals = ordered.groupBy("source_key").agg(
        F.first("target").alias("aim"), *(F.sum(copies(*trial) * F.col("size")).alias(f"total{i}") for i, trial in enumerate(zip(drawn, scales, strict=True)))
    )
    misses = [
        F.struct(F.abs(F.col(f"total{i}") - F.col("aim")).alias("miss"), F.abs(scale - 1).alias("change"), offset.alias("offset"), scale.alias("scale"))
        for i, (offset, scale) in enumerate(zip(drawn, scales, strict=True))
    ]
    best = totals.select("source_key", F.least(*misses).alias("best")).select("source_key", "best.offset", "best.scale")
    return (
        ordered.join(best, "source_key")
        .withColumn("copies", copies(F.col("offset"), F.col("scale")))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source", "key")
    )
