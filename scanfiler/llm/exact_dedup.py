"""Exact duplicates: two passes of Bloom filters leave only likely repeats to shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfiler.llm.bloom import BITS, cell, repeated, with_hit
from scanfiler.llm.tables import stored


def exact_duplicates(docs: DataFrame, filter_bits: int = BITS) -> DataFrame:
    """One row per document telling which document of its group of equal texts stays.

    Texts are equal when they are identical without ASCII white space. The
    longest original text (in code points) stays, then the smallest doc_id.

    The first pass marks hashes whose cell was hit twice, the second does the
    same with another hash among those marked. Documents that pass both are
    grouped by digest; all others are unique and go straight to the result.
    Groups are summed up before they meet their documents, so a group of any
    size is never gathered.

    Null text counts as empty. A null doc_id comes last in ties. Of repeated
    rows with one doc_id exactly one is kept. Other columns of ``docs`` are not
    read. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    facts = stored(
        docs.select(
            "doc_id",
            F.length(text).cast("long").alias("n_chars"),
            F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    first, second = (cell(F.col("text_sha256"), seed, filter_bits) for seed in (1, 2))
    once = with_hit(facts, repeated(facts.select(first.alias("cell"))), first, "again")
    likely = once.where("again")
    twice = with_hit(likely.drop("again"), repeated(likely.select(second.alias("cell"))), second, "again")

    alone = once.where("NOT again").unionByName(twice.where("NOT again"))
    suspects = twice.where("again")
    best = F.min(F.struct((-F.col("n_chars")).alias("chars"), F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    groups = suspects.groupBy("text_sha256").agg(best.alias("best"), F.count("*").alias("group_size"))
    return alone.select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    ).unionByName(
        suspects.join(groups, "text_sha256").select(
            "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256"
        )
    )
