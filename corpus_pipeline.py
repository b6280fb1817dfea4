"""From raw documents to training shards, in five stages.

``STAGES`` lists the stages; each takes ``(spark, docs, folder)`` and returns the
documents it keeps, with the same columns. The last one adds shard and slot, in
place of any columns of these names.
``run`` applies them to the ``documents`` table of a folder and stores each
result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfiler.llm.decontamination import find_contamination, words
from scanfiler.llm.jaccard_join import similar_documents
from scanfiler.llm.language import UNKNOWN, is_held_out, language_of, train_language_model
from scanfiler.llm.mixing import mix_sources
from scanfiler.llm.selection import placed, with_copies
from scanfiler.llm.sharding import shard_documents
from scanfiler.llm.tables import stored


def in_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has a language; those without a letter go, also if no document names its language."""
    model = train_language_model(docs.where(~is_held_out()))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(F.col("text"), model, docs)["lang"] != UNKNOWN)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    groups = similar_documents(docs, width=5, percent=80)
    return with_copies(docs, groups.groupBy("key").agg(F.count("*").alias("n"), F.max(F.col("stands").cast("int")).alias("copies")))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a ten-word passage of a benchmark item; shorter items have none, so everyday words stay."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").where(F.size(words(F.col("text"))) >= 10)
    found = find_contamination(docs, items, width=10)
    return with_copies(docs, found.groupBy("key").agg(F.count("*").alias("n"), F.sum((~F.col("contaminated")).cast("int")).alias("copies")))


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return with_copies(docs, mix_sources(docs).groupBy("key").agg(F.count("*").alias("n"), F.sum("copies").alias("copies")))


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and their slot in it."""
    return placed(docs, shard_documents(docs))


STAGES = [
    ("language", in_a_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("source mix", mixed_by_source),
    ("shards", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
