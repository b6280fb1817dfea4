"""Carrying out what an operator decided about documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfiler.llm.bloom import apart
from scanfiler.llm.tables import document_key, stored


def packed(docs: DataFrame) -> DataFrame:
    """``(doc_id, document, key)``: all columns of ``docs`` in one struct, so that no column added beside it can clash with them."""
    return document_key(docs.select("doc_id", "text", F.struct("*").alias("document"))).drop("text")


def with_copies(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` with each document as often as ``wanted(key, n, copies)`` says.

    ``n`` is how often it is there now. Documents that stay as they are are not
    shuffled. The columns are those of ``docs``, whatever their names.
    """
    same, changed = apart(packed(docs), stored(wanted.where("copies != n").select("key", "copies"), "copies"))
    unchanged = changed.where("copies IS NULL").select("document.*")
    repeated = changed.where("copies > 0").dropDuplicates(["key", "doc_id"]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return same.select("document.*").unionByName(unchanged).unionByName(repeated.select("document.*"))


def placed(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``docs`` with the shard and slot of each row, from ``places(key, shard, slot)``; they replace columns of these names."""
    slots = places.groupBy("key").agg(F.collect_list(F.struct("shard", "slot")).alias("places"))
    once = packed(docs.drop("shard", "slot")).dropDuplicates(["key"])
    return once.join(slots, "key").select("document", F.explode("places").alias("place")).select("document.*", "place.*")
