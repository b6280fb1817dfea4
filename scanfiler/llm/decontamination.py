"""Passages of benchmark items in documents, found by a prefix-filtered join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanfiler.llm.tables import ascii_lower, document_key, stored

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The lower-cased words of a text: runs of digits, letters and all characters outside ASCII."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BREAKS), "")


def item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """The distinct windows ``(window, id, items)`` of all items: ``width`` words, or a shorter item as a whole."""
    listed = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - width, F.lit(0))
    starts = listed.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
    cut = starts.select("item_id", F.slice("words", F.col("start") + 1, width).alias("window"))
    return cut.groupBy("window").agg(F.collect_set("item_id").alias("items")).withColumn("id", F.monotonically_increasing_id())


def prefixes(windows: DataFrame, spoken: DataFrame) -> DataFrame:
    """Each window with its rarest word in all documents and that word's place.

    A document that holds a window holds all of its words, so one word is a
    sufficient prefix, and the rarest one meets the fewest documents. Windows
    with a word that no document has are left out: they occur nowhere.
    """
    each = windows.select("id", "window", F.posexplode("window").alias("offset", "word"))
    counts = each.select("word").distinct().join(spoken, "word", "left").select("word", F.coalesce("n", F.lit(0)).alias("n"))
    rarest = F.row_number().over(Window.partitionBy("id").orderBy("n", "word", "offset"))
    return each.join(counts, "word").withColumn("rarity", rarest).where("rarity = 1 AND n > 0").select("id", "window", "offset", "word")


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, block: int = 200_000) -> DataFrame:
    """How much of each document lies in passages of benchmark items.

    The words of all windows are counted over all documents. Each window then
    meets the documents through its rarest word alone; the word's place gives
    the only possible start, the document's length must leave room for the
    window, and the words there must be the window's. Windows are broadcast in
    blocks of ``block``, which bounds their size for a benchmark of any size;
    documents are not shuffled, only what was found in them.

    Null texts have no words. An item without an id counts as the item ``""``,
    repeated items as one. Repeated documents each get their result. Other
    columns are not read. Without documents the result is empty; without items
    nothing is hit.
    """
    windows = stored(item_windows(benchmark, width), "windows")
    spoken = docs.select(F.explode(words(F.col("text"))).alias("word"))
    blocks = range(-(-windows.count() // block))
    part = F.pmod(F.xxhash64("window"), F.lit(max(len(blocks), 1)))
    counted = [
        spoken.join(F.broadcast(windows.where(part == b).select(F.explode("window").alias("word")).distinct()), "word").groupBy("word").agg(F.count("*").alias("n"))
        for b in blocks
    ]
    texts = document_key(docs.select("doc_id", "text"))
    facts = texts.select("doc_id", "key", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    places = texts.select("key", words(F.col("text")).alias("words")).select("key", "words", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("offset")
    fits = (
        (places["word"] == F.col("prefix"))
        & (start >= 0)
        & (start + F.size("window") <= F.size("words"))
        & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    )
    found = None
    for b, spoken_words in zip(blocks, counted, strict=True):
        table = stored(prefixes(windows.where(part == b), spoken_words), "prefixes").withColumnRenamed("word", "prefix")
        hits = places.join(F.broadcast(table), fits).select("key", "id", start.alias("start"), F.size("window").alias("length"))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = facts.where("false").select("key", F.lit(0).cast("long").alias("id"), F.lit(0).alias("start"), F.lit(0).alias("length"))
    hits = stored(found.distinct(), "hits")
    covered = hits.select("key", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct()
    n_hit = covered.groupBy("key").agg(F.count("*").alias("n_hit"))
    items = (
        hits.select("key", "id").distinct().join(windows, "id").select("key", F.explode("items").alias("item")).groupBy("key")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return facts.join(n_hit.join(items, "key"), "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"), "key",
    )
