"""Passages that occur more than once in a corpus, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfiler.llm.bloom import BITMAP_BITS, apart, cell, members, repeated, with_hit
from scanfiler.llm.suffix_array import repeated_windows
from scanfiler.llm.tables import document_key, slices, stored
from scanfiler.session import ship_package

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)

# Suffix arrays are dealt to so many tasks at most; each has one in memory at a time.
MOST_TASKS = 20_000


@lru_cache(maxsize=32)
def powers(factor: int, bits: int) -> np.ndarray:
    """The first ``2 ** bits`` powers of a factor, modulo 2**64."""
    return np.cumprod(np.r_[np.uint64(1), np.full((1 << bits) - 1, factor, np.uint64)])


def gram_hashes(text: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes at each start, from running sums."""
    rising, falling = (powers(f, len(text).bit_length())[: len(text)] for f in (FACTOR, INVERSE))
    sums = np.r_[np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * rising)]
    x = (sums[gram:] - sums[:-gram]) * falling[: len(text) - gram + 1]
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def cut(text: bytes, width: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: their starts, ends and anchors.

    A window is ``width`` bytes; its anchor is the first of its grams with the
    smallest hash. Equal windows have equal anchors, wherever they are.
    """
    if len(text) < width:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes, span = gram_hashes(np.frombuffer(text, np.uint8), gram), width - gram + 1
    ranks = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.r_[ranks, np.full(-len(ranks) % span, np.iinfo(np.uint64).max)].reshape(-1, span)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    count = len(text) - width + 1
    anchor = (np.minimum(to_end[:count], from_start[span - 1 : span - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    return starts, np.r_[starts[1:], count], hashes[anchor[starts]]


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, bytes]:
    """How many separate runs the spans cover, and the text without them."""
    gone = np.zeros(len(text) + 2, np.int64)
    for first, last in spans:
        gone[first + 1] += 1
        gone[last + 1] -= 1
    covered = np.cumsum(gone)[:-1] > 0
    return int((covered[1:] & ~covered[:-1]).sum()), np.frombuffer(text, np.uint8)[~covered[1:]].tobytes()


def _segments(texts: DataFrame, width: int, gram: int, filter_bits: int | None = None, bitmaps=None) -> DataFrame:
    """The runs of ``texts(key, start, text)`` as texts of their own: ``(anchor, key, start, text)``."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, places, anchors, parts = [], [], [], []
            for key, start, text in zip(*(batch[c].to_pylist() for c in ("key", "start", "text")), strict=True):
                starts, ends, found = cut(text, width, gram)
                if bitmaps is not None:
                    cells = found & np.uint64(filter_bits - 1)
                    again = (bitmaps.value[(cells >> np.uint64(3)).astype(np.int64)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    starts, ends, found = starts[again], ends[again], found[again]
                keys += [key] * len(starts)
                places += (starts + start).tolist()
                anchors.append(found)
                parts += [text[a : b + width - 1] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            hashes = np.concatenate([np.empty(0, np.uint64), *anchors]).view(np.int64)
            yield pa.record_batch([pa.array(hashes), pa.array(keys, pa.int64()), pa.array(places, pa.int64()), pa.array(parts, pa.binary())], ["anchor", "key", "start", "text"])

    return texts.mapInArrow(segments, "anchor long, key long, start long, text binary")


def repeated_passages(texts: DataFrame, width: int, filter_bits: int = 1 << 28, shard_bytes: int = 1_000_000) -> DataFrame:
    """The byte spans ``(key, spans)`` of ``texts(key, text)`` covered by ``width`` bytes that also start elsewhere.

    Windows are sent where their anchor belongs, so equal ones meet. A Bloom
    filter of anchors seen twice holds back all others. Equal segments are
    counted by a hash, not compared, and their texts stay where they are. Where
    one around an anchor occurs only once, each different one there goes to one
    of many suffix arrays. An anchor with more text around it than half a suffix
    array is cut again by longer grams, and at last by whole windows, which no
    longer differ: so every task is bounded.
    """
    spark = texts.sparkSession

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [cut(text, width, width // 4)[2] & np.uint64(filter_bits - 1) for text in batch["text"].to_pylist()]
            yield pa.record_batch([pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))], ["cell"])

    bits = np.zeros((filter_bits // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in repeated(texts.select("text").mapInArrow(cells, "cell long")).toLocalIterator():
        bits[row["bucket"]] = np.frombuffer(row["bitmap"], np.uint8)
    shared = spark.sparkContext.broadcast(bits.ravel())

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rows, group = [], group.drop_duplicates(["anchor", "name"])
        for anchor, name, at in zip(group["anchor"], group["name"], repeated_windows(list(group["text"]), width), strict=True):
            breaks = np.flatnonzero(np.diff(at) > 1)
            rows += [(anchor, name, int(a), int(b) + width) for a, b in zip(at[np.r_[0, breaks + 1]], at[np.r_[breaks, -1]], strict=True)] if len(at) else []
        return pd.DataFrame(rows, columns=["anchor", "name", "first", "last"])

    whole = texts.select("key", F.lit(0).cast("long").alias("start"), "text")
    segments, spans = _segments(whole, width, width // 4, filter_bits, shared), None
    for longer in (width * 3 // 4, width, None):
        named = segments.withColumns({"name": F.xxhash64("text"), "size": F.octet_length("text").cast("long"), "row": F.monotonically_increasing_id()})
        segments = stored(named, "segments")
        variants = stored(segments.groupBy("anchor", "name").agg(F.count("*").alias("n"), F.min("row").alias("row"), F.min("size").alias("size")), "variants")
        summed = F.count("*").alias("variants"), F.min("n").alias("rarest"), F.sum("size").alias("bytes")
        around = variants.groupBy("anchor").agg(*summed).where("variants > 1 AND rarest = 1")
        around = stored(around, "anchors")
        small = around.where(F.col("bytes") <= shard_bytes // 2) if longer else around
        shards = (small.agg(F.sum("bytes")).first()[0] or 0) // (shard_bytes // 2) + 1
        # One text of each variant is fetched, by a filter of their rows. Where it errs, other
        # occurrences come along, which are dropped before anything is compared.
        holders = members(variants.join(small, "anchor").select(cell(F.col("row"), 0).alias("cell")))
        texts_here = with_hit(segments.select("anchor", "name", "text", "row"), holders, cell(F.col("row"), 0), "wanted").where("wanted")
        dealt = texts_here.select("anchor", "name", "text", F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
        dealt = dealt.repartition(int(min(shards, MOST_TASKS)), "shard")
        compared = dealt.groupBy("shard").applyInPandas(compare, "anchor long, name long, first long, last long")
        equal = variants.where("n > 1").select("anchor", "name", F.lit(0).cast("long").alias("first"), F.col("size").alias("last"))
        found = segments.select("anchor", "name", "key", "start").join(stored(equal.unionByName(compared), "repeats"), ["anchor", "name"])
        found = found.select("key", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
        spans = found if spans is None else spans.unionByName(found)
        large = around.where(F.col("bytes") > shard_bytes // 2)
        if longer is None or large.isEmpty():
            break
        # A filter first, so that only segments around these anchors send their text to the join.
        here = members(large.select(cell(F.col("anchor"), 1).alias("cell")))
        around_large = with_hit(segments.select("anchor", "key", "start", "text"), here, cell(F.col("anchor"), 1), "wanted").where("wanted")
        segments = _segments(around_large.join(large.select("anchor"), "anchor").select("key", "start", "text"), width, longer)
    return spans.distinct().groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def dedup_passages(docs: DataFrame, width: int = 200) -> DataFrame:
    """Every document without its repeated passages: ``(doc_id, n_bytes, n_removed, n_spans, kept)``.

    A byte goes if it lies in ``width`` bytes that also start anywhere else, in
    the same document or another. All occurrences go, the first included, and
    all are judged on the input. ``kept`` is what remains of the text's UTF-8
    bytes; a removed passage can end inside a character.

    Null text counts as empty. Repeated rows repeat each other's text and lose
    it. Other columns are not read. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    keyed = document_key(docs.select("doc_id", "text")).withColumn("text", F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
    changes = stored(repeated_passages(keyed.select("key", "text"), width), "passages")
    same, changed = apart(keyed.withColumn("n_bytes", F.octet_length("text").cast("long")), changes)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pairs = zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True)
            results = [remove_spans(text, [(s["first"], s["last"]) for s in spans or ()]) for text, spans in pairs]
            columns = [pa.array([n for n, _ in results], pa.int64()), pa.array([kept for _, kept in results], pa.binary())]
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], *columns], ["doc_id", "n_bytes", "n_spans", "kept"])

    rest = changed.select("doc_id", "n_bytes", "text", "spans").mapInArrow(remove, f"doc_id {id_type}, n_bytes long, n_spans long, kept binary")
    everything = same.select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_spans"), F.col("text").alias("kept")).unionByName(rest)
    return everything.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", "kept")
