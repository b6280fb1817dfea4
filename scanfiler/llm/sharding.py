"""Shards by consistent hashing with bounded loads."""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfiler.llm.tables import document_key, ranked, stored

CELLS = 4096


def ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """The virtual nodes ``(cell, shard)`` in clockwise order; a shard's nodes never depend on the others."""
    return sorted((zlib.crc32(f"shard {s} node {v}".encode()) % CELLS, s) for s in range(shards) for v in range(virtual_nodes))


def place(counts: dict[int, int], shards: int, virtual_nodes: int = 64) -> list[dict]:
    """Which shard takes which rows of each ring cell: runs ``(cell, first, last, shard, slot)``.

    A cell's rows belong to the next virtual node clockwise. Shards take their
    own rows first, up to their capacity; rows that find their shard full go on
    clockwise to the next node whose shard has room. Capacities differ by one
    row at most and add up to the number of rows.
    """
    nodes = ring(shards, virtual_nodes)
    starts = [at for at, _ in nodes]
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    runs, over = [], []

    def take(cell: int, first: int, last: int, shard: int) -> int:
        n = min(last - first, room[shard] - filled[shard])
        if n:
            runs.append({"cell": cell, "first": first, "last": first + n, "shard": shard, "start": filled[shard]})
            filled[shard] += n
        return first + n

    for cell, n in sorted(counts.items()):
        node = bisect_left(starts, cell) % len(nodes)
        rest = take(cell, 0, n, nodes[node][1])
        if rest < n:
            over.append((cell, rest, n, node))
    for cell, first, n, node in over:
        while first < n:
            node = (node + 1) % len(nodes)
            first = take(cell, first, n, nodes[node][1])
    return runs


def shard_documents(docs: DataFrame, shards: int = 16, virtual_nodes: int = 64) -> DataFrame:
    """A shard and a gapless slot in it for every document; shards differ by one row at most.

    A document's place on the ring is the hash of its text, so equal texts share
    a shard as far as its capacity goes. The ring has a fixed number of cells;
    only their row counts, never rows, reach the driver. Rows are ranked within
    their cell in many small buckets, so one text that fills a third of the
    table is not one task.

    Null text counts as empty (size 1). Null and repeated doc_ids are rows like
    any other. Other columns are not read. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    facts = stored(
        document_key(docs).select(
            "doc_id",
            "key",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("cell"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "ring",
    )
    counts = {r["cell"]: r["n"] for r in facts.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    runs = docs.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(place(counts, shards, virtual_nodes))), "array<struct<cell:int,first:long,last:long,shard:int,start:long>>"))
    )
    inside = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    return (
        ranked(facts, ["cell"], [])
        .join(F.broadcast(runs), "cell")
        .where(inside)
        .select(
            "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
            (F.col("start") + F.col("rank") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "key",
        )
    )
