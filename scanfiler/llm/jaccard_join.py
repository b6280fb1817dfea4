"""Documents with similar sets of word n-grams, found in size-banded tiles."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanfiler.llm.bloom import apart
from scanfiler.llm.components import components
from scanfiler.llm.tables import document_key, ranked, stored
from scanfiler.session import ship_package

ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of all ``width`` neighbouring words; a shorter text is one shingle.

    Words are what ASCII white space separates, with A-Z lower-cased.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_array(np.array(words, dtype=object), categorize=False)
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = mixed(total * ODD + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(total)


def set_name(hashes: np.ndarray) -> int | None:
    """One number for a set, None for the empty one."""
    return int(mixed(mixed(hashes) * ODD + np.uint64(len(hashes))).sum(dtype=np.uint64).view(np.int64)) if len(hashes) else None


class Bands:
    """Size bands, and the tiles in which similar sets must meet.

    A set that is similar to a larger one lies in the same band or the one
    below. In each band the hashes are dealt into more parts than two similar
    sets can differ in: ``light + common + 1`` parts at least are then equal, and
    equal parts are tiles. That lets each set leave out its lightest parts, whole
    levels of equal weight up to ``light`` parts, and after them the ``common``
    tiles that most sets hold: two similar sets still share the rarest one of
    their equal parts. Common tiles are what unlike documents share, for the
    sake of one passage.
    """

    def __init__(self, percent: int):
        self.percent, self.edges = percent, [1]

    def parts(self, band: int) -> tuple[int, int, int]:
        """How many parts a band has, and how many light and how many common ones may be left out."""
        while len(self.edges) < band + 2:
            self.edges.append(self.edges[-1] * 100 // self.percent + 1)
        largest = self.edges[band + 1] - 1
        needed = (100 - self.percent) * 2 * largest // (100 + self.percent) + 1
        light, common = needed // 16 + 1, needed // 2 + 2
        return needed + light + common, light, common

    def tiles(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tiles of a set, in its own band and as the smaller one in the next, and how many common ones it may leave out there."""
        while self.edges[-1] <= len(hashes):
            self.parts(len(self.edges) - 1)
        own = bisect_right(self.edges, len(hashes)) - 1
        found, spare = [], []
        for band in (own, own + 1):
            parts, light, common = self.parts(band)
            part = (hashes % np.uint64(parts)).astype(np.int64)
            sums = np.zeros(parts, np.uint64)
            np.add.at(sums, part, mixed(hashes))
            weights = np.bincount(part, minlength=parts)
            levels = np.bincount(weights)
            least = np.flatnonzero(np.cumsum(levels) - levels <= light)[-1]
            keys = mixed(mixed(sums + np.uint64(band)) * ODD + np.arange(parts, dtype=np.uint64))
            found.append(keys[weights >= least])
            spare.append(np.full(len(found[-1]), common, np.int32))
        return np.concatenate(found).view(np.int64), np.concatenate(spare)


def rare_tiles(tiles: DataFrame) -> DataFrame:
    """The ``(tile, node)`` in which sets meet: each set leaves out its ``common`` most widely held tiles.

    Tiles of a single node go first, so only the few shared ones are ordered.
    """
    holders = Window.partitionBy("tile")
    held = tiles.select("*", F.count("*").over(holders).alias("holders"), F.min("node").over(holders).alias("least"), F.max("node").over(holders).alias("most"))
    shared = held.where("least != most").groupBy("tile", "node", "common").agg(F.first("holders").alias("holders"))
    place = F.row_number().over(Window.partitionBy("node", "common").orderBy(F.desc("holders"), "tile"))
    return shared.withColumn("place", place).where("place > common").select("tile", "node")


def signatures(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """A bitmap of ``bits`` cells for each set, with the cells of its hashes set."""
    bitmaps = np.empty((len(sets), bits // 64), np.uint64)
    for row, hashes in zip(bitmaps, sets, strict=True):
        cells = np.zeros(bits, bool)
        cells[(hashes >> np.uint64(40)) % np.uint64(bits)] = True
        row[:] = np.packbits(cells).view(np.uint64)
    return bitmaps


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect every two sets connected by similar pairs; at most one for each set.

    Sets are taken by size and compared with those before them that are large
    enough. Each has a bitmap of its hashes, as long as the sizes being compared
    need. Two sets differ in at least as many hashes as their bitmaps in bits,
    which rules out most pairs. What is left is intersected exactly, unless
    links found before connect the pair already.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets], np.int64)
    group, found, start = np.arange(len(sets)), [], 0
    enough = np.searchsorted(sizes, -(-percent * sizes // 100))
    while start < len(sets):
        stop, low = int(np.searchsorted(sizes, 2 * sizes[start])), int(enough[start])
        bitmaps = signatures(sets[low:stop], 1 << int(np.clip(int(sizes[start]) * 4, 256, 1 << 16) - 1).bit_length())
        for i in range(start, stop):
            near = np.arange(enough[i], i)
            differ = np.bitwise_count(bitmaps[enough[i] - low : i - low] ^ bitmaps[i - low]).sum(axis=1, dtype=np.int64)
            fits = (100 - percent) * (sizes[near] + sizes[i]) >= (100 + percent) * differ
            near = near[fits][np.argsort(differ[fits], kind="stable")]
            while len(near := near[group[near] != group[i]]):
                j, near = near[0], near[1:]
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    found.append((int(order[i]), int(order[j])))
                    group[group == group[j]] = group[i]
        start = stop
    return found


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, block: int = 4_000_000) -> DataFrame:
    """The group of every document: ``(doc_id, n_shingles, component_id, key, stands)``.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` per cent; a group is what links
    connect, named after its smallest doc_id. The document with that doc_id
    ``stands`` for the group; of several with it, those of one text do.

    Equal sets become one node. Nodes that share a tile, other than the most
    common ones, are neighbours in a rough grouping, which keeps all linked sets
    together and parts those that only have a passage in common. Each rough group is
    sorted by size and cut into blocks of about ``block`` shingles, and each pair
    of blocks close enough in size is compared in one task, which returns no
    more links than it has sets. So no task holds more than two blocks, and
    copies and near copies never become pairs.

    A text without words, or null, has no shingles and is a group of its own. A
    null doc_id is in no group's name unless it stands alone. Repeated rows
    share their group. Other columns are not read. An empty table gives an empty
    result.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = document_key(docs.select("doc_id", "text"))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, width) for text in batch["text"].to_pylist()]
            columns = [pa.array(map(len, sets), pa.int64()), pa.array(map(set_name, sets), pa.int64())]
            yield pa.record_batch([batch["doc_id"], batch["key"], *columns], ["doc_id", "key", "n_shingles", "node"])

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            sets = {}
            for text in batch["text"].to_pylist():
                if len(hashes := shingles(text, width)):
                    sets[set_name(hashes)] = bands.tiles(hashes)
            names = np.repeat(np.array(list(sets), np.int64), [len(keys) for keys, _ in sets.values()])
            keys = np.concatenate([np.empty(0, np.int64), *(keys for keys, _ in sets.values())])
            common = np.concatenate([np.empty(0, np.int32), *(common for _, common in sets.values())])
            yield pa.record_batch([pa.array(keys), pa.array(names), pa.array(common)], ["tile", "node", "common"])

    def rough_groups(texts: DataFrame) -> DataFrame:
        first = F.min("node").over(Window.partitionBy("tile"))
        met = rare_tiles(texts.mapInArrow(tiles, "tile long, node long, common int")).select(F.col("node").alias("a"), first.alias("b"))
        return components(met).withColumnRenamed("component", "rough")

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        names, sets = group["node"].to_numpy(), [shingles(text, width) for text in group["text"]]
        return pd.DataFrame([(names[a], names[b]) for a, b in links_within(sets, percent)], columns=["a", "b"], dtype="int64")

    facts = stored(keyed.mapInArrow(nodes, f"doc_id {id_type}, key long, n_shingles long, node long"), "shingle-sets")
    sizes = facts.where("node IS NOT NULL").groupBy("node").agg(F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"))
    rough = rough_groups(keyed.select("text"))
    members = stored(
        sizes.join(rough, "node").withColumn("weight", F.col("n_shingles") + 1000).withColumn("row", F.col("node")), "rough-groups"
    )
    placed = stored(ranked(members, ["rough"], ["n_shingles"], "before", "weight").withColumn("block", F.floor(F.col("before") / block)), "blocks")
    blocks = placed.groupBy("rough", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    lower = blocks.select("rough", F.col("block").alias("low"), F.col("most").alias("low_most"))
    pairs = blocks.withColumnRenamed("block", "high").join(lower, "rough").where((F.col("low") <= F.col("high")) & (percent * F.col("least") <= 100 * F.col("low_most")))
    tasks = placed.join(pairs, "rough").where("block = low OR block = high").groupBy("key", "node").agg(F.collect_list(F.struct("rough", "low", "high")).alias("tasks"))
    _, texts = apart(keyed.select("key", "text"), tasks)
    links = texts.dropDuplicates(["key"]).select("node", "text", F.explode("tasks").alias("task")).groupBy("task").applyInPandas(compared, "a long, b long")

    grouped = stored(facts.join(components(links), "node", "left").withColumn("group", F.coalesce("component", "node")), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col("key").alias("first_key"))).alias("first")
    names = grouped.where("group IS NOT NULL").groupBy("group").agg(first).select("group", "first.id", "first.first_key")
    stands = F.coalesce(F.col("key") == F.col("first_key"), F.lit(True)).alias("stands")
    return grouped.join(names, "group", "left").select("doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("component_id"), "key", stands)
