"""Token sequences in a fixed random order, in shards of fixed-stride records."""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanfiler.llm.tables import stored
from scanfiler.llm.token_counts import PIECE
from scanfiler.session import ship_package
from scanfiler.sources.pagefiles import filesystem_of


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The place of each index in a keyed random order of ``range(size)``.

    Four Feistel rounds permute the smallest power of four that holds ``size``;
    results outside the range are permuted again until they fall inside it.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        out[walking] = (left << np.uint64(half)) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, rank_file: str, length: int) -> DataFrame:
    """All texts as token ids, cut into sequences: ``(part, place, tokens)`` with little-endian 16-bit ids.

    The documents of a task follow each other, each ended by the first id after
    the vocabulary; that id also fills up the task's last sequence.
    """
    with open(rank_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value.splitlines())}
        end = len(ranks)
        if end >= 1 << 16:
            raise ValueError("the vocabulary doesn't fit 16-bit ids")
        encoding = tiktoken.Encoding("ranks", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})
        part, place, rest = TaskContext.get().partitionId(), 0, np.empty(0, "<u2")

        def rows(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal place
            count = len(ids) // length
            records = [ids[i * length : (i + 1) * length].tobytes() for i in range(count)]
            place += count
            return pa.record_batch([pa.array([part] * count, pa.int32()), pa.array(range(place - count, place), pa.int64()), pa.array(records, pa.binary())], ["part", "place", "tokens"])

        for batch in batches:
            ids = np.concatenate([rest, *(np.array([*encoding.encode_ordinary(text), end], "<u2") for text in batch["text"].to_pylist())])
            whole = len(ids) // length * length
            yield rows(ids[:whole])
            rest = ids[whole:]
        if len(rest):
            yield rows(np.concatenate([rest, np.full(length - len(rest), end, "<u2")]))

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "part int, place long, tokens binary")


def write_training_order(docs: DataFrame, rank_file: str, folder: str, length: int = 2048, per_shard: int = 8192, key: int = 1) -> DataFrame:
    """Write all texts as token sequences in a random order; one row per sequence tells where it lies.

    Sequences are numbered through, and a keyed permutation of the numbers gives
    each its global slot. Shard ``k`` is one file with the slots from ``k *
    per_shard``, in order, in records of ``2 * length`` bytes, so a reader finds
    slot ``s`` by arithmetic and can go on after any slot. A file gets its name
    when it is complete, so a task that is run again does no harm.

    Returns ``(slot, shard, offset, part, place, crc32)``. A null text is an
    empty document. Repeated rows are written each. Other columns are not read.
    An empty table writes no file and gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sequences = stored(token_sequences(docs, rank_file, length), "sequences", level=9)
    parts = sequences.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(parts.select("part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")), "parts")
    total = starts.agg(F.sum("n")).first()[0] or 0
    shards = max(1, -(-total // per_shard))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            slots = permute(batch["index"].to_numpy(), total, key)
            packed = pa.array([pack(record.as_buffer()) for record in batch["tokens"]], pa.binary())
            yield pa.record_batch([pa.array(slots), batch["part"], batch["place"], packed], ["slot", "part", "place", "packed"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(folder)
        out = name = temp = None
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            if out is None and batch.num_rows:
                filesystem.create_dir(base, recursive=True)
                name = f"{base}/shard-{batch['shard'][0].as_py():06d}.bin"
                temp = f"{base}/.writing-{uuid.uuid4().hex}"
                out = filesystem.open_output_stream(temp)
            records = [unpack(record.as_buffer()) for record in batch["packed"]]
            for record in records:
                out.write(record)
            yield batch.drop_columns(["packed"]).append_column("crc32", pa.array([zlib.crc32(r) for r in records], pa.int64()))
        if out is not None:
            out.close()
            filesystem.move(temp, name)

    numbered = sequences.join(F.broadcast(starts), "part").select((F.col("first") + F.col("place")).alias("index"), "part", "place", "tokens")
    located = numbered.mapInArrow(place, "slot long, part int, place long, packed binary").select(
        "slot", F.floor(F.col("slot") / per_shard).cast("int").alias("shard"), ((F.col("slot") % per_shard) * 2 * length).alias("offset"), "part", "place", "packed"
    )
    ordered = located.repartitionById(shards, "shard").sortWithinPartitions("slot")
    return stored(ordered.mapInArrow(write, "slot long, shard int, offset long, part int, place long, crc32 long"), "manifest")
