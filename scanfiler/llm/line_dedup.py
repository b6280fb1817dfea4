"""Repeated lines: kept in the first document that has them, dropped from the others."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfiler.llm.bloom import BITS, apart, cell, repeated, with_hit
from scanfiler.llm.tables import WHITE, ascii_lower, document_key, slices, stored
from scanfiler.session import ship_package


def line_digest(line: bytes, min_chars: int) -> bytes | None:
    """A digest of the line without outer white space and with A-Z lower-cased; None for a short one."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return hashlib.sha256(key).digest()


def drop_lines(text: str, digests: list[bytes], min_chars: int) -> tuple[int, str]:
    """How many lines of the text have one of the digests, and the text without them."""
    lines, gone = text.encode().split(b"\n"), set(digests)
    kept = [x for x in lines if line_digest(x, min_chars) not in gone]
    return len(lines) - len(kept), b"\n".join(kept).decode()


def repeated_lines(docs: DataFrame, min_chars: int = 10, filter_bits: int = BITS) -> DataFrame:
    """What each document loses, ``(key, digests)``: its lines that a document with a smaller doc_id has too.

    ``docs`` has a ``key`` for each document and no null text. All lines are
    hashed into cells; a cell's first hit marks it as seen once, the next one as
    seen twice. Only lines whose cell was seen twice are shuffled, to confirm
    them by digest and to find the first document of each.
    """

    line = ascii_lower(F.btrim("line", F.lit(WHITE)))
    each = docs.select("key", "doc_id", F.explode(F.split("text", "\n")).alias("line")).select("key", "doc_id", line.alias("line"))
    hashed = each.where(F.length("line") >= min_chars).select(
        "key", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id").alias("doc"), F.unhex(F.sha2("line", 256)).alias("digest")
    )
    each = stored(hashed, "lines")
    where = cell(F.col("digest"), 1, filter_bits)
    suspects = with_hit(each, repeated(each.select(where.alias("cell"))), where, "again").where("again").select("key", "doc", "digest")
    owners = suspects.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first != last")
    later = suspects.join(owners, "digest").where("doc != first")
    return later.groupBy("key").agg(F.collect_set("digest").alias("digests"))


def dedup_lines(docs: DataFrame, min_chars: int = 10, filter_bits: int = BITS) -> DataFrame:
    """Every document with its text without repeated lines: ``(doc_id, n_lines, n_dropped, kept)``.

    Lines are compared without outer white space and without regard to the case
    of A-Z. A line of at least ``min_chars`` code points that is in more than one
    document stays, as often as it is there, in the one with the smallest doc_id
    only. Documents that lose nothing are not shuffled.

    A null or empty text is one empty line. A null doc_id comes after all others.
    Rows that share a doc_id count as one document. Other columns are not read.
    An empty table gives an empty result.
    """

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pairs = zip(batch["text"].to_pylist(), batch["digests"].to_pylist(), strict=True)
            dropped, kept = zip(*(drop_lines(text, gone or [], min_chars) for text, gone in pairs), strict=True) if batch.num_rows else ((), ())
            yield pa.record_batch(
                [batch["doc_id"], batch["n_lines"], pa.array(dropped, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_lines", "n_dropped", "kept"]
            )

    ship_package(docs.sparkSession)
    keyed = document_key(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    changes = stored(repeated_lines(keyed, min_chars, filter_bits), "repeated-lines")
    counted = keyed.withColumn("n_lines", F.size(F.split("text", "\n")).cast("long"))
    same, changed = apart(counted, changes)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    cut = changed.select("doc_id", "n_lines", "text", "digests").mapInArrow(without, f"doc_id {id_type}, n_lines long, n_dropped long, kept string")
    return same.select("doc_id", "n_lines", F.lit(0).cast("long").alias("n_dropped"), F.col("text").alias("kept")).unionByName(cut)
