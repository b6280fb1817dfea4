"""Token counts of documents from the counts of their distinct pieces."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from unicodedata import category

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfiler.llm.tables import frequent, stored
from scanfiler.session import ship_package

# How byte-level BPE vocabularies cut a text into the pieces that are encoded one by one.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The same for texts in ASCII, where it takes half the time.
ASCII_PIECE = PIECE.replace(r"^\s\p{L}\p{N}", r"^\sA-Za-z0-9").replace(r"\p{L}", "[A-Za-z]").replace(r"\p{N}", "[0-9]")


class PieceCounter:
    """Counts the pieces of texts, and the tokens of pieces, as a byte-level BPE tokenizer file defines them."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        self.tokenizer = Tokenizer.from_str(definition)
        self.pieces, self.ascii_pieces = regex.compile(PIECE).findall, re.compile(ASCII_PIECE, re.ASCII).findall
        self.added_tokens = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, self.added_tokens)) or r"(?!)")

    def cut(self, text: str) -> tuple[int, list[str]]:
        """How many added tokens stand in the text, and the pieces between them."""
        between = self.added.split(text) if any(token in text for token in self.added_tokens) else [text]
        return len(between) - 1, [piece for part in between for piece in self._cut(part)] if len(between) > 1 else self._cut(text)

    def _cut(self, part: str) -> list[str]:
        if part.isascii():
            return self.ascii_pieces(part)
        # Unicode versions differ in the class of characters assigned lately; the tokenizer's own view decides there.
        if any(c > "\x7f" and category(c) == "Cn" for c in set(part)):
            return [part[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
        return self.pieces(part)

    def tokens(self, pieces: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]


def read_definition(tokenizer_file: str) -> str:
    """The tokenizer file's text, if it is a byte-level BPE without a normalizer."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    parts = json.loads(definition)
    cut = parts["pre_tokenizer"] or {}
    plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"])
    if parts["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex") or not plain:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return definition


def vocabulary(docs: DataFrame, definition: str, flush: int = 500_000) -> DataFrame:
    """Every distinct piece of all texts: ``(piece, n, n_tokens)``. Each is encoded once."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, seen = PieceCounter(shared.value), Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                seen.update(counter.cut(text or "")[1])
                if len(seen) >= flush:
                    yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["piece", "n"])
                    seen = Counter()
        yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["piece", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            yield pa.record_batch([batch["piece"], batch["n"], pa.array(counter.tokens(batch["piece"].to_pylist()), pa.int64())], ["piece", "n", "n_tokens"])

    pieces = docs.select("text").mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return stored(pieces.mapInArrow(encode, "piece string, n long, n_tokens long"), "vocabulary")


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, common: int = 200_000) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of every document, without making a single token id list of a text.

    All texts are first cut into pieces, and each distinct piece is encoded
    once. A document's count is the sum over its pieces of frequency times
    tokens. The ``common`` most frequent pieces, a table of bounded size, go to
    every task; the other frequencies are joined with the vocabulary.

    Null text counts as empty and has no tokens. Strings of added tokens in a
    text count as one token each, as the tokenizer has it by default. Repeated
    rows are counted each. Other columns are not read. An empty table gives an
    empty result.
    """
    ship_package(docs.sparkSession)
    definition = read_definition(tokenizer_file)
    pieces = vocabulary(docs, definition)
    sc = docs.sparkSession.sparkContext
    top = frequent(pieces, common).select("piece", "n_tokens").toArrow()
    known, shared = sc.broadcast(dict(zip(*(top[c].to_pylist() for c in ("piece", "n_tokens")), strict=True))), sc.broadcast(definition)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, tokens = PieceCounter(shared.value), known.value
        rest_type = pa.list_(pa.struct([("piece", pa.string()), ("n", pa.int64())]))
        for batch in batches:
            totals, rests = [], []
            for text in batch["text"].to_pylist():
                total, found = counter.cut(text or "")
                rest = []
                for piece, n in Counter(found).items():
                    if piece in tokens:
                        total += n * tokens[piece]
                    else:
                        rest.append({"piece": piece, "n": n})
                totals.append(total)
                rests.append(rest)
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(totals, pa.int64()), pa.array(rests, rest_type)], ["doc_id", "n_bytes", "n_known", "rest"])

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = sized.mapInArrow(frequencies, f"doc_id {id_type}, n_bytes long, n_known long, rest array<struct<piece:string,n:long>>")
    facts = stored(counted.withColumn("row", F.monotonically_increasing_id()), "frequencies")
    rare = facts.select("row", F.explode("rest").alias("r")).select("row", "r.piece", "r.n").join(pieces.select("piece", "n_tokens"), "piece")
    sums = rare.groupBy("row").agg(F.sum(F.col("n") * F.col("n_tokens")).alias("n_rare"))
    n_tokens = F.col("n_known") + F.coalesce("n_rare", F.lit(0))
    return facts.drop("rest").join(sums, "row", "left").select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))
