"""How the tokens of two tokenizers overlap in the texts of a corpus."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanfiler.llm.overlap import overlaps, ragged, shared_groups
from scanfiler.llm.tables import frequent, portions, stored
from scanfiler.session import ship_package

# Both tokenizers end a token before such a space, and what they do on one side doesn't depend on the other.
BREAK = re.compile(r"(?<=\S)(?= \S)")
UNEVEN = re.compile(r" \s|\A\s| \Z")

Ids = "<u4"
MARK = "▁"


def byte_level_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """A byte-level BPE tokenizer (``a``) and a SentencePiece BPE model with byte fallback (``b``).

    Texts are cut where both surely end a token; each different part is encoded
    once and remembered, up to ``most`` parts.
    """

    def __init__(self, definition: str, model: bytes, most: int = 1_000_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        self.a, self.b, self.most = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model), most
        self.a.encode_special_tokens = True
        letters = byte_level_alphabet()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(vocabulary.values(), default=0) + 1)
        for piece, i in vocabulary.items():
            self.bytes_a[i] = bytes(letters[c] for c in piece) if all(c in letters for c in piece) else piece.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        self.parts_are_safe = not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = [np.empty(0, Ids), np.empty(0, Ids)]
        self.starts = [np.zeros(1, np.int64), np.zeros(1, np.int64)]
        self.faithful = np.empty(0, bool)

    def encoded(self, parts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        a = [e.ids for e in self.a.encode_batch_fast([" " + p for p in parts], add_special_tokens=False)]
        return a, self.b.encode(parts, num_threads=1)

    def is_faithful(self, part: str, a: list[int], b: list[int]) -> bool:
        """Do the tokens' bytes make up a space and the part again?"""
        whole = b" " + part.encode()
        return b"".join([self.bytes_a[i] for i in a]) == whole and b"".join([self.bytes_b[i] for i in b]) == whole

    def parts(self, text: str) -> list[str]:
        """The text's parts, each without the space before it."""
        if not text or not self.parts_are_safe:
            return [text] if text else []
        return [p[1:] for p in BREAK.split(" " + text)] if UNEVEN.search(text) else text.split(" ")

    def learn(self, new: list[str]) -> None:
        """Encode parts that were not met before."""
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        found = self.encoded(new)
        flat = [list(chain.from_iterable(lists)) for lists in found]
        # Tokens never move bytes from one part to another, so all parts can be compared at once.
        whole = (" " + " ".join(new)).encode()
        same = all(b"".join(map(names.__getitem__, ids)) == whole for names, ids in zip((self.bytes_a, self.bytes_b), flat, strict=True))
        self.faithful = np.r_[self.faithful, np.ones(len(new), bool) if same else np.fromiter(map(self.is_faithful, new, *found), bool, len(new))]
        for side, lists in enumerate(found):
            ends = np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))
            self.starts[side] = np.r_[self.starts[side], self.starts[side][-1] + ends]
            self.ids[side] = np.r_[self.ids[side], np.array(flat[side], Ids)]

    def encode(self, texts: list[str], step: int = 50_000) -> tuple[list[bytes], list[bytes]]:
        """The ids of each text by both tokenizers; none where the tokens don't make up the text."""
        if len(self.known) > self.most:
            self.forget()
        parts = [self.parts(t) for t in texts]
        new = list(set(chain.from_iterable(parts)).difference(self.known))
        for start in range(0, len(new), step):
            self.learn(new[start : start + step])
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        flat = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(texts)), sizes)
        result = []
        for ids, starts in zip(self.ids, self.starts, strict=True):
            lengths = starts[flat + 1] - starts[flat]
            ends = np.cumsum(np.bincount(owner, lengths, len(texts)).astype(np.int64))
            joined = ids[ragged(starts[flat], lengths)]
            result.append([joined[a:b].tobytes() for a, b in zip(np.r_[0, ends[:-1]], ends, strict=True)])
        for i in np.unique(owner[~self.faithful[flat]]):
            a, b = self.encoded([texts[i]])
            same = self.is_faithful(texts[i], a[0], b[0])
            result[0][i], result[1][i] = (np.array(ids if same else [], Ids).tobytes() for ids in (a[0], b[0]))
        return result[0], result[1]


def ends_in(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the ``ends`` are among the ``others``; both go up to the same byte."""
    marks = np.zeros(int(others[-1]) + 1 if len(others) else 1, bool)
    marks[others] = True
    return marks[ends]


class Aligned:
    """The tokens of some texts, given as the bytes of their ids, with groups and links."""

    def __init__(self, batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]):
        read = lambda c: np.frombuffer(b"".join(batch[c].to_pylist()), Ids).astype(np.int64)
        count = lambda c: np.fromiter((len(x) // 4 for x in batch[c].to_pylist()), np.int64, batch.num_rows)
        self.a, self.b, self.n_a, self.n_b = read("a"), read("b"), count("a"), count("b")
        ends_a, ends_b = np.cumsum(sizes[0][self.a]), np.cumsum(sizes[1][self.b])
        self.last_a, self.last_b = ends_in(ends_a, ends_b), ends_in(ends_b, ends_a)
        self.group_a, self.group_b = (np.cumsum(last) - last for last in (self.last_a, self.last_b))
        self.groups = int(self.last_a.sum())
        self.link_a, self.link_b = overlaps(ends_a, ends_b, ends_a[self.last_a])
        self.names_b = len(sizes[1])
        self.text_of_a = np.repeat(np.arange(batch.num_rows), self.n_a)
        self.rows = batch.num_rows

    def pairs(self) -> np.ndarray:
        """The two ids of each link as one number."""
        return self.a[self.link_a] * self.names_b + self.b[self.link_b]

    def per_text(self, owner: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(owner, values, self.rows).astype(np.int64)

    def written_groups(self, names: list[str], first_b: int) -> list[str]:
        """Each text's groups as ``a1,a2|b1;...``, from ``names`` of ids with each separator."""
        upto_a, upto_b = (np.r_[0, np.flatnonzero(last) + 1] for last in (self.last_a, self.last_b))
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + upto_b[self.group_a]] = 2 * self.a + self.last_a
        order[np.arange(len(self.b)) + upto_a[self.group_b + 1]] = 2 * (self.b + first_b) + self.last_b
        ends = np.cumsum(self.n_a + self.n_b)
        return ["".join([names[i] for i in order[a:b].tolist()])[:-1] for a, b in zip(np.r_[0, ends[:-1]], ends, strict=True)]


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All keys once, in order, with the sums of their counts."""
    every, count = np.concatenate([np.empty(0, np.int64), *keys]), np.concatenate([np.empty(0, np.int64), *counts])
    order = np.argsort(every, kind="stable")
    every, count = every[order], count[order]
    first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]][: len(every)])
    return every[first], np.add.reduceat(count, first) if len(first) else count


def linked_pairs(tokens: DataFrame, sizes, flush: int = 4_000_000) -> DataFrame:
    """In how many texts each pair of ids is linked, ``(pair, n)``, and whether no pair of its first id is in more (``best``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        record = lambda k, n: pa.record_batch([pa.array(k), pa.array(n)], ["pair", "n"])
        for batch, _, _ in portions(batches, "a", 2_000_000):
            found = Aligned(batch, sizes.value)
            pairs, text = found.pairs(), found.text_of_a[found.link_a]
            every = len(sizes.value[0]) * len(sizes.value[1])
            once = np.sort(text * every + pairs)
            pairs = np.sort(once[np.r_[True, once[1:] != once[:-1]][: len(once)]] % every)
            first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)])
            keys.append(pairs[first])
            counts.append(np.diff(np.r_[first, len(pairs)]))
            held += len(first)
            if held > flush:
                all_keys, all_counts = merged(keys, counts)
                keys, counts, held = [all_keys], [all_counts], len(all_keys)
                if held > flush // 2:
                    yield record(all_keys, all_counts)
                    keys, counts, held = [], [], 0
        yield record(*merged(keys, counts))

    counted = tokens.select("a", "b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    names_b = len(sizes.value[1])
    top = F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / names_b)))
    return stored(counted.withColumn("best", F.col("n") == top), "pairs")


def align_tokens(docs: DataFrame, bpe_file: str, piece_file: str, common: int = 2_000_000) -> DataFrame:
    """How the tokens of two tokenizers overlap in each text.

    The result is ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256, n_shared)``. ``a`` is a byte-level BPE, ``b`` a SentencePiece
    model; both encode a space and the text. Bytes where tokens of both end cut
    them into groups. Two tokens are linked if they share a byte, and a pair of
    ids counts the documents that have it linked: ``n_best`` links are of a pair
    that no other of its ``a`` id exceeds, and ``count_sum`` adds up the counts of
    all links. ``n_shared`` counts all pairs of tokens within one group.

    Texts are encoded once, into a stored table of ids. Counts of the ``common``
    most widely linked pairs, a table of bounded size, go to every task; other
    links are joined with theirs.

    Null and empty texts have no tokens, nor have texts that a tokenizer changes;
    they get zeros and an empty ``groups_sha256``. Repeated rows are documents of
    their own. Other columns are not read. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    with open(bpe_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        definition, model = f.read(), g.read()
    if (json.loads(definition)["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{bpe_file} is not a byte-level BPE tokenizer")
    both = Tokenizers(definition, model)
    sizes = sc.broadcast(tuple(np.array(list(map(len, x)), np.int64) for x in (both.bytes_a, both.bytes_b)))
    files = sc.broadcast((definition, model))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*files.value)
        for batch, _, _ in portions(batches):
            a, b = tokenizers.encode(batch["text"].to_pylist())
            yield pa.record_batch([batch["doc_id"], pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["doc_id", "a", "b"])

    encoded = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, f"doc_id {id_type}, a binary, b binary")
    tokens = stored(encoded.withColumn("row", F.monotonically_increasing_id()), "tokens")
    pairs = linked_pairs(tokens, sizes)
    top = frequent(pairs, common).toArrow().sort_by("pair")
    known = sc.broadcast(tuple(top[c].to_numpy() for c in ("pair", "n", "best")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = known.value
        first_b = len(sizes.value[0])
        names = [f"{i}{end}" for i in range(first_b) for end in ",|"] + [f"{i}{end}" for i in range(len(sizes.value[1])) for end in ",;"]
        for batch, _, _ in portions(batches, "a", 2_000_000):
            found = Aligned(batch, sizes.value)
            pair, text = found.pairs(), found.text_of_a[found.link_a]
            at = np.minimum(np.searchsorted(keys, pair), max(len(keys) - 1, 0))
            hit = keys[at] == pair if len(keys) else np.zeros(len(pair), bool)
            rest = [[] for _ in range(batch.num_rows)]
            for owner, key in zip(text[~hit].tolist(), pair[~hit].tolist(), strict=True):
                rest[owner].append(key)
            groups = found.written_groups(names, first_b)
            columns = {
                "doc_id": batch["doc_id"], "row": batch["row"], "n_a": found.n_a, "n_b": found.n_b,
                "n_groups": found.per_text(found.text_of_a[found.last_a]),
                "n_links": found.per_text(text), "known_best": found.per_text(text[hit], best[at[hit]]),
                "known_sum": found.per_text(text[hit], counts[at[hit]]),
                "groups_sha256": [sha256(g.encode()).hexdigest() if g else "" for g in groups],
                "n_shared": found.per_text(found.text_of_a, shared_groups(found.group_a, found.group_b, found.groups)),
                "rest": pa.array(rest, pa.list_(pa.int64())),
            }
            yield pa.record_batch([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns.values()], list(columns))

    counts = "n_a long, n_b long, n_groups long, n_links long, known_best long, known_sum long"
    schema = f"doc_id {id_type}, row long, {counts}, groups_sha256 string, n_shared long, rest array<long>"
    facts = stored(tokens.mapInArrow(measure, schema), "alignments")
    rare = facts.select("row", F.explode("rest").alias("pair")).join(pairs, "pair")
    sums = rare.groupBy("row").agg(F.sum("n").alias("rare_sum"), F.count_if("best").alias("rare_best"))
    added = lambda known, rare: F.col(known) + F.coalesce(rare, F.lit(0))
    return facts.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", added("known_best", "rare_best").alias("n_best"),
        added("known_sum", "rare_sum").alias("count_sum"), "groups_sha256", "n_shared",
    )
