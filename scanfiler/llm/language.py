"""Language of texts, word by word, with a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanfiler.session import ship_package

FEATURES = 1 << 17
UNKNOWN = "und"


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of all words after each other, and where each word's begin.

    A word has itself (the lexicon), its prefixes and suffixes of up to three
    letters, and all of its three-letter parts.
    """
    names, starts = [], []
    for word in words:
        starts.append(len(names))
        framed = f" {word} "
        names += ["=" + word, "^" + word[:1], "^" + word[:2], "^" + word[:3], "$" + word[-1:], "$" + word[-2:], "$" + word[-3:]]
        names += [framed[i : i + 3] for i in range(len(framed) - 2)]
    return (hash_array(np.array(names, dtype=object), categorize=False) % np.uint64(FEATURES)).astype(np.int64), np.array(starts, np.int64)


@dataclass
class Chains:
    """Sequences of different lengths, laid out by position so that all take a step at once."""

    order: np.ndarray  # sequences, longest first
    starts: np.ndarray  # where each position begins
    place: np.ndarray  # of every word, in the order of the sequences as given
    owner: np.ndarray  # the sequence of every word, by place

    @staticmethod
    def of(lengths: np.ndarray) -> Chains:
        order = np.argsort(-lengths, kind="stable")
        rank = np.empty(len(lengths), np.int64)
        rank[order] = np.arange(len(lengths))
        longest = int(lengths.max(initial=0))
        active = len(lengths) - np.cumsum(np.bincount(lengths, minlength=longest + 1))[:longest]
        starts = np.r_[0, np.cumsum(active)]
        first = np.cumsum(lengths) - lengths
        position = np.arange(lengths.sum()) - np.repeat(first, lengths)
        place = starts[position] + np.repeat(rank, lengths)
        owner = np.empty(len(place), np.int64)
        owner[place] = np.repeat(np.arange(len(lengths)), lengths)
        return Chains(order, starts, place, owner)


def forward_backward(scores: np.ndarray, moves: np.ndarray, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
    """The probability of every label for every word, and how often each label is expected to follow each."""
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead, behind = np.empty_like(local), np.ones_like(local)
    bounds = list(zip(chains.starts[:-1], chains.starts[1:], strict=True))
    pairs = np.zeros_like(step)
    for t, (a, b) in enumerate(bounds):
        now = local[a:b] if t == 0 else (ahead[bounds[t - 1][0] :][: b - a] @ step) * local[a:b]
        ahead[a:b] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(bounds) - 1, 0, -1):
        (a, b), before = bounds[t], bounds[t - 1][0]
        right = local[a:b] * behind[a:b]
        left = right @ step.T
        total = (ahead[before:][: b - a] * left).sum(axis=1, keepdims=True)
        pairs += (ahead[before:][: b - a] / total).T @ right * step
        behind[before:][: b - a] = left / left.sum(axis=1, keepdims=True)
    marginals = ahead * behind
    return marginals / marginals.sum(axis=1, keepdims=True), pairs


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray


def mixed_sequences(texts: list[str], labels: np.ndarray, length: int, rng: np.random.Generator) -> tuple[list[list[str]], list[np.ndarray]]:
    """Code-switched training text: stretches of 5 to 60 words of all texts, shuffled and joined."""
    stretches = []
    for text, label in zip(texts, labels, strict=True):
        words, at = text.lower().split(), 0
        while at < len(words):
            n = int(rng.integers(5, 61))
            stretches.append((words[at : at + n], label))
            at += n
    order = rng.permutation(len(stretches))
    words = [w for i in order for w in stretches[i][0]]
    truth = np.concatenate([np.full(len(stretches[i][0]), stretches[i][1]) for i in order]) if stretches else np.empty(0, np.int64)
    return [words[i : i + length] for i in range(0, len(words), length)], [truth[i : i + length] for i in range(0, len(words), length)]


def fit(texts: list[str], languages: list[str], epochs: int = 3, length: int = 100, batch: int = 64, rate: float = 0.3, seed: int = 1) -> LanguageModel:
    """Learn word weights and transitions from texts of known language, by gradient steps on the likelihood."""
    labels = sorted(set(languages))
    number, rng = {name: i for i, name in enumerate(labels)}, np.random.default_rng(seed)
    weights, moves = np.zeros((FEATURES, len(labels))), np.zeros((len(labels), len(labels)))
    power, move_power = np.full_like(weights, 1e-2), np.full_like(moves, 1e-2)
    for _ in range(epochs):
        sequences, truths = mixed_sequences(texts, np.array([number[x] for x in languages], np.int64), length, rng)
        for at in range(0, len(sequences), batch):
            chains = Chains.of(np.array([len(s) for s in sequences[at : at + batch]]))
            codes, words = pd.factorize(np.array([w for s in sequences[at : at + batch] for w in s], dtype=object))
            features, starts = word_features(list(words))
            local = np.add.reduceat(weights[features], starts)
            scores = np.empty((len(codes), len(labels)))
            scores[chains.place] = local[codes]
            found, pairs = forward_backward(scores, moves, chains)
            slope = -found[chains.place]
            truth = np.concatenate(truths[at : at + batch])
            slope[np.arange(len(truth)), truth] += 1
            by_word = np.stack([np.bincount(codes, slope[:, k], len(words)) for k in range(len(labels))], axis=1)
            used, where = np.unique(features, return_inverse=True)
            spread = np.repeat(by_word, np.diff(np.r_[starts, len(features)]), axis=0)
            gradient = np.stack([np.bincount(where, spread[:, k], len(used)) for k in range(len(labels))], axis=1) / len(codes)
            power[used] += gradient**2
            weights[used] += rate * gradient / np.sqrt(power[used])
            follow = np.zeros_like(moves)
            for t in truths[at : at + batch]:
                np.add.at(follow, (t[:-1], t[1:]), 1)
            gradient = (follow - pairs) / len(codes)
            move_power += gradient**2
            moves += rate * gradient / np.sqrt(move_power)
    return LanguageModel(labels, weights.astype(np.float32), moves)


def training_texts(labelled: DataFrame, each: int) -> DataFrame:
    """``each`` different texts ``(lang, text)`` of every language, or all of a language that has fewer.

    They are those with the smallest hash, so reruns agree. Copies count once,
    so no text crowds out others, and a rare language is drawn like a common one.
    """
    places = 1 << 40
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.pmod(F.xxhash64("text"), F.lit(places)).alias("place"))
    share = F.lit(2.0 * each + 50) / F.approx_count_distinct("place")  # of the hashes: about twice the texts needed, so tasks return few
    ends = known.groupBy("lang").agg((F.least(share, F.lit(1.0)) * places).cast("long").alias("end"))
    few = known.join(F.broadcast(ends), "lang").where("place < end").select("lang", "place", "text").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))
    return few.withColumn("rank", rank).where(F.col("rank") <= each).select("lang", "text")


def train_language_model(labelled: DataFrame, each: int = 500) -> LanguageModel | None:
    """A model from ``labelled(text, lang)``; None without any labelled text.

    It knows every language that labels a text, from ``each`` different texts of it at most.
    """
    rows = sorted((r["lang"], r["text"]) for r in training_texts(labelled, each).collect())
    return fit([text for _, text in rows], [lang for lang, _ in rows]) if rows else None


class Tagger:
    """Labels words of many texts at once; each distinct word is scored once."""

    def __init__(self, model: LanguageModel, remember: int = 500_000):
        self.model, self.remember = model, remember
        self.known: dict[str, int] = {}
        self.local, self.letters = np.empty((0, len(model.labels)), np.float32), np.empty(0, bool)

    def _codes(self, texts: list[list[str]]) -> np.ndarray:
        if len(self.known) > self.remember:
            self.known.clear()
            self.local, self.letters = self.local[:0], self.letters[:0]
        new = list({w for words in texts for w in words}.difference(self.known))
        if new:
            features, starts = word_features(new)
            self.known.update(zip(new, range(len(self.local), len(self.local) + len(new)), strict=True))
            self.local = np.concatenate([self.local, np.add.reduceat(self.model.weights[features], starts)])
            self.letters = np.r_[self.letters, [w.isalpha() or any(map(str.isalpha, w)) for w in new]]
        known = self.known
        return np.fromiter((known[w] for words in texts for w in words), np.int64)

    def shares(self, texts: list[list[str]]) -> np.ndarray:
        """For each text, the mean probability of every language over its words with letters; zeros without any."""
        codes, chains = self._codes(texts), Chains.of(np.array([len(t) for t in texts], np.int64))
        scores = np.empty((len(codes), len(self.model.labels)), np.float32)
        scores[chains.place] = self.local[codes]
        found, _ = forward_backward(scores, self.model.moves.astype(np.float32), chains)
        counted = np.empty(len(codes))
        counted[chains.place] = self.letters[codes]
        sums = np.stack([np.bincount(chains.owner, found[:, k] * counted, len(texts)) for k in range(len(self.model.labels))], axis=1)
        return sums / np.maximum(np.bincount(chains.owner, counted, len(texts)), 1)[:, None]

    def languages(self, texts: list[str | None], at_once: int = 300_000) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share; texts of similar length are worked off together."""
        names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        order = sorted(range(len(texts)), key=lambda i: len(texts[i] or ""))
        group, size = [], 0
        for place, i in enumerate(order):
            group.append((i, words := (texts[i] or "").lower().split()))
            size += len(words)
            if size >= at_once or place == len(order) - 1:
                if size:
                    shares, rows = self.shares([w for _, w in group]), np.array([i for i, _ in group])
                    best, sure = shares.argmax(axis=1), shares.max(axis=1)
                    names[rows[sure > 0]] = np.array(self.model.labels, dtype=object)[best[sure > 0]]
                    scores[rows] = np.minimum(sure, 1.0)
                group, size = [], 0
        return names.tolist(), scores


def language_of(text: Column, model: LanguageModel | None, docs: DataFrame) -> Column:
    """A column ``struct<lang, score>`` with the language of a text of ``docs``.

    The whole text is labelled word by word, by forward and backward passes over
    the sequence; its language is the one with the highest mean probability, the
    score. A null text, or one without a letter, has the language ``und`` and
    score 0, as every text has without a model.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(shared.value)
        for texts in batches:
            names, scores = tagger.languages(texts.tolist())
            yield pd.DataFrame({"lang": names, "score": scores})

    return predict(text)


def is_held_out() -> Column:
    """True for the quarter of documents, by a checksum of doc_id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, each: int = 500) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every document, by a model of the others' ``lang``.

    The model learns from ``each`` different texts of every language at most.
    Null labels are not learned from; a null doc_id is not held out. Repeated
    rows get the same answer. Other columns are not read. An empty table gives
    an empty result.
    """
    model = train_language_model(docs.where(~is_held_out()), each)
    tagged = docs.select("doc_id", is_held_out().alias("held_out"), language_of(F.col("text"), model, docs).alias("found"))
    return tagged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
