"""Secrets in texts: known patterns, and random-looking strings that two Markov models tell from ordinary ones."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfiler.llm.tables import document_key

# Known forms of secrets: kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
# A cheap test for texts that can hold a match at all.
HINTS = {"assign": "(?i)password|passwd|secret|token|api_?key", "access": "AKIA", "hex": "[0-9a-f]{32}"}
KINDS = tuple(name for name, *_ in PATTERNS)
RANDOM = "random"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STRING = r"[A-Za-z0-9+/_=-]"
STATES = len(ALPHABET) + 1  # 0 stands before the first character

SPAN = "array<struct<start:int,end:int,kind:int,name:string>>"


def spans_of(text: Column, pattern: str, kind: int, name: str, group: int = 0, least: int = 1) -> Column:
    """The leftmost, non-overlapping matches of a pattern whose ``group`` has ``least`` characters, as spans in code points.

    The parts between the matches and the matches themselves come from the same
    scan order, so their lengths add up to each match's place.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length) if group else F.transform(matches, F.length)
    sizes = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(matches, F.length).alias("size"), counted.alias("counted"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.coalesce(part["size"], F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), F.lit(name).alias("name"))
        found = F.when(part["counted"] >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.aggregate(sizes, start, step, lambda state: state["found"])


def known_spans(text: Column) -> dict[str, Column]:
    """The spans of every known pattern, by kind."""
    none = F.array().cast(SPAN)
    return {
        name: F.when(text.rlike(HINTS[name]), spans_of(text, pattern, kind, name, group, least)).otherwise(none)
        for kind, (name, pattern, group, least) in enumerate(PATTERNS)
    }


def labelled_strings(docs: DataFrame, texts: int = 4000, least: int = 6) -> DataFrame:
    """Samples ``(string, secret)`` for the two models, from about ``texts`` documents picked by a hash.

    Ordinary samples are the different strings that stand outside known secrets.
    Secret ones are the values of the known secrets and, as random strings of
    other alphabets, each ordinary sample's digest in Base64 and in hexadecimal.
    """
    keep = max(1, docs.count() // texts)
    text = F.coalesce("text", F.lit(""))
    some = document_key(docs.select("doc_id", "text")).where(F.pmod(F.xxhash64("key", F.lit(7)), F.lit(keep)) == 0)
    known = "|".join(f"(?:{pattern})" for _, pattern, _, _ in reversed(PATTERNS)).replace("[0-9a-f]+", "[0-9a-f]{32,}")
    long_enough = F.lit(STRING + "{" + str(least) + ",}")
    outside = some.select(F.explode(F.regexp_extract_all(F.regexp_replace(text, known, " "), long_enough, F.lit(0))).alias("string")).distinct()
    values = some.select(F.explode(F.regexp_extract_all(text, F.lit(PATTERNS[0][1]), F.lit(2))).alias("string"))
    values = values.where(F.length("string") >= PATTERNS[0][3]).distinct()
    digest = F.unhex(F.sha2("string", 256))
    made = outside.select(F.explode(F.array(F.substring(F.base64(digest), 1, 40), F.substring(F.lower(F.hex(digest)), 1, 40))).alias("string"))
    return outside.select("string", F.lit(False).alias("secret")).unionByName(values.unionByName(made).select("string", F.lit(True).alias("secret")))


def codes_of(string: Column) -> Column:
    """The string's characters as numbers of the alphabet."""
    return F.transform(F.split(string, ""), lambda c: F.position(c, F.lit(ALPHABET)))


def train_ratios(samples: DataFrame, prior: float = 1.0) -> list[float]:
    """For each pair of neighbouring characters, how much likelier it is in secret than in ordinary strings, as a logarithm.

    Both Markov models count pairs over all samples; ``prior`` is added to each
    count. The table has one entry for each pair of states, whatever the input.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("string")), lambda i: F.element_at("codes", i) * STATES + F.element_at("codes", i + 1))
    coded = samples.where("string != ''").select("secret", "string", F.concat(F.array(F.lit(0)), codes_of(F.col("string"))).alias("codes"))
    counted = coded.select("secret", F.explode(pairs).alias("pair")).groupBy("secret", "pair").count().collect()
    counts = {flag: [prior] * STATES**2 for flag in (True, False)}
    for row in counted:
        counts[row["secret"]][row["pair"]] += row["count"]
    totals = {flag: [sum(c[i * STATES : (i + 1) * STATES]) for i in range(STATES)] for flag, c in counts.items()}
    return [log(counts[True][i] / totals[True][i // STATES]) - log(counts[False][i] / totals[False][i // STATES]) for i in range(STATES**2)]


def log_ratio(string: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of the string under the two models: above 0 it looks random."""
    table = F.expr(f"cast(split('{','.join(f'{r:.4f}' for r in ratios)}', ',') as array<double>)")
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))

    def step(state: Column, code: Column) -> Column:
        return F.struct(code.alias("last"), (state["sum"] + F.element_at(table, state["last"] * STATES + code + 1)).alias("sum"))

    return F.aggregate(codes_of(string), start, step, lambda state: state["sum"])


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, least: int = 16, margin: float = 20.0) -> DataFrame:
    """The secrets of every text: ``(doc_id, assign, access, hex, random)``, each an array of spans.

    A span has ``start`` and ``end`` in code points and the ``name`` of its kind.
    The first three kinds follow known patterns. ``random`` spans are all other
    strings of at least ``least`` characters for which the Markov model of random
    strings beats that of ordinary ones by ``margin`` in log-likelihood. The
    models learn from ``samples(string, secret)``, by default from
    :func:`labelled_strings` of the texts.

    Null text counts as empty and has no spans. Each row is searched for itself,
    so repeated rows have the same spans and nothing is shuffled but the samples'
    counts. Texts of any length are searched whole. Other columns are not read.
    An empty table gives an empty result.
    """
    ratios = train_ratios(labelled_strings(docs) if samples is None else samples)
    text = F.coalesce("text", F.lit(""))
    pattern = STRING + "{" + str(least) + ",}"
    strings = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    known = known_spans(text)
    found = docs.select(
        "doc_id",
        *(spans.alias(name) for name, spans in known.items()),
        F.when(text.rlike(pattern), F.arrays_zip(spans_of(text, pattern, len(PATTERNS), RANDOM).alias("span"), strings.alias("string"))).alias("strings"),
    )
    taken = F.concat(*known)
    clear = lambda s: ~F.exists(F.col("known"), lambda k: (k["start"] < s["span"]["end"]) & (s["span"]["start"] < k["end"]))
    random = F.filter("strings", lambda s: clear(s) & (log_ratio(s["string"], ratios) >= margin))
    return found.withColumn("known", taken).select("doc_id", *known, F.coalesce(F.transform(random, lambda s: s["span"]), F.array().cast(SPAN)).alias(RANDOM))


def written(*spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(F.concat(*spans)), lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")
