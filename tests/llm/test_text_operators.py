"""Filling in the middle, secrets and token alignment against plain versions, on small texts made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanfiler.llm.alignment import Tokenizers, align_tokens
from scanfiler.llm.fill_in_middle import fill_in_middle, restore_order
from scanfiler.llm.overlap import Rows, product, product_sizes
from scanfiler.llm.secret_scan import KINDS, PATTERNS, find_secrets, log_ratio, train_ratios, written
from scanfiler.llm.tables import frequent

SCHEMA = "doc_id long, text string, known string, strings int, output string, form string, a int, b string, row int, digest string"
FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def rows():
    """Odd and ordinary texts, null ones, repeated rows and one long text, all invented."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéñß漢字🙂<>PSM0 9-", k=rng.randint(1, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 4, 60, 300]))) for _ in range(80)]
    texts += [None, None, "", " ", "x", "<", "P>", "<S>", "a <M> b", " lead", "tail ", "a\n\n  b \t c", "foo\n bar\n\n baz\r\n", "one ▁ two"]
    texts += ["<s> and <|endoftext|> are text", "日本語のテキスト", "z" * 5000, "word " * 40_000, texts[3], texts[3]]
    listed = list(enumerate(texts))
    return listed + [listed[5], listed[5], (None, texts[1]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with more columns, named like ones that the operators use inside."""
    return spark.createDataFrame([(*r, "k", 1, "o", "f", 2, "b", 3, "d") for r in rows], SCHEMA).repartition(5).persist()


def rearranged(doc_id, text):
    text = text or ""
    starts = [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)] + [len(text)]
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((starts[one % len(starts)], starts[two % len(starts)]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
        return len(starts) - 1, "plain", None, None, text
    if four % 100 < 20:
        return len(starts) - 1, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(starts) - 1, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_are_moved_and_put_back(docs, rows):
    found = restore_order(fill_in_middle(docs)).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "text")
    expected = Counter((i, *rearranged(i, text), text or "") for i, text in rows)
    assert Counter(map(tuple, found.collect())) == expected
    assert {key[2] for key in expected} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def hidden():
    """Texts with credentials of every known form, none of them real: all are invented for this test."""
    key, digits = "AKIA" + "Q7" * 8, "0123456789abcdef" * 3
    return [
        f'x password = "hunter2hunter2" and {key}. é {digits}', "token: secret: abcdefgh12", "API_KEY:='short'", "Passwd=aaaaaaaa token=bbbbbbbb",
        key + digits, digits[:31], "AKIA1", "", None, f"🙂token={digits}", "no secrets here", "secret=" + "z" * 100_000,
    ]


def test_known_secrets_are_found_where_they_stand(spark, hidden):
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(hidden)], "doc_id long, text string, known string, strings int")
    found = find_secrets(docs.unionByName(docs)).select("doc_id", *(F.size(k) for k in KINDS), written(*KINDS)).collect()
    expected = Counter()
    for i, text in enumerate(hidden):
        spans = [
            [(m.start(), kind, f"{name}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
            for kind, (name, pattern, group, least) in enumerate(PATTERNS)
        ]
        expected[(i, *map(len, spans), ",".join(s for *_, s in sorted(sum(spans, []))))] += 2
    assert Counter(map(tuple, found)) == expected
    assert find_secrets(docs.limit(0)).count() == 0


def test_markov_models_tell_random_strings_from_names(spark):
    """Nine of ten strings that the models have not seen get the right side; all are invented for this test."""
    rng = random.Random(3)
    parts = ["user", "account", "name", "list", "index", "page", "order", "total", "value", "count", "parse", "table", "file", "read", "write", "column"]
    ordinary = lambda: rng.choice(["_", "-", "/", ""]).join(rng.choices(parts, k=4))
    chance = lambda: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=24))
    drawn = lambda n: [(make(), make is chance) for make in (ordinary, chance) for _ in range(n)]
    ratios = train_ratios(spark.createDataFrame(drawn(300), "string string, secret boolean"))
    judged = spark.createDataFrame(drawn(200), "string string, secret boolean").select("secret", (log_ratio(F.col("string"), ratios) > 0).alias("found"))
    assert judged.where("secret = found").count() >= 360
    samples = spark.createDataFrame(drawn(3000), "string string, secret boolean")
    value, name = chance(), "account_name_index_table"
    found = find_secrets(spark.createDataFrame([(1, f"é {value} {name}")], "doc_id long, text string"), samples).first()
    assert [(s["start"], s["end"]) for s in found["random"]] == [(2, 26)]


def test_sparse_products_match_dense_ones():
    rng = np.random.default_rng(1)
    for _ in range(30):
        dense = [rng.random(shape) < 0.3 for shape in ((6, 9), (9, 7))]
        left, right = (Rows(np.r_[0, np.cumsum(m.sum(axis=1))], np.nonzero(m)[1]) for m in dense)
        found, terms = product(left, right), dense[0].astype(int) @ dense[1].astype(int)
        assert np.array_equal(found.columns, np.nonzero(terms)[1]) and np.array_equal(np.diff(found.starts), (terms > 0).sum(axis=1))
        assert np.array_equal(product_sizes(left, right), terms.sum(axis=1))


def spans(pieces):
    ends = np.cumsum([0, *map(len, pieces)]).tolist()
    return list(zip(ends[:-1], ends[1:], strict=True))


def test_tokens_are_aligned_as_by_comparing_all(docs, rows):
    with open(FILES[0], encoding="utf-8") as f, open(FILES[1], "rb") as g:
        both = Tokenizers(f.read(), g.read())
    texts, holding = [], Counter()
    for doc_id, text in rows:
        a, b = (ids[0] for ids in both.encoded([text])) if text else ([], [])
        if text and not both.is_faithful(text, a, b):
            a, b = [], []
        at_a, at_b = spans([both.bytes_a[i] for i in a]), spans([both.bytes_b[i] for i in b])
        if len(a) > 10_000:  # too many to compare all; here every word is a token of both
            links = list(zip(a, b, strict=True))
        else:
            links = [(a[i], b[j]) for i, (s, e) in enumerate(at_a) for j, (t, f) in enumerate(at_b) if s < f and t < e]
        cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
        inside = lambda ids, at, lo, hi: ",".join(str(i) for i, (s, _) in zip(ids, at, strict=True) if lo <= s < hi)
        if len(a) > 10_000:
            groups = [f"{x}|{y}" for x, y in links]
        else:
            groups = [inside(a, at_a, lo, hi) + "|" + inside(b, at_b, lo, hi) for lo, hi in zip([0, *cuts[:-1]], cuts, strict=True)] if cuts else []
        texts.append((doc_id, len(a), len(b), groups, links))
        holding.update(set(links))
    highest = Counter()
    for (a, _), n in holding.items():
        highest[a] = max(highest[a], n)
    expected = Counter(
        (i, a, b, len(g), len(ls), sum(holding[x] == highest[x[0]] for x in ls), sum(holding[x] for x in ls), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for i, a, b, g, ls in texts
    )
    for common in (2_000_000, 50, 0):  # however many counts go to every task, the result is the same
        assert Counter(tuple(r)[:8] for r in align_tokens(docs, *FILES, common=common).collect()) == expected
    assert align_tokens(docs.limit(0), *FILES).count() == 0


def test_most_frequent_rows_fit(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([1] * 50 + [2] * 20 + [3] * 5 + [900, 1000])], "id int, n long")
    assert [frequent(counts, most).count() for most in (1000, 76, 27, 26, 2, 0)] == [77, 27, 27, 7, 2, 0]
