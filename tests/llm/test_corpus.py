"""The corpus operators against plain versions, on small texts made up for the tests."""

import collections
import glob
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanfiler.llm.decontamination import find_contamination
from scanfiler.llm.exact_dedup import exact_duplicates
from scanfiler.llm.jaccard_join import Bands, rare_tiles, similar_documents
from scanfiler.llm.language import Chains, forward_backward, identify_languages, train_language_model, training_texts
from scanfiler.llm.line_dedup import dedup_lines
from scanfiler.llm.mixing import mix_sources, source_targets
from scanfiler.llm.passage_dedup import dedup_passages, repeated_passages
from scanfiler.llm.sharding import shard_documents
from scanfiler.llm.suffix_array import common_prefixes, repeated_windows, suffix_array
from scanfiler.llm.token_counts import PieceCounter, count_tokens, read_definition
from scanfiler.llm.training_order import permute, write_training_order

WHITE = " \t\n\x0b\f\r"
SCHEMA = "doc_id long, text string, lang string, source string, key string, n long, row string, rank int, bucket int"


def lower(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared lines and passages, nulls, repeated rows and one long text, all invented."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéñß", k=rng.randint(1, 7))) for _ in range(400)]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, line = sentence(60), "A line that   many have"
    texts = [sentence(rng.choice([1, 3, 12, 80, 300])) for _ in range(60)]
    texts += [f"{sentence(40)}\n  {line.upper()} \r\n{passage} {sentence(30)}" for _ in range(25)]
    base = sentence(150).split(" ")
    for _ in range(25):
        near = list(base)
        for at in rng.sample(range(150), rng.randint(0, 4)):
            near[at] = "changed"
        texts.append(" ".join(near))
    texts += [texts[0], " " + texts[0] + "\t", texts[90], "", "   ", None, None, "!?", "a" * 700, "a b " * 300, sentence(9000), passage]
    listed = [(i, t, rng.choice(["x", None]), rng.choice(["s1", "s2", None])) for i, t in enumerate(texts)]
    return listed + [listed[3], listed[3], (None, texts[5], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with more columns, named like ones that the operators use inside."""
    return spark.createDataFrame([(*r, "k", 1, "r", 2, 3) for r in rows], SCHEMA).repartition(5).persist()


def collected(frame, *columns):
    return collections.Counter(tuple(r) for r in frame.select(*columns).collect())


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_exact_duplicates(docs, rows):
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups["".join(c for c in text or "" if c not in WHITE)].append((-len(text or ""), i is None, i))
    expected = collections.Counter((i, min(groups[n := "".join(c for c in t or "" if c not in WHITE)])[2], len(groups[n]), sha(n)) for i, t, *_ in rows)
    for bits in (1 << 27, 1 << 15, 64):  # crowded filters change nothing
        found = exact_duplicates(docs, bits)
        assert collected(found, "doc_id", "keep_id", "group_size", "text_sha256") == expected
        assert found.where("kept").count() == len(groups)


def test_repeated_lines_stay_in_the_first_document(docs, rows):
    order = lambda i: (i is None, i)
    having = collections.defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key := lower(line.strip(WHITE))) >= 10:
                having[key].add(order(i))
    expected = collections.Counter()
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(h := having.get(lower(x.strip(WHITE)), ())) < 2 or min(h) == order(i)]
        expected[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    assert collected(dedup_lines(docs), "doc_id", "n_lines", "n_dropped", "kept") == expected


def test_shards_differ_by_one_row_and_slots_have_no_gaps(docs, rows):
    found = shard_documents(docs, shards=7).collect()
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(found) == len(rows) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    sizes = collections.Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert collections.Counter((r.doc_id, r.size, r.text_crc32) for r in found) == sizes
    assert collected(shard_documents(docs.repartition(3), shards=7), "doc_id", "shard", "slot") == collections.Counter((r.doc_id, r.shard, r.slot) for r in found)


def test_similar_documents_form_groups(docs, rows):
    sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = collections.Counter((r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group))
    for block in (4_000_000, 20_000):  # one block or many
        assert collected(similar_documents(docs, 4, 85, block), "doc_id", "n_shingles", "component_id") == expected


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_more_tiles_than_they_may_leave_out(percent):
    rng, similar = np.random.default_rng(1), 0
    for _ in range(1500):
        base = np.unique(rng.integers(0, 2**63, rng.integers(1, 300), dtype=np.uint64))
        gone = rng.integers(0, len(base) // 5 + 1)
        other = np.unique(np.r_[base[gone:], rng.integers(0, 2**63, rng.integers(0, len(base) // 8 + 2), dtype=np.uint64)])
        common = len(np.intersect1d(base, other))
        if 100 * common >= percent * (len(base) + len(other) - common):
            similar += 1
            (tiles, spare), (others, _) = Bands(percent).tiles(base), Bands(percent).tiles(other)
            shared = np.isin(tiles, others)
            assert any(shared[spare == n].sum() > n for n in np.unique(spare))
    assert similar > 500


def test_sets_meet_in_their_rarest_common_tiles(spark):
    # Tile 1 is held by all; 2 and 3 by two sets each, 4 by one. Each set may leave out one. Node 7 is there twice.
    tiles = [(1, n, 1) for n in (5, 6, 7, 7, 8)] + [(2, 5, 1), (2, 6, 1), (3, 7, 1), (3, 7, 1), (3, 8, 1), (4, 8, 1)]
    frame = spark.createDataFrame(tiles, "tile long, node long, common int")
    assert sorted(map(tuple, rare_tiles(frame).collect())) == [(2, 5), (2, 6), (3, 7), (3, 8)]


def test_benchmark_passages(spark, docs, rows):
    word = lambda text: "".join(c if c > "\x7f" or c.isalnum() else " " for c in lower(text or "")).split(" ")
    cut = lambda text: [w for w in word(text) if w]
    items = [("7", rows[70][1][-80:]), ("8", rows[2][1]), ("9", "Changed"), ("9", None), ("10", "!"), ("11", "not in any of them"), (None, rows[61][1][:90])]
    windows = collections.defaultdict(set)
    for name, text in items:
        if words := cut(text):
            size = min(10, len(words))
            for i in range(len(words) - size + 1):
                windows[tuple(words[i : i + size])].add(name or "")
    expected = collections.Counter()
    for i, text, *_ in rows:
        words, hit, found = cut(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if names := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= names
        expected[i, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)] += 1
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    assert collected(find_contamination(docs, benchmark), *columns) == expected
    assert collected(find_contamination(docs, benchmark, block=5), *columns) == expected
    assert find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_source_targets_hand_on_what_full_sources_cannot_take(spark):
    sizes = {"a": 100, "b": 900, "c": 50, "d": 10, None: 400}
    open_, left, targets = dict(zip(sizes, (5, 2, 1, 5, 2))), 1.5 * sum(sizes.values()), {}
    while open_:
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in open_ if share[s] > 2 * sizes[s]]
        targets |= {s: 2.0 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
        open_ = {s: w for s, w in open_.items() if s not in full} if full else {}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 1.5, 2.0)
    assert {r.source: round(r.target, 6) for r in found.collect()} == {s: round(t, 6) for s, t in targets.items()}


def test_mix_comes_near_its_targets(docs, rows):
    found = mix_sources(docs)
    assert collected(found, "doc_id", "size") == collections.Counter((i, len((t or "").encode().split())) for i, t, *_ in rows)
    assert found.where("taken > 2 * size").count() == 0
    longest = found.agg(F.max("size")).first()[0]
    for r in found.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= longest
    assert collected(found, "doc_id", "taken") == collected(mix_sources(docs.repartition(3)), "doc_id", "taken")


def test_token_counts_are_the_tokenizers(spark, docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["a<|endoftext|>b", "it's  a\n\n test\t1234", "".join(map(chr, range(1, 128))), "Ᲊx \U00010d40 ꟍ", "don't'sand <|endoftext|><|endoftext|>"]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    texts = [(r[0], r[1] or "") for r in rows] + [(1000 + i, t) for i, t in enumerate(odd)]
    expected = collections.Counter((i, len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)) for i, t in texts)
    for common in (200_000, 5):
        assert collected(count_tokens(docs.select("doc_id", "text").union(more), path, common=common), "doc_id", "n_bytes", "n_tokens") == expected


def test_pieces_agree_with_the_tokenizer_for_every_character():
    counter = PieceCounter(read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    for c in itertools.chain(range(1, 0xD800), range(0x10000, 0x32000)):
        text = f"a{chr(c)}1! {chr(c)}"
        assert [len(p) for p in counter.cut(text)[1]] == [b - a for _, (a, b) in counter.tokenizer.pre_tokenizer.pre_tokenize_str(text)], hex(c)


def test_training_order_holds_every_token_once(spark, docs, rows, tmp_path):
    import base64

    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    listed = write_training_order(docs, ranks, str(tmp_path / "out"), length=16, per_shard=100).collect()
    tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, open(ranks, "rb"))}
    shards = [np.fromfile(path, "<u2").reshape(-1, 16) for path in sorted(glob.glob(str(tmp_path / "out" / "*.bin")))]
    assert all(len(s) == 100 for s in shards[:-1]) and sum(map(len, shards)) == len(listed)
    assert sorted(r.slot for r in listed) == list(range(len(listed)))
    sequences = collections.defaultdict(dict)
    for r in listed:
        assert (r.shard, r.offset) == (r.slot // 100, r.slot % 100 * 32)
        sequences[r.part][r.place] = shards[r.shard][r.slot % 100]
    found = collections.Counter()
    for part in sequences.values():
        ids = np.concatenate([part[i] for i in range(len(part))]).tolist()
        found.update(bytes(b"".join(tokens[i] for i in group)) for end, group in itertools.groupby(ids, lambda i: i == len(tokens)) if not end)
    assert found == collections.Counter(t.encode() for _, t, *_ in rows if t)


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000])
def test_permutation_takes_every_place_once(size):
    assert sorted(permute(np.arange(size), size, 3)) == list(range(size))


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(0)
    for _ in range(500):
        part = rng.integers(1, rng.integers(2, 6), rng.integers(0, 25))
        symbols = np.r_[np.tile(part, rng.integers(1, 4)), 0]
        text = symbols.tolist()
        order = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_array(symbols).tolist() == order
        before, lengths = common_prefixes(symbols, np.array(order))
        for a, b in itertools.pairwise(order):
            assert before[b] == a and lengths[b] == next(i for i in itertools.count() if text[a + i] != text[b + i])
    assert [r.tolist() for r in repeated_windows([b"xabcd", b"", b"abcdy", b"zzzz"], 3)] == [[1, 2], [], [0, 1], [0, 1]]


@pytest.mark.parametrize("shard_bytes", [1_000_000, 3_000])
def test_repeated_passages_go(docs, rows, shard_bytes, monkeypatch):
    monkeypatch.setattr(repeated_passages, "__defaults__", (1 << 28, shard_bytes))
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = collections.Counter(t[a : a + 200] for _, t in texts for a in range(len(t) - 199))
    expected = collections.Counter()
    for i, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for a in range(len(text) - 199):
            if seen[text[a : a + 200]] > 1:
                gone[a : a + 200] = True
        kept = np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()
        expected[i, len(text), len(text) - len(kept), int((gone[:-1] & ~np.r_[True, gone[:-2]]).sum() + gone[0]) if text else 0, sha(kept)] += 1
    found = dedup_passages(docs).withColumn("kept", F.sha2("kept", 256))
    assert collected(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept") == expected


def test_forward_backward_sums_over_all_labellings():
    rng, lengths = np.random.default_rng(0), np.array([3, 0, 1, 4])
    scores, moves, chains = rng.normal(size=(8, 3)), rng.normal(size=(3, 3)), Chains.of(lengths)
    laid = np.empty_like(scores)
    laid[chains.place] = scores
    found, pairs = forward_backward(laid, moves, chains)
    expected, start = np.zeros((3, 3)), 0
    for n in lengths:
        labellings = list(itertools.product(range(3), repeat=int(n)))
        weights = np.exp([sum(scores[start + i, y] for i, y in enumerate(ys)) + sum(moves[p] for p in itertools.pairwise(ys)) for ys in labellings])
        for i in range(n):
            share = [sum(w for w, ys in zip(weights, labellings) if ys[i] == k) / weights.sum() for k in range(3)]
            assert np.allclose(found[chains.place][start + i], share)
        for w, ys in zip(weights / weights.sum(), labellings):
            for pair in itertools.pairwise(ys):
                expected[pair] += w
        start += n
    assert np.allclose(pairs, expected)


def test_languages_of_held_out_documents(spark, medium):
    table = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    found = identify_languages(table).where("held_out").join(table.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_rare_languages_are_learned_beside_common_and_copied_texts(spark):
    texts = [(f"the house with number {i} is on the hill", "en") for i in range(400)] + [("das haus steht auf dem berg", "de")] * 2000
    texts += [("la maison est sur la colline", "fr"), (None, "it"), ("una casa", None)]
    labelled = spark.createDataFrame(texts, "text string, lang string")
    assert train_language_model(labelled, 20).labels == ["de", "en", "fr"]
    drawn = training_texts(labelled, 20).collect()
    assert len(set(drawn)) == len(drawn) and collections.Counter(r.lang for r in drawn) == {"en": 20, "de": 1, "fr": 1}


def test_texts_without_letters_have_no_language(docs, rows):
    found = identify_languages(docs.withColumn("lang", F.when(F.length("text") > 300, F.col("source"))))
    unknown = {(r.doc_id, r.score) for r in found.where("lang_pred = 'und'").collect()}
    assert unknown == {(i, 0.0) for i, t, *_ in rows if not any(map(str.isalpha, t or ""))}


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none, folder = docs.limit(0), os.environ["TOKENIZER_DIR"]
    results = [exact_duplicates(none), dedup_lines(none), shard_documents(none), similar_documents(none), find_contamination(none, none.withColumn("item_id", F.lit("1"))), mix_sources(none)]
    results += [count_tokens(none, os.path.join(folder, "byte_bpe_50k.json")), dedup_passages(none), identify_languages(none)]
    results.append(write_training_order(none, os.path.join(folder, "byte_bpe_50k.tiktoken"), str(tmp_path / "none")))
    assert [r.count() for r in results] == [0] * 10
