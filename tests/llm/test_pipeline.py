"""The corpus pipeline: what each stage keeps, on texts made up for the test."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    item, original = text(15), text(200)
    texts = [text(60) for _ in range(300)] + [original] * 3 + [original + " end", "12 34 !", None, "", f"{text(30)} {item} {text(30)}"]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    others = ["key", "bucket", "bitmap", "changed", "copies", "copy", "n", "row", "cell", "place", "places", "document", "shard", "slot"]
    table = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, n_chars long")
    table.withColumns({name: F.concat(F.lit(name), "doc_id") for name in others}).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path)).persist()
        assert sorted(docs.columns) == sorted(columns)
        same = others[:-2] if name == "shards" else others
        assert docs.where(F.array(*same) != F.array(*[F.concat(F.lit(c), "doc_id") for c in same])).isEmpty()
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept[0] == sorted([0, *range(304), 307])
    assert kept[1] == [*range(301), 307]
    assert kept[2] == [*range(301)]
    assert 1.3 * 301 < len(kept[3]) < 1.7 * 301 and set(kept[3]) <= set(kept[2])
    assert kept[4] == kept[3]
    assert docs.groupBy("shard").agg((F.max("slot") + 1 == F.count("*")).alias("full")).where("full").count() == 16


def test_texts_without_letters_go_also_without_known_languages(spark):
    texts = ["one", "12 34 !", None, "", "été", "7 ß"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.in_a_language(spark, docs, "").collect()} == {0, 4, 5}


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    item = "which of these ten words is the last one here"
    spark.createDataFrame([(1, item), (2, "house"), (3, "a red house")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "There is a red house."), (2, f"So, {item}?"), (3, item[:-5])], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.without_benchmark_passages(spark, docs, str(tmp_path)).collect()} == {1, 3}


def test_a_run_returns_all_documents_in_shards(spark, small):
    result = corpus_pipeline.run(spark, small)
    assert result.columns == [*spark.read.parquet(os.path.join(small, "documents.parquet")).columns, "shard", "slot"]
    assert result.count() == result.select("shard", "slot").distinct().count() > 100
