"""The corpus operators over the tables of an archive folder, with their usual settings.

Each function takes ``(spark, folder)``, reads whole tables and returns the
operator's result, with long texts as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfiler.llm.alignment import align_tokens
from scanfiler.llm.decontamination import find_contamination
from scanfiler.llm.exact_dedup import exact_duplicates
from scanfiler.llm.fill_in_middle import fill_in_middle, restore_order
from scanfiler.llm.jaccard_join import similar_documents
from scanfiler.llm.language import identify_languages
from scanfiler.llm.line_dedup import dedup_lines
from scanfiler.llm.mixing import mix_sources
from scanfiler.llm.passage_dedup import dedup_passages
from scanfiler.llm.secret_scan import KINDS, find_secrets, written
from scanfiler.llm.sharding import shard_documents
from scanfiler.llm.token_counts import count_tokens
from scanfiler.llm.training_order import write_training_order
from scanfiler.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, dropped repeats and a digest of the remaining text for every document."""
    lines = dedup_lines(_table(spark, folder, "documents"))
    return lines.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in 16 shards of equal row counts."""
    return shard_documents(_table(spark, folder, "documents"), shards=16).drop("key")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of the benchmark."""
    return find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("key")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 5:2:1 mix of 150 % of the corpus takes from every document."""
    return mix_sources(_table(spark, folder, "documents")).drop("key")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which of the group stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document; the tokenizer files are in the folder ``TOKENIZER_DIR``."""
    return count_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shuffled token sequences to a new work folder, and list them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return write_training_order(_table(spark, folder, "documents"), ranks, f"{work_dir(spark, 'training')}/shards")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document that shares 85 % of its four-word shingles with others."""
    return similar_documents(_table(spark, folder, "documents"), width=4, percent=85).drop("key", "stands")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document in 200-byte passages that occur again, and a digest of the others."""
    passages = dedup_passages(_table(spark, folder, "documents"), width=200)
    return passages.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    return identify_languages(_table(spark, folder, "documents"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged to fill in its middle, with digests of the result and of the text put back."""
    restored = restore_order(fill_in_middle(_table(spark, folder, "documents")))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256")
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: those of known forms, counted, and all with their places."""
    found = find_secrets(_table(spark, folder, "documents"))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in (*KINDS, "random")]
    base, spans = F.sha2(written(*KINDS), 256).alias("base_sha256"), written(*KINDS, "random").alias("spans")
    return found.select("doc_id", *counts[:3], base, spans, counts[3])


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document; their files are in the folder ``TOKENIZER_DIR``."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(_table(spark, folder, "documents"), *files)
