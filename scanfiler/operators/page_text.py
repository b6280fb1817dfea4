"""What pages say: sources that are safe to delete, and a word index of the filed tree."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfiler.functions import paths as P
from scanfiler.functions.page_text import page_strings
from scanfiler.operators.audit import BACKUP
from scanfiler.operators.documents import pdf_files
from scanfiler.operators.ledger import ledger_paths
from scanfiler.operators.naming import output_dir
from scanfiler.session import materialize, work_dir


def _drawn(content: pd.Series) -> pd.Series:
    return content.map(page_strings)


# Evaluated once per row, also where a filter follows.
drawn = F.pandas_udf(_drawn, T.ArrayType(T.ArrayType(T.StringType()))).asNondeterministic()


def text_digest(strings: Column) -> Column:
    """A digest of the strings of a page; null for a page that shows nothing but white space."""
    return F.when(F.array_join(strings, "").rlike(r"(?U)\S"), F.sha2(F.to_json(strings), 256))


def page_digests(files: DataFrame) -> DataFrame:
    """``(path, digests)``: the text digest of every page; null for a file that does not open."""
    return files.select("path", drawn("content").alias("pages")).select("path", F.transform("pages", text_digest).alias("digests"))


def removable_sources(inbox_files: DataFrame, ledger: DataFrame, filed_files: DataFrame) -> DataFrame:
    """Finished documents with the pages that deleting them would lose: ``(path, pages, lost, removable)``.

    A page is safe if a file directly in the document's output folder, other than
    a backup, has a page that draws the same strings, whatever its name or
    rotation. A page without text is never safe, as nothing proves that it was
    filed. A document that does not open has 0 pages and stays.

    Only digests are shuffled. Equal filed pages of a folder are summed up first,
    so each source page meets at most one row.
    """
    finished = pdf_files(inbox_files).select("path", "content").join(ledger_paths(ledger), "path", "left_semi")
    sources = materialize(page_digests(finished))
    usable = filed_files.where(~P.file_name("path").rlike(BACKUP))
    filed = page_digests(usable).select(P.parent("path").alias("out_dir"), F.explode("digests").alias("digest")).where("digest IS NOT NULL").distinct()
    pages = sources.select("path", output_dir().alias("out_dir"), F.posexplode("digests").alias("place", "digest"))
    missing = pages.join(filed, ["out_dir", "digest"], "left_anti").groupBy("path").agg(F.sort_array(F.collect_list((F.col("place") + 1).cast("int"))).alias("lost"))
    checked = sources.select("path", F.coalesce(F.array_size("digests"), F.lit(0)).alias("pages")).join(missing, "path", "left")
    lost = F.coalesce("lost", F.array().cast("array<int>"))
    return checked.select("path", "pages", lost.alias("lost"), ((F.col("pages") > 0) & (F.size(lost) == 0)).alias("removable"))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet, which keeps repeated paths once and tells Spark the table's real size."""
    path = f"{work_dir(df.sparkSession, purpose)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def word_index(files: DataFrame) -> DataFrame:
    """How often each file shows each word: ``(word, path, hits, files)``; ``files`` is the number of files with the word.

    A word is a run of letters and decimal digits within one drawn string, in
    lower case. The text of a file is dealt by its path before it is taken apart,
    so its words are counted where they are, and no path is shuffled once per word.
    """
    texts = files.select("path", F.flatten(drawn("content")).alias("strings")).repartition("path")
    strings = texts.select("path", F.explode("strings").alias("string"))
    words = strings.select("path", F.explode(F.regexp_extract_all("string", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))).alias("word"))
    hits = words.groupBy(F.lower("word").alias("word"), "path").agg(F.count("*").alias("hits"))
    # In order, neighbouring rows are alike and take far less room when they are shuffled.
    hits = _stored(hits.sortWithinPartitions("path", "word"), "word-hits")
    # Far smaller than the hits, so Spark sends it to them unless there are very many words.
    counts = _stored(hits.groupBy("word").agg(F.count("*").alias("files")), "word-files")
    return hits.join(counts, "word").select("word", "path", "hits", "files")


def write_word_index(index: DataFrame, root: str) -> None:
    """Write the index sorted by word, so that a look-up skips all files and row groups without the word."""
    ordered = index.repartitionByRange("word", "path").sortWithinPartitions("word", "path")
    ordered.write.option("parquet.block.size", 16 << 20).option("compression", "zstd").parquet(root)
