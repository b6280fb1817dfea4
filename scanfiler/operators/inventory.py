"""Listings and inventories of the inbox tree: entries, names, types, sizes and copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfiler.functions import paths as P
from scanfiler.functions.names import clean_name
from scanfiler.operators.documents import pdf_files, with_facts
from scanfiler.sources.tables import Archive

INBOX = "inbox"
FILED = "filed"


def folders_of(archive: Archive, tree: str) -> DataFrame:
    """Distinct folder rows of one tree (copies of a row collapse to one)."""
    return archive.folders.filter(F.col("tree") == tree).dropDuplicates(["path", "tree"])


def list_entries(archive: Archive) -> DataFrame:
    """Every file and folder of the inbox tree, empty folders included.

    ``path, parent, name, kind, length``: kind is ``file`` (length copied) or
    ``dir`` (length null); names keep their raw spelling.
    """
    files = archive.inbox_files.select(
        "path",
        P.parent("path").alias("parent"),
        P.file_name("path").alias("name"),
        F.lit("file").alias("kind"),
        "length",
    )
    dirs = folders_of(archive, INBOX).select(
        "path",
        P.parent("path").alias("parent"),
        P.file_name("path").alias("name"),
        F.lit("dir").alias("kind"),
        F.lit(None).cast("bigint").alias("length"),
    )
    return files.unionByName(dirs)


def filter_pdfs(entries: DataFrame) -> DataFrame:
    """Entries that are files named ``.pdf`` in any case: ``path, name, length``."""
    return entries.filter((F.col("kind") == "file") & P.is_pdf_name("name")).select("path", "name", "length")


def clean_names(entries: DataFrame) -> DataFrame:
    """Each entry's name cleaned for its kind: ``path, kind, name, clean``."""
    return entries.select("path", "kind", "name", clean_name("name", F.col("kind")).alias("clean"))


def invalid_names(cleaned: DataFrame) -> DataFrame:
    """Entries whose clean name is empty or, for a file, only an extension."""
    problem = F.when(F.col("clean") == "", "empty").when(
        (F.col("kind") == "file") & F.col("clean").startswith("."), "extension_only"
    )
    return cleaned.select("path", "kind", "clean", problem.alias("problem")).filter(F.col("problem").isNotNull())


def file_type_inventory(files: DataFrame) -> DataFrame:
    """Files, bytes and empty files per extension as written."""
    ext = P.extension(P.file_name("path"))
    return (
        files.select(ext.alias("extension"), "length")
        .groupBy("extension")
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("bytes"),
            F.count_if(F.col("length") == 0).alias("empty"),
        )
        .select("extension", (F.lower("extension") == "pdf").alias("is_pdf"), "files", "bytes", "empty")
    )


def unlisted_files(files: DataFrame) -> DataFrame:
    """PDF files that a plain file reader skips: empty, or hidden by a leading ``_`` or ``.``."""
    name = P.file_name("path")
    folders = F.slice(P.segments("path"), 1, F.greatest(P.depth("path") - 1, F.lit(0)))
    hidden_folder = F.exists(folders, lambda s: s.startswith("_") | s.startswith("."))
    reason = (
        F.when(F.col("length") == 0, "empty")
        .when(name.startswith("_") | name.startswith("."), "hidden_name")
        .when(hidden_folder, "hidden_folder")
    )
    return (
        pdf_files(files)
        .select("path", reason.alias("reason"), "length")
        .filter(F.col("reason").isNotNull())
    )


def scan_files(files: DataFrame) -> DataFrame:
    """Every PDF of the tree with its columns unchanged, hidden and empty ones included."""
    return pdf_files(files).select("path", "modified", "length", "content")


def duplicate_documents(files: DataFrame) -> DataFrame:
    """Groups of two or more non-empty files with identical bytes.

    Files are grouped by length and SHA-256 digest, computed where the bytes are
    read, so only digests are shuffled, never content.
    """
    return (
        files.filter(F.col("length") > 0)
        .select("path", "length", F.sha2("content", 256).alias("digest"))
        .groupBy("length", "digest")
        .agg(F.sort_array(F.collect_list("path")).alias("paths"), F.count("*").alias("n"))
        .filter(F.col("n") >= 2)
        .select("paths", "n", "length")
    )


def daily_intake(files: DataFrame) -> DataFrame:
    """PDFs, bytes and declared pages per UTC day of their modified time."""
    facts = with_facts(pdf_files(files).select("path", "modified", "length", "content"), pages=False)
    return (
        facts.groupBy(P.utc_day("modified").alias("day"))
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("bytes"),
            F.coalesce(F.sum(F.when(F.col("opens"), F.col("declared_pages"))), F.lit(0)).cast("bigint").alias("pages"),
        )
    )


def document_size_quantiles(files: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate size and page-count quantiles per customer folder.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a customer with a third of the files costs no more than others.
    ``accuracy`` bounds the rank error at ``n / accuracy``.
    """
    facts = with_facts(pdf_files(files).select("path", "length", "content"), pages=False)
    length = F.when(F.col("opens"), F.col("length"))
    pages = F.when(F.col("opens"), F.col("declared_pages"))
    grouped = facts.groupBy(P.top_folder("path").alias("customer")).agg(
        F.count("*").alias("n"),
        F.percentile_approx(length, [0.25, 0.5, 0.75, 0.99], accuracy).alias("lq"),
        F.percentile_approx(pages, [0.5, 0.99], accuracy).alias("pq"),
    )
    return grouped.select(
        "customer",
        "n",
        *[F.col("lq")[i].cast("bigint").alias(f"length_p{q}") for i, q in enumerate((25, 50, 75, 99))],
        *[F.col("pq")[i].cast("int").alias(f"pages_p{q}") for i, q in enumerate((50, 99))],
    )


def largest_documents(files: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` readable PDFs with the most declared pages, ranked from 1.

    Ties go to the longer file, then the smaller path. Each partition keeps its
    own top ``k`` before a final merge of ``k`` rows per partition.
    """
    facts = with_facts(pdf_files(files).select("path", "length", "content"), pages=False).filter("opens")
    order = [F.col("declared_pages").desc(), F.col("length").desc(), F.col("path").asc()]
    top = facts.select("path", "declared_pages", "length").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(_single_window(order)).cast("int").alias("rank"), "path", "declared_pages", "length"
    )


def _single_window(order):
    """A window over a result already cut to a handful of rows."""
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0)).orderBy(*order)


def monthly_pages_per_customer(files: DataFrame) -> DataFrame:
    """Declared pages per customer folder and UTC month, with a running total per customer."""
    from pyspark.sql import Window

    facts = with_facts(pdf_files(files).select("path", "modified", "content"), pages=False)
    monthly = (
        facts.filter(F.col("opens") & P.top_folder("path").isNotNull())
        .groupBy(P.top_folder("path").alias("customer"), F.trunc(P.utc_day("modified"), "month").alias("month"))
        .agg(F.sum("declared_pages").cast("bigint").alias("pages"))
    )
    running = Window.partitionBy("customer").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_pages", F.sum("pages").over(running))
