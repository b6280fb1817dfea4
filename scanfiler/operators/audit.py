"""Reconciling the inbox tree against the filed tree, and folder-level totals.

Customer folders are the top-level folders of each tree. The filed tree uses
cleaned names, so by default inbox folder names are cleaned before they are
matched; ``match="raw"`` compares names as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfiler.functions import paths as P
from scanfiler.functions.names import clean_name
from scanfiler.operators.documents import pdf_files
from scanfiler.operators.inventory import FILED, INBOX
from scanfiler.operators.naming import output_dir, page_name, page_name_prefix

CLEAN = "clean"
RAW = "raw"


def customer_folders(folders: DataFrame, tree: str | None = None) -> DataFrame:
    """Distinct top-level folders: ``tree, name``."""
    top = folders.filter(F.col("parent") == "")
    if tree is not None:
        top = top.filter(F.col("tree") == tree)
    return top.select("tree", "name").distinct()


PAGE_CHUNK = 10_000


def _match_key(name: str, match: str) -> F.Column:
    if match == CLEAN:
        return clean_name(name, "dir")
    if match == RAW:
        return F.col(name)
    raise ValueError(f"match must be {CLEAN!r} or {RAW!r}")


def folder_presence(folders: DataFrame, match: str = CLEAN) -> DataFrame:
    """Customers of either tree, with a presence flag per side, ordered by customer."""
    return (
        customer_folders(folders)
        .select("tree", _match_key("name", match).alias("customer"))
        .groupBy("customer")
        .agg(
            F.max(F.col("tree") == INBOX).alias("in_inbox"),
            F.max(F.col("tree") == FILED).alias("in_filed"),
        )
        .orderBy("customer")
    )


def file_pages(facts: DataFrame) -> DataFrame:
    """Declared pages of each PDF-named file below a top-level folder: ``folder, pages, unreadable``.

    Files that do not open add 0 and count as unreadable.
    """
    return pdf_files(facts).filter(P.top_folder("path").isNotNull()).select(
        P.top_folder("path").alias("folder"),
        F.when(F.col("opens"), F.col("declared_pages")).otherwise(0).alias("pages"),
        (~F.col("opens")).alias("unreadable"),
    )


def pages_per_customer(folders: DataFrame, inbox_facts: DataFrame) -> DataFrame:
    """Declared pages, PDFs and unreadable PDFs per raw inbox customer folder (0 when empty)."""
    per_folder = (
        file_pages(inbox_facts)
        .groupBy("folder")
        .agg(
            F.sum("pages").cast("bigint").alias("pages"),
            F.count("*").alias("pdfs"),
            F.count_if(F.col("unreadable")).alias("unreadable"),
        )
    )
    top = customer_folders(folders, INBOX).select(F.col("name").alias("customer"))
    return top.join(per_folder.withColumnRenamed("folder", "customer"), "customer", "left").select(
        "customer",
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce("pdfs", F.lit(0)).cast("bigint").alias("pdfs"),
        F.coalesce("unreadable", F.lit(0)).cast("bigint").alias("unreadable"),
    )


def _side_totals(folders: DataFrame, facts: DataFrame, tree: str, match: str) -> DataFrame:
    """Pages per matched customer on one side: ``customer, pages``."""
    per_folder = file_pages(facts).groupBy("folder").agg(F.sum("pages").alias("pages"))
    top = customer_folders(folders, tree).select("name", _match_key("name", match).alias("customer"))
    return (
        top.join(per_folder, top["name"] == per_folder["folder"], "left")
        .groupBy("customer")
        .agg(F.coalesce(F.sum("pages"), F.lit(0)).cast("bigint").alias("pages"))
    )


def audit_archive(folders: DataFrame, inbox_facts: DataFrame, filed_facts: DataFrame, match: str = CLEAN) -> DataFrame:
    """Per customer: raw inbox names, presence on each side, page totals and whether they agree.

    Totals and the match flag are null unless the customer is on both sides.
    """
    presence = folder_presence(folders, match)
    raw = (
        customer_folders(folders, INBOX)
        .select(_match_key("name", match).alias("customer"), "name")
        .groupBy("customer")
        .agg(F.sort_array(F.collect_set("name")).alias("raw_names"))
    )
    inbox = _side_totals(folders, inbox_facts, INBOX, match).withColumnRenamed("pages", "inbox_pages")
    filed = _side_totals(folders, filed_facts, FILED, match).withColumnRenamed("pages", "filed_pages")
    both = F.col("in_inbox") & F.col("in_filed")
    out = presence.join(raw, "customer", "left").join(inbox, "customer", "left").join(filed, "customer", "left")
    return out.select(
        "customer",
        F.coalesce("raw_names", F.array().cast("array<string>")).alias("raw_names"),
        "in_inbox",
        "in_filed",
        F.when(both, F.col("inbox_pages")).alias("inbox_pages"),
        F.when(both, F.col("filed_pages")).alias("filed_pages"),
        F.when(both, F.col("inbox_pages") == F.col("filed_pages")).alias("pages_match"),
    )


def reconcile_pages(folders: DataFrame, inbox_facts: DataFrame, filed_facts: DataFrame, match: str = CLEAN) -> DataFrame:
    """Page totals of customers on both sides and whether they agree, ordered by customer."""
    audit = audit_archive(folders, inbox_facts, filed_facts, match)
    return (
        audit.filter(F.col("in_inbox") & F.col("in_filed"))
        .select("customer", "inbox_pages", "filed_pages", F.col("pages_match").alias("match"))
        .orderBy("customer")
    )


def missing_pages(folders: DataFrame, inbox_facts: DataFrame, filed_files: DataFrame) -> DataFrame:
    """Expected pages of each reconciled inbox PDF that have no file in the filed tree.

    Page k of a document is expected under its output name, or that name with
    ``_<digits>`` before ``.pdf``, anywhere below the customer's filed folder.
    Found names are matched with an equality join on ``(customer, name)``.
    """
    both = folder_presence(folders).filter(F.col("in_inbox") & F.col("in_filed")).select("customer")
    docs = (
        pdf_files(inbox_facts)
        .filter(F.col("opens") & P.top_folder("path").isNotNull() & (F.col("declared_pages") > 0))
        .select(
            "path",
            clean_name(P.top_folder("path"), "dir").alias("customer"),
            page_name_prefix().alias("_prefix"),
            "declared_pages",
        )
        .join(both, "customer", "left_semi")
    )
    # A declared count can be wrong by any factor, so long ones are spread over many tasks.
    first = F.explode(F.sequence(F.lit(1), "declared_pages", F.lit(PAGE_CHUNK))).alias("_first")
    chunks = docs.select("path", "customer", "_prefix", "declared_pages", first).repartition("path", "_first")
    expected = chunks.select(
        "path", "customer", "_prefix",
        F.explode(F.sequence("_first", F.least("declared_pages", F.col("_first") + (PAGE_CHUNK - 1)))).alias("page_no"),
    ).withColumn("name", page_name("_prefix", "page_no"))
    filed = filed_files.filter(P.top_folder("path").isNotNull()).select(
        clean_name(P.top_folder("path"), "dir").alias("customer"), P.file_name("path").alias("_file")
    )
    found = filed.select(
        "customer",
        F.explode(F.array_distinct(F.array("_file", F.regexp_replace("_file", r"_[0-9]+\.pdf\z", ".pdf")))).alias("name"),
    ).distinct()
    missing = expected.join(found, ["customer", "name"], "left_anti")
    return (
        missing.groupBy("path", "customer")
        .agg(F.sort_array(F.collect_list(F.col("page_no").cast("int"))).alias("missing"))
        .withColumn("n_missing", F.size("missing").cast("int"))
    )


def folder_page_rollup(folders: DataFrame, inbox_facts: DataFrame) -> DataFrame:
    """Readable PDFs and declared pages at every depth below each inbox folder.

    Each file contributes to each of its ancestor folders once, and sums are
    partially aggregated before the shuffle.
    """
    files = pdf_files(inbox_facts).filter("opens").select(
        F.explode(P.ancestors("path")).alias("path"), "declared_pages"
    )
    totals = files.groupBy("path").agg(
        F.count("*").alias("files"), F.sum("declared_pages").cast("bigint").alias("pages")
    )
    inbox = folders.filter(F.col("tree") == INBOX).select("path").distinct()
    return inbox.join(totals, "path", "left").select(
        "path",
        P.depth("path").cast("int").alias("depth"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
    )


def empty_folders(folders: DataFrame, inbox_files: DataFrame, filed_files: DataFrame) -> DataFrame:
    """Folders of either tree with no file at any depth below them."""
    used = (
        inbox_files.select(F.lit(INBOX).alias("tree"), F.explode(P.ancestors("path")).alias("path"))
        .unionByName(filed_files.select(F.lit(FILED).alias("tree"), F.explode(P.ancestors("path")).alias("path")))
        .distinct()
    )
    return folders.select("tree", "path").distinct().join(used, ["tree", "path"], "left_anti")


BACKUP = r"^page_([0-9]+)_backup\.pdf\z"
_PAGE = r"(?s)^(.*)_page_([0-9]+)(?:_([0-9]+))?\.pdf\z"


def index_filed_tree(filed_facts: DataFrame) -> DataFrame:
    """Folder, base name, page number, collision suffix and backup flag of every filed file."""
    name = P.file_name("path")
    backup = name.rlike(BACKUP)
    paged = name.rlike(_PAGE)
    page_no = F.when(backup, F.regexp_extract(name, BACKUP, 1)).when(paged, F.regexp_extract(name, _PAGE, 2))
    suffix = F.when(backup, F.lit("0")).when(
        paged, F.coalesce(F.nullif(F.regexp_extract(name, _PAGE, 3), F.lit("")), F.lit("0"))
    )
    base = F.when(backup, F.lit("")).when(paged, F.regexp_extract(name, _PAGE, 1)).otherwise(P.stem(name))
    return filed_facts.select(
        "path",
        P.parent("path").alias("out_dir"),
        name.alias("out_name"),
        base.alias("base"),
        page_no.try_cast("int").alias("page_no"),
        suffix.try_cast("int").alias("suffix"),
        backup.alias("backup"),
        F.when(F.col("opens"), F.col("declared_pages")).alias("declared_pages"),
    )


def duplicate_outputs(index: DataFrame, filed_files: DataFrame) -> DataFrame:
    """Filed pages present more than once, plain and with collision suffixes.

    ``identical_pages`` compares SHA-256 digests of the files, computed where
    they are read, so page bytes are never shuffled.
    """
    digests = filed_files.select("path", F.sha2("content", 256).alias("_digest"))
    pages = index.filter(~F.col("backup") & F.col("page_no").isNotNull()).join(digests, "path")
    return (
        pages.groupBy("out_dir", "base", "page_no")
        .agg(
            F.count("*").alias("_n"),
            F.sort_array(F.collect_list("suffix")).alias("suffixes"),
            (F.min("_digest") == F.max("_digest")).alias("identical_pages"),
        )
        .filter(F.col("_n") > 1)
        .drop("_n")
    )


_CANONICAL_PAGE = r"(?s)^(.*)page_([1-9][0-9]{0,8})\.pdf\z"


def orphan_outputs(filed_files: DataFrame, inbox_facts: DataFrame, ledger_paths: DataFrame, max_ledger_pages: int = 999) -> DataFrame:
    """Filed pages that no inbox PDF (its real pages) or ledger document (pages 1 to 999) accounts for.

    Every page name of a document is a shared prefix plus ``page_<k>.pdf``, so
    instead of listing each document's names, each filed name is split into
    prefix and page number and matched to the documents' prefixes with an
    equality join, then checked against the document's page range. A name
    also matches with one ``_<digits>`` before ``.pdf`` removed. Backup files
    are never orphans.
    """
    inbox = inbox_facts.filter(F.col("opens") & (F.col("real_pages") > 0)).select(
        output_dir().alias("out_dir"), page_name_prefix().alias("_prefix"), F.col("real_pages").alias("_last")
    )
    ledger = ledger_paths.select(
        output_dir().alias("out_dir"), page_name_prefix().alias("_prefix"), F.lit(max_ledger_pages).alias("_last")
    )
    known = inbox.unionByName(ledger).groupBy("out_dir", "_prefix").agg(F.max("_last").alias("_last"))
    name = P.file_name("path")
    files = filed_files.select("path", P.parent("path").alias("out_dir"), name.alias("_name")).filter(
        ~F.col("_name").rlike(BACKUP)
    )
    forms = files.select(
        "path",
        "out_dir",
        F.explode(F.array_distinct(F.array("_name", F.regexp_replace("_name", r"_[0-9]+\.pdf\z", ".pdf")))).alias("_form"),
    ).filter(F.col("_form").rlike(_CANONICAL_PAGE))
    forms = forms.select(
        "path",
        "out_dir",
        F.regexp_extract("_form", _CANONICAL_PAGE, 1).alias("_prefix"),
        F.regexp_extract("_form", _CANONICAL_PAGE, 2).cast("int").alias("_k"),
    )
    matched = forms.join(known, ["out_dir", "_prefix"]).filter(F.col("_k") <= F.col("_last")).select("path").distinct()
    return files.join(matched, "path", "left_anti").select("path", "out_dir")


def filed_tree_growth(filed_files: DataFrame) -> DataFrame:
    """Files and bytes entering the filed tree per UTC day of their file time, with a running total.

    The running total is a window over the per-day table, one row per day.
    """
    from pyspark.sql import Window

    daily = filed_files.groupBy(P.utc_day("modified").alias("day")).agg(
        F.count("*").alias("files"), F.sum("length").cast("bigint").alias("bytes")
    )
    running = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_files", F.sum("files").over(running).cast("bigint"))
