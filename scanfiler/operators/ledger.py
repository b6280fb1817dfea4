"""The ledger of finished documents: what is done, pending, repeated or gone.

Ledger paths are compared after dropping one trailing carriage return, which
some writers leave behind; nothing else about a path is changed, so case and
white space still matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanfiler.functions import paths as P
from scanfiler.operators.documents import pdf_files


def ledger_path(path: str = "path") -> F.Column:
    return F.regexp_replace(F.col(path), r"\r\z", "")


def normalized(ledger: DataFrame) -> DataFrame:
    """The ledger with trailing carriage returns dropped from its paths."""
    return ledger.withColumn("path", ledger_path())


def ledger_paths(ledger: DataFrame) -> DataFrame:
    """Distinct finished paths."""
    return normalized(ledger).select("path").distinct()


def update_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger read back as a set: each path's latest status and batch, first record time and row count."""
    latest = F.struct("recorded_at", "batch_id")
    return (
        normalized(ledger)
        .groupBy("path")
        .agg(
            F.max_by(F.struct("status", "batch_id"), latest).alias("_last"),
            F.min("recorded_at").alias("first_recorded_at"),
            F.count("*").alias("records"),
        )
        .select("path", "_last.status", "_last.batch_id", "first_recorded_at", "records")
    )


def skip_processed(inbox_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Inbox PDFs whose path is not in the ledger: ``path, modified, length``.

    An anti join on paths only; document bytes are not read.
    """
    return (
        pdf_files(inbox_files)
        .select("path", "modified", "length")
        .join(ledger_paths(ledger), "path", "left_anti")
    )


def pending_backlog(inbox_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Inbox PDFs still waiting, with their customer folder (null at the root)."""
    return skip_processed(inbox_files, ledger).select(
        "path", P.top_folder("path").alias("customer"), "modified", "length"
    )


def progress_summary(inbox_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Done documents out of all known ones (ledger plus inbox PDFs), and the percentage."""
    known = (
        ledger_paths(ledger)
        .select("path", F.lit(True).alias("done"))
        .unionByName(pdf_files(inbox_files).select("path", F.lit(False).alias("done")))
        .groupBy("path")
        .agg(F.max("done").alias("done"))
    )
    return known.agg(F.count_if(F.col("done")).alias("done"), F.count("*").alias("total")).select(
        "done",
        "total",
        F.when(F.col("total") > 0, F.col("done") * 100.0 / F.col("total")).otherwise(F.lit(0.0)).alias("percent"),
    )


def progress_by_batch(ledger: DataFrame) -> DataFrame:
    """Documents first finished in each batch, records per batch and the running total.

    The running total is a window over the per-batch table, one row per batch.
    """
    rows = normalized(ledger)
    firsts = rows.groupBy("path").agg(F.min("batch_id").alias("batch_id")).groupBy("batch_id").agg(
        F.count("*").alias("new_docs")
    )
    batches = rows.groupBy("batch_id").agg(F.count("*").alias("records"), F.max("recorded_at").alias("finished_at"))
    running = Window.partitionBy(F.lit(0)).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    out = batches.join(firsts, "batch_id", "left").withColumn("new_docs", F.coalesce("new_docs", F.lit(0)).cast("bigint"))
    return out.select(
        "batch_id", "new_docs", "records", F.sum("new_docs").over(running).cast("bigint").alias("cumulative_docs"), "finished_at"
    )


def reprocessed_documents(ledger: DataFrame) -> DataFrame:
    """Paths recorded in two or more batches, with their batches and statuses."""
    return (
        normalized(ledger)
        .groupBy("path")
        .agg(
            F.sort_array(F.collect_set("batch_id")).alias("batches"),
            F.sort_array(F.collect_set("status")).alias("statuses"),
        )
        .filter(F.size("batches") >= 2)
    )


def ledger_orphans(ledger: DataFrame, inbox_files: DataFrame) -> DataFrame:
    """Each ledger path, whether its source is still in the inbox, and its latest status."""
    inbox = inbox_files.select("path", F.lit(True).alias("in_inbox"))
    return (
        update_ledger(ledger)
        .select("path", "status")
        .join(inbox, "path", "left")
        .select("path", F.coalesce("in_inbox", F.lit(False)).alias("in_inbox"), "status")
    )


def customer_last_activity(customer_folders: DataFrame, inbox_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per inbox customer folder: newest file, newest finished document and pending PDFs."""
    files = inbox_files.filter(P.top_folder("path").isNotNull()).groupBy(P.top_folder("path").alias("customer")).agg(
        F.max("modified").alias("last_modified")
    )
    done = ledger.filter(P.top_folder("path").isNotNull()).groupBy(P.top_folder("path").alias("customer")).agg(
        F.max("recorded_at").alias("last_done")
    )
    pending = (
        pending_backlog(inbox_files, ledger)
        .filter(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(F.count("*").alias("pending"))
    )
    top = customer_folders.select(F.col("name").alias("customer")).distinct()
    return (
        top.join(files, "customer", "left")
        .join(done, "customer", "left")
        .join(pending, "customer", "left")
        .select("customer", "last_modified", "last_done", F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"))
    )
