"""Carrying out a filing plan: every page split off, turned and written under its name.

Each document is joined with its own part of the plan and then opened once: its
pages are copied and turned in the same pass, so document bytes are shuffled at
most once. The page table that results says what really happened to each page.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfiler.functions import pdf
from scanfiler.operators.documents import pdf_files, salvaged
from scanfiler.sources.folders import complete_batches
from scanfiler.sources.pagefiles import write_files

FILED, FAILED = "filed", "failed"
PLAN_COLUMNS = ["path", "page_no", "out_dir", "out_name", "angle", "rotation", "outcome"]
PLANNED = "page_no int, out_dir string, out_name string, angle int, rotation int, outcome string"
PAGES = f"path string, {PLANNED}, error string, content binary"

# The longest file or folder name that common file systems take, in bytes.
MAX_NAME = 255

# Written pages are handed on once they add up to so many bytes.
FLUSH_BYTES = 32 * 1024 * 1024


def _page(pages: list, planned: dict) -> tuple[bytes | None, str | None]:
    """The planned page as a PDF of its own, turned; or as it was, with what went wrong."""
    if planned["page_no"] > len(pages):
        return None, "the page is missing from its document"
    page, error = pages[planned["page_no"] - 1], None
    if max(len(planned[name].encode()) for name in ("out_name", "out_dir")) > MAX_NAME:
        error = f"the file name is longer than {MAX_NAME} bytes"
    else:
        try:
            body = pdf.write_pages([(page, planned["rotation"] if planned["angle"] else None)])
            if planned["outcome"] == FILED:
                return body, None
            error = "the page could not be copied when it was planned"
        except Exception as exc:  # a page that cannot be copied or turned becomes a row with an error
            error = f"{type(exc).__name__}: {exc}"
    return salvaged(page), error


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("path", pa.string()), ("page_no", pa.int32()), ("out_dir", pa.string()), ("out_name", pa.string()), ("angle", pa.int32())]
        + [("rotation", pa.int32()), ("outcome", pa.string()), ("error", pa.string()), ("content", pa.binary())]
    )
    rows, held = [], 0
    for batch in batches:
        for path, content, plan in zip(*(batch[c].to_pylist() for c in ("path", "content", "plan")), strict=True):
            document = pdf.open_document(content)
            try:
                pages = document.pages() if document else []
            except (pdf.PdfError, ValueError, RecursionError):
                pages = []
            for planned in plan:
                body, error = _page(pages, planned)
                if error:
                    # A failed page keeps its own rotation.
                    own = planned["rotation"] - (planned["angle"] if planned["outcome"] == FILED else 0)
                    planned = planned | {"outcome": FAILED, "rotation": own % 360}
                rows.append(planned | {"path": path, "error": error, "content": body})
                held += len(body or b"")
                if held >= FLUSH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_page_table(spark: SparkSession, *tables: str) -> DataFrame:
    """Pages of one or more batches' page tables, filed ones turned and failed ones as they were, with ``error``."""
    # The folder is a column of its own, as it can be too long to name a partition.
    reader = spark.read.schema(PAGES.replace("out_dir", "folder")).option("basePath", tables[0].rpartition("/")[0])
    pages = reader.parquet(*tables)
    return pages.drop("out_dir").withColumnRenamed("folder", "out_dir").select(*PLAN_COLUMNS, "error", "content")


def filed_pages(spark: SparkSession, run) -> DataFrame:
    """What happened to every page in all batches of a run so far."""
    tables = [f"{run.pages_root}/batch_id={batch}" for batch in complete_batches(spark, run.pages_root)]
    return (read_page_table(spark, *tables) if tables else spark.createDataFrame([], PAGES)).select(*PLAN_COLUMNS)


def carry_out(spark: SparkSession, inbox_files: DataFrame, plan: DataFrame, run, batch_id: int) -> DataFrame:
    """File the pages of a plan; return its rows with what happened, and ``error``.

    All pages go to the batch's page table, partitioned by ``out_dir``. The filed
    and the failed ones are written from there as files, never over an existing
    one. A page fails if it can't be copied or turned, or if its name is too long
    for a file; it then keeps its bytes and its rotation.
    """
    per_document = plan.groupBy("path").agg(F.collect_list(F.struct(*PLAN_COLUMNS[1:])).alias("plan"))
    documents = per_document.join(pdf_files(inbox_files).select("path", "content"), "path", "left")
    pages = documents.select("path", "content", "plan").mapInArrow(_written, PAGES)
    # A name too long for a folder can't name a partition either.
    fits = F.octet_length("folder") <= MAX_NAME - len("out_dir=")
    table = f"{run.pages_root.rstrip('/')}/batch_id={batch_id}"
    dealt = pages.withColumnRenamed("out_dir", "folder").withColumn("out_dir", F.when(fits, F.col("folder")).otherwise(F.sha2("folder", 256)))
    dealt.write.mode("overwrite").partitionBy("out_dir").parquet(table)
    stored = read_page_table(spark, table)
    too_long = (F.octet_length("out_name") > MAX_NAME) | (F.octet_length("out_dir") > MAX_NAME)
    writable = stored.filter(F.col("content").isNotNull() & ~too_long)
    write_files(writable.filter(F.col("outcome") == FILED), run.filed_root)
    write_files(writable.filter(F.col("outcome") == FAILED), run.quarantine_root)
    return stored.select(*PLAN_COLUMNS, "error")
