"""Document and page jobs: facts about each PDF, splitting, turning and merging pages.

PDF bytes are the one thing Spark's built-in functions cannot read, so these
jobs hand them to the small helpers of :mod:`scanfiler.functions.pdf`, facts in
small batches (``udf``) and pages in Arrow batches (``pandas_udf`` and
``mapInArrow``). Everything around them stays in
Spark expressions. Facts are computed once per file and carry no bytes, so
later joins, shuffles and aggregations never move document content.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfiler.functions import pdf
from scanfiler.functions.paths import is_pdf_name

FACTS = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("declared_pages", T.IntegerType()),
        T.StructField("real_pages", T.IntegerType()),
        T.StructField("rotations", T.ArrayType(T.IntegerType())),
    ]
)

PAGES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("page_count", T.IntegerType()),
        T.StructField("rotation", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)

# Output batches of page bytes are flushed at this size, so one large document
# does not build one huge Arrow batch.
_FLUSH_BYTES = 32 * 1024 * 1024


def _once(udf):
    """``udf`` marked so that the optimizer evaluates it once per row.

    The functions here are deterministic, but a filter on one field of their
    result would otherwise be pushed below the projection that computes it,
    and every document would be parsed twice: once for the filter and once
    for the other fields.
    """
    return udf.asNondeterministic()


# Plain functions get a hundred rows at a time. An Arrow batch holds thousands
# under Spark's default settings, and each Python worker all their bytes. The
# functions stand in a module of their own that loads neither pandas nor pyarrow,
# which take more memory than the documents.
pdf_facts = _once(F.udf(pdf.facts, FACTS, useArrow=False))
pdf_declared = _once(F.udf(pdf.declared_facts, FACTS, useArrow=False))

# Bytes of a document for each row it takes among those hundred.
_ROW_BYTES = 256 * 1024


def spread(files: DataFrame) -> DataFrame:
    """``files`` with empty rows after each large one, so that few large ones are near each other.

    A hundred rows in a row hold at most a hundred times ``_ROW_BYTES`` and one
    document. Only the added rows have null ``content``; a file without content
    has empty content.
    """
    content = F.coalesce("content", F.lit("").cast("binary"))
    added = F.array_repeat(F.lit(None).cast("binary"), F.floor(F.octet_length(content) / _ROW_BYTES).cast("int"))
    cols = [c for c in files.columns if c != "content"]
    return files.select(*cols, F.explode(F.concat(F.array(content), added)).alias("content"))


def opens(status: Column | str = "status") -> Column:
    """True when the page tree of the file can be reached."""
    c = F.col(status) if isinstance(status, str) else status
    return c.isin(*pdf.OPENS)


def with_facts(files: DataFrame, pages: bool = True) -> DataFrame:
    """``files`` without ``content``, plus ``status``, ``declared_pages``,
    ``real_pages``, ``rotations`` and ``opens``.

    With ``pages=False`` only the declared count is read, which is cheaper for
    large documents; ``real_pages`` and ``rotations`` are then null.
    """
    udf = pdf_facts if pages else pdf_declared
    cols = [c for c in files.columns if c != "content"]
    return (
        spread(files)
        .select(*cols, udf("content").alias("_facts"))
        .filter(F.col("_facts").isNotNull())
        .select(*cols, "_facts.*")
        .withColumn("opens", opens())
    )


def pdf_files(files: DataFrame) -> DataFrame:
    """Rows whose path ends in ``.pdf``, compared without case."""
    return files.filter(is_pdf_name("path"))


def page_rows(facts: DataFrame) -> DataFrame:
    """One row per page object of each file that opens: ``path, page_no, rotation``.

    Built from the facts alone, without page bytes.
    """
    return facts.filter(F.col("opens") & (F.col("real_pages") > 0)).select(
        "path", F.posexplode("rotations").alias("pos", "rotation")
    ).select("path", (F.col("pos") + 1).cast("int").alias("page_no"), "rotation")


# --------------------------------------------------------------------------- page bytes


def salvaged(page: pdf.Page) -> bytes | None:
    """What can be read of a damaged page, or None."""
    try:
        return pdf.write_pages([(page, None)], salvage=True)
    except (pdf.PdfError, ValueError, RecursionError):
        return None


def _split_batches(
    batches: Iterator[pa.RecordBatch], keep_content: bool = True, report_unopened: bool = False, salvage: bool = False
) -> Iterator[pa.RecordBatch]:
    out = {name: [] for name in PAGES.fieldNames()}
    size = 0

    def flush():
        nonlocal out, size
        batch = pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema(
                [
                    ("path", pa.string()),
                    ("page_no", pa.int32()),
                    ("page_count", pa.int32()),
                    ("rotation", pa.int32()),
                    ("content", pa.binary()),
                    ("error", pa.string()),
                ]
            ),
        )
        out = {name: [] for name in PAGES.fieldNames()}
        size = 0
        return batch

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, data in zip(paths, contents):
            doc = pdf.open_document(data)
            pages = None
            if doc is not None:
                try:
                    pages = doc.pages()
                except (pdf.PdfError, ValueError, RecursionError):
                    pages = None
            if pages is None:
                if report_unopened:
                    # One row without a page number names the file and why it does not open.
                    for key in ("path", "page_no", "page_count", "rotation", "content", "error"):
                        out[key].append(None)
                    out["path"][-1] = path
                    out["error"][-1] = pdf.classify(data) if doc is None else pdf.UNREADABLE
                continue
            for i, page in enumerate(pages, start=1):
                try:
                    body, error = pdf.write_pages([(page, None)]), None
                except Exception as exc:  # a page that cannot be copied becomes a row with an error
                    body, error = salvaged(page) if salvage else None, f"{type(exc).__name__}: {exc}"
                out["path"].append(path)
                out["page_no"].append(i)
                out["page_count"].append(len(pages))
                out["rotation"].append(page.rotation)
                out["content"].append(body if keep_content else None)
                out["error"].append(error)
                size += len(body or b"") if keep_content else 0
                if size >= _FLUSH_BYTES:
                    yield flush()
    if out["path"]:
        yield flush()


def split_pages(files: DataFrame, salvage: bool = False) -> DataFrame:
    """One row per page object of each file that opens, each page a one-page PDF.

    ``page_no`` counts from 1 in page-tree order; ``page_count`` is the number of
    page objects, which can differ from the declared ``/Count``; ``rotation`` is
    the page's ``/Rotate`` (0 if absent). A page that cannot be copied has null
    ``content`` and an ``error``; with ``salvage``, its content is what could be
    read of it. Files that do not open give no rows.
    """
    return files.select("path", "content").mapInArrow(lambda it: _split_batches(it, salvage=salvage), PAGES)


def check_pages(files: DataFrame, report_unopened: bool = False) -> DataFrame:
    """Like :func:`split_pages`, copying each page to prove it can be copied, but keeping no bytes.

    With ``report_unopened``, a file that does not open gives one row with a
    null ``page_no`` and its status (``empty``, ``not_pdf``, ``unreadable``) as
    ``error``, so one pass over the bytes serves both pages and open errors.
    """
    return files.select("path", "content").mapInArrow(
        lambda it: _split_batches(it, keep_content=False, report_unopened=report_unopened), PAGES
    )


def _turn_page(content: pd.Series, rotation: pd.Series) -> pd.Series:
    """The one-page PDF with its page's ``/Rotate`` set to ``rotation``; null if that fails."""

    def turned(body, angle):
        try:
            return None if body is None or pd.isna(angle) else pdf.set_rotation(body, int(angle))
        except (pdf.PdfError, ValueError, RecursionError):
            return None

    return pd.Series([turned(b, r) for b, r in zip(content, rotation)], dtype=object)


def merge_pages(pages: DataFrame, group: str = "path", order: str = "page_no") -> DataFrame:
    """One PDF per ``group``, made of its pages in ``order``.

    Each page keeps its content and ``/Rotate``. One group becomes one output
    row, so a group is at most one document's worth of pages.
    """

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(order, kind="stable")
        body = pdf.merge(list(frame["content"]))
        return pd.DataFrame({group: [frame[group].iloc[0]], "pages": [len(frame)], "content": [body]})

    return (
        pages.filter(F.col("content").isNotNull())
        .select(group, order, "content")
        .groupBy(group)
        .applyInPandas(merge, f"{group} string, pages int, content binary")
    )


def _first_page_facts(content: pd.Series) -> pd.DataFrame:
    """Declared ``/Count`` and the first page's ``/Rotate`` of each file (nulls if it does not open)."""
    declared, rotation = [], []
    for b in content:
        d = pdf.describe(b)
        ok = d["status"] in pdf.OPENS
        declared.append(d["declared_pages"] if ok else None)
        rotation.append(d["rotations"][0] if ok and d["rotations"] else None)
    return pd.DataFrame({"declared_pages": pd.array(declared, dtype="Int32"), "rotation": pd.array(rotation, dtype="Int32")})


turn_page = _once(F.pandas_udf(_turn_page, T.BinaryType()))
first_page_facts = _once(
    F.pandas_udf(
        _first_page_facts,
        T.StructType([T.StructField("declared_pages", T.IntegerType()), T.StructField("rotation", T.IntegerType())]),
    )
)
