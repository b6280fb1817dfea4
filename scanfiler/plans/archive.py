"""The filing pipeline: every page of each unrecorded inbox PDF, upright, under a unique clean name.

:func:`process_archive` is the plan as a table, one row per page: where the
page goes, which angle turns it upright, and whether it can be filed.
:func:`file_archive` carries the plan out: it stores the plan first, writes the
filed pages and the quarantined ones, then records finished documents in the
ledger and appends an error log. Storing the plan before writing makes a rerun
after a stop reuse the same names, and the page writer never overwrites, so
no page is written twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfiler.functions import paths as P
from scanfiler.operators.documents import check_pages, pdf_files, with_facts
from scanfiler.operators.ledger import ledger_paths
from scanfiler.operators.naming import filed_names, output_dir, page_name, page_name_prefix, resolve_collisions
from scanfiler.operators.orientation import resolve_orientation
from scanfiler.plans.pages import FAILED, FILED, PLAN_COLUMNS, carry_out
from scanfiler.session import materialize
from scanfiler.sources import errors as error_log
from scanfiler.sources.folders import complete_batches, exists, is_complete
from scanfiler.sources.ledger import Ledger
from scanfiler.sources.pagefiles import write_files



def candidates(inbox_files: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Inbox PDFs not yet in the ledger (all of them when ``ledger`` is None, as after a reset)."""
    pdfs = pdf_files(inbox_files)
    if ledger is None:
        return pdfs
    return pdfs.join(ledger_paths(ledger), "path", "left_anti")


def plan_pages(pages: DataFrame, trials: DataFrame, occupied: DataFrame) -> DataFrame:
    """The filing plan for page rows ``path, page_no, rotation, error``."""
    named = pages.select(
        "path",
        "page_no",
        "rotation",
        "error",
        output_dir().alias("out_dir"),
        page_name(page_name_prefix(), "page_no").alias("name"),
    )
    unique = resolve_collisions(named, occupied)
    angles = resolve_orientation(trials).select("path", "page_no", "angle")
    planned = unique.join(angles, ["path", "page_no"], "left").withColumn("angle", F.coalesce("angle", F.lit(0)))
    ok = F.col("error").isNull()
    return planned.select(
        "path",
        "page_no",
        "out_dir",
        "out_name",
        F.col("angle").cast("int").alias("angle"),
        F.when(ok, F.pmod(F.col("rotation") + F.col("angle"), F.lit(360))).otherwise(F.col("rotation")).cast("int").alias("rotation"),
        F.when(ok, F.lit(FILED)).otherwise(F.lit(FAILED)).alias("outcome"),
    )


def process_archive(inbox_files: DataFrame, ledger: DataFrame | None, trials: DataFrame, filed_files: DataFrame) -> DataFrame:
    """One row per page of every candidate that opens: ``path, page_no, out_dir, out_name, angle, rotation, outcome``.

    Each page is copied once to prove it can be filed (the copy is dropped),
    so only page numbers, names and angles travel through the joins.
    """
    pages = check_pages(candidates(inbox_files, ledger).select("path", "content"))
    return plan_pages(pages, trials, filed_names(filed_files))


def quarantine_pages(plan: DataFrame) -> DataFrame:
    """Failed pages under their assigned names, with their original ``/Rotate``.

    The plan keeps a failed page's rotation as it was, so no bytes are read.
    """
    return plan.filter(F.col("outcome") == FAILED).select(
        "path", "page_no", "out_dir", "out_name", F.col("rotation").cast("int")
    )


def document_outcomes(inbox_files: DataFrame, ledger: DataFrame | None, plan: DataFrame) -> DataFrame:
    """Per candidate: pages, failed pages, status (done, partial, failed) and whether the source may go.

    A candidate with no page in the plan did not open (or has no pages) and
    is ``failed``; only paths are read, never document bytes.
    """
    docs = candidates(inbox_files, ledger).select("path")
    per_doc = plan.groupBy("path").agg(
        F.count("*").alias("pages"), F.count_if(F.col("outcome") == FAILED).alias("failed")
    )
    out = docs.join(per_doc, "path", "left").select(
        "path",
        F.coalesce("pages", F.lit(0)).cast("int").alias("pages"),
        F.coalesce("failed", F.lit(0)).cast("int").alias("failed"),
    )
    status = F.when(F.col("pages") == 0, "failed").when(F.col("failed") > 0, "partial").otherwise("done")
    return out.select("path", status.alias("status"), "pages", "failed", (status == "done").alias("removable"))


# --------------------------------------------------------------------------- running it


@dataclass
class ArchiveRun:
    """Where a run keeps its state; all folders must be shared by the cluster."""

    filed_root: str
    quarantine_root: str
    ledger_root: str
    plans_root: str
    errors_root: str
    pages_root: str
    names_root: str


def run_under(base: str) -> ArchiveRun:
    """A run keeping all of its state in subfolders of ``base``."""
    base = base.rstrip("/")
    return ArchiveRun(
        filed_root=f"{base}/filed",
        quarantine_root=f"{base}/quarantine",
        ledger_root=f"{base}/ledger",
        plans_root=f"{base}/plans",
        errors_root=f"{base}/errors",
        pages_root=f"{base}/pages",
        names_root=f"{base}/names",
    )


# Names given out are stored on so many shelves, by their folder.
SHELVES = 1024


def shelf(out_dir: str = "out_dir") -> F.Column:
    return F.pmod(F.xxhash64(out_dir), F.lit(SHELVES)).cast("int")


def _store_names(plan: DataFrame, run: ArchiveRun, batch_id: int) -> None:
    """Keep the names that a batch gives out; repeating it replaces them."""
    names = plan.filter(F.col("outcome") == FILED).select("out_dir", F.col("out_name").alias("name"), shelf().alias("shelf"), F.lit(batch_id).alias("batch_id"))
    names = names.repartition("shelf")
    names.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("shelf", "batch_id").parquet(run.names_root)


def names_given(spark: SparkSession, run: ArchiveRun, documents: DataFrame, batch_id: int) -> DataFrame:
    """``out_dir, name`` given out by other batches of the run on the shelves that the ``documents`` go to.

    Only these shelves are listed and read, however much was filed before. There
    are at most ``SHELVES`` numbers to collect.
    """
    wanted = sorted(r["shelf"] for r in documents.select(output_dir().alias("out_dir")).select(shelf().alias("shelf")).distinct().collect())
    folders = [f"{run.names_root}/shelf={n}" for n in wanted if exists(spark, f"{run.names_root}/shelf={n}")]
    if not folders:
        return spark.createDataFrame([], "out_dir string, name string")
    names = spark.read.schema("out_dir string, name string, batch_id long").option("basePath", run.names_root).parquet(*folders)
    return names.filter(F.col("batch_id") != batch_id).select("out_dir", "name")


def _stored_plan(spark: SparkSession, run: ArchiveRun, batch_id: int) -> DataFrame | None:
    path = f"{run.plans_root.rstrip('/')}/batch_id={batch_id}"
    return spark.read.parquet(path) if is_complete(spark, path) else None


def _next_batch(spark: SparkSession, run: ArchiveRun, ledger: Ledger, base_ledger: DataFrame | None) -> int:
    """The batch to work on: the last planned one if it was never recorded, else a new one.

    A run without new documents plans and records an empty batch, so its number
    is not given out again.
    """
    planned = complete_batches(spark, run.plans_root)
    if planned and not is_complete(spark, f"{run.ledger_root}/batch_id={planned[-1]}"):
        return planned[-1]
    return max([ledger.next_batch_id(base_ledger), *(n + 1 for n in planned[-1:])])


def file_archive(
    spark: SparkSession,
    inbox_files: DataFrame,
    trials: DataFrame,
    filed_files: DataFrame,
    run: ArchiveRun,
    base_ledger: DataFrame | None = None,
    reset: bool = False,
    batch_id: int | None = None,
) -> tuple[int, DataFrame]:
    """File every unrecorded inbox PDF; return the batch id and its stored plan.

    In order: one pass over the candidates' bytes finds their pages (and the
    files that do not open); the plan is stored and carried out
    (:func:`carry_out`); ``ok`` and ``partial`` documents are recorded in the
    ledger; and open and page errors are appended to the error log.

    ``base_ledger`` holds ledger rows recorded elsewhere (it is ignored, like
    the run's own ledger, when ``reset`` is set). The plan of a batch is stored
    before any page is written; when a stored plan has no ledger rows yet, an
    earlier run stopped half way and its plan is reused as it is. A caller
    that numbers its own batches (a stream) passes ``batch_id``; a replayed
    batch then finds its plan and writes nothing twice.
    """
    ledger = Ledger(spark, run.ledger_root)
    recorded = ledger.read()
    known = recorded if base_ledger is None else recorded.unionByName(base_ledger)
    if batch_id is None:
        batch_id = _next_batch(spark, run, ledger, base_ledger)
    else:
        known = known.filter(F.col("batch_id") != batch_id)
    todo = candidates(inbox_files, None if reset else known).select("path", "content")
    plan = _stored_plan(spark, run, batch_id)
    unopened = None
    if plan is None:
        occupied = filed_names(filed_files).unionByName(names_given(spark, run, todo, batch_id))
        checked = materialize(check_pages(todo, report_unopened=True))
        # Only this batch's trials are summed up, however many the archive has.
        own_trials = trials.join(checked.select("path").distinct(), "path", "left_semi")
        plan = plan_pages(checked.filter(F.col("page_no").isNotNull()), own_trials, occupied)
        plan.write.mode("overwrite").parquet(f"{run.plans_root.rstrip('/')}/batch_id={batch_id}")
        plan = _stored_plan(spark, run, batch_id)
        if plan.count() != checked.filter(F.col("page_no").isNotNull()).count():
            raise RuntimeError(f"the plan of batch {batch_id} does not have every page; nothing was filed")
        unopened = checked.filter(F.col("page_no").isNull()).select("path", F.col("error").alias("status"))

    _store_names(plan, run, batch_id)
    plan = carry_out(spark, inbox_files, plan, run, batch_id)

    outcomes = document_outcomes(inbox_files, None if reset else known, plan)
    finished = outcomes.filter(F.col("status") != "failed").select(
        "path", F.when(F.col("status") == "done", "ok").otherwise("partial").alias("status")
    )
    if not is_complete(spark, f"{run.ledger_root}/batch_id={batch_id}"):
        ledger.append(finished, batch_id)
    if unopened is None:  # a replayed batch, whose plan was stored by an earlier attempt
        unopened = with_facts(todo, pages=False).filter(~F.col("opens")).select("path", "status")
    opening = error_log.open_errors(unopened.withColumn("opens", F.lit(False)))
    error_log.append_errors(opening.unionByName(error_log.page_errors(plan)), run.errors_root)
    return batch_id, plan.select(*PLAN_COLUMNS)


def outcomes_by_customer(outcomes: DataFrame) -> DataFrame:
    """Documents per customer folder and how they ended; null stands for those at the root."""
    counts = [F.count_if(F.col("status") == status).alias(status) for status in ("done", "partial", "failed")]
    return outcomes.groupBy(P.top_folder("path").alias("customer")).agg(
        F.count("*").alias("documents"), *counts, F.sum("failed").cast("bigint").alias("failed_pages")
    )
