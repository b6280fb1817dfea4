"""Repairing the filed tree: lost pages filed again, and whole documents put back together."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfiler.functions import paths as P
from scanfiler.functions import pdf
from scanfiler.operators.audit import BACKUP, index_filed_tree
from scanfiler.operators.documents import check_pages, pdf_files, with_facts
from scanfiler.operators.ledger import ledger_paths
from scanfiler.operators.naming import output_dir, page_name, page_name_prefix
from scanfiler.plans.archive import ArchiveRun, plan_pages
from scanfiler.plans.pages import MAX_NAME, PLAN_COLUMNS, carry_out
from scanfiler.session import materialize
from scanfiler.sources.errors import append_errors, page_errors
from scanfiler.sources.pagefiles import write_files

SUFFIXED = r"_[0-9]+\.pdf\z"


def names_held(filed_files: DataFrame) -> DataFrame:
    """How many filed files hold each name: ``out_dir, name, held``.

    A file holds its own name and the one without a ``_<digits>`` before
    ``.pdf``. Backups hold none.
    """
    files = filed_files.select(P.parent("path").alias("out_dir"), P.file_name("path").alias("file")).where(~F.col("file").rlike(BACKUP))
    names = F.array_distinct(F.array("file", F.regexp_replace("file", SUFFIXED, ".pdf")))
    return files.select("out_dir", F.explode(names).alias("name")).groupBy("out_dir", "name").agg(F.count("*").alias("held"))


def lost_pages(inbox_files: DataFrame, ledger: DataFrame, filed_files: DataFrame) -> DataFrame:
    """Pages of recorded documents that too few filed files hold: ``path, page_no, rotation, error``.

    Where a name is asked for by more pages than files hold it, all those pages
    are lost, as the name doesn't tell whose file is missing.
    """
    recorded = pdf_files(inbox_files).select("path", "content").join(ledger_paths(ledger), "path", "left_semi")
    pages = materialize(
        check_pages(recorded).select("path", "page_no", "rotation", "error", output_dir().alias("out_dir"), page_name(page_name_prefix(), "page_no").alias("name"))
    )
    asked = pages.groupBy("out_dir", "name").agg(F.count("*").alias("asked"))
    short = asked.join(names_held(filed_files), ["out_dir", "name"], "left").where(F.col("asked") > F.coalesce("held", F.lit(0)))
    return pages.join(short.select("out_dir", "name"), ["out_dir", "name"], "left_semi").select("path", "page_no", "rotation", "error")


def refile_missing_pages(
    spark: SparkSession, inbox_files: DataFrame, ledger: DataFrame, trials: DataFrame, filed_files: DataFrame, run: ArchiveRun
) -> DataFrame:
    """File every lost page of the recorded documents again, and only these; return what happened to each.

    They get new names among all names of the filed tree, so nothing is
    overwritten. The ledger stays as it is. With the new files added to
    ``filed_files``, another run finds nothing to do.
    """
    lost = materialize(lost_pages(inbox_files, ledger, filed_files))
    occupied = filed_files.select(P.parent("path").alias("out_dir"), P.file_name("path").alias("name"))
    own_trials = trials.join(lost.select("path").distinct(), "path", "left_semi")
    plan = materialize(plan_pages(lost, own_trials, occupied))
    outcome = carry_out(spark, inbox_files, plan, run, 0)
    append_errors(page_errors(outcome), run.errors_root)
    return outcome.select(*PLAN_COLUMNS)


def document_pages(filed_files: DataFrame) -> DataFrame:
    """The usable pages of the filed tree: ``path, out_dir, base, page_no, digest``. Their bytes are read where they lie."""
    facts = materialize(with_facts(filed_files.select("path", "content", F.sha2("content", 256).alias("digest")), pages=False))
    index = index_filed_tree(facts).where("NOT backup AND page_no >= 1 AND declared_pages IS NOT NULL")
    return index.select("path", "out_dir", "base", "page_no").join(facts.select("path", "digest"), "path")


def restore_documents(filed_files: DataFrame) -> DataFrame:
    """Whole documents put back together from their single pages.

    ``(out_dir, base, status, pages, missing, content)``: ``conflict`` if files with
    different bytes claim the same page, as pages of different documents can't be
    told apart; ``gaps`` if a page before the last one is missing; else ``whole``.
    Equal copies of a page count once.

    What to do is decided on digests. Only then do the bytes of one file for each
    page move to their document; those of conflicts stay where they are.
    """
    pages = materialize(document_pages(filed_files))
    single = pages.groupBy("out_dir", "base", "page_no").agg(F.min("path").alias("path"), (F.min("digest") != F.max("digest")).alias("differ"))
    documents = single.groupBy("out_dir", "base").agg(F.count("*").cast("int").alias("pages"), F.max("page_no").alias("last"), F.bool_or("differ").alias("conflict"))
    status = F.when(F.col("conflict"), "conflict").when(F.col("last") > F.col("pages"), "gaps").otherwise("whole")
    documents = materialize(documents.select("out_dir", "base", status.alias("status"), "pages", (F.col("last") - F.col("pages")).cast("int").alias("missing")))

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        pages = [(page, None) for content in frame.sort_values("page_no")["content"] for page in pdf.Document(content).pages()]
        return frame[["out_dir", "base"]].head(1).assign(content=[pdf.write_pages(pages, salvage=True)])

    wanted = single.join(documents.where("status != 'conflict'"), ["out_dir", "base"]).select("path", "out_dir", "base", "page_no")
    merged = filed_files.select("path", "content").join(wanted, "path").groupBy("out_dir", "base").applyInPandas(merge, "out_dir string, base string, content binary")
    return documents.join(merged, ["out_dir", "base"], "left").select("out_dir", "base", "status", "pages", "missing", "content")


def short_name(name: Column, ending: str = "") -> Column:
    """``name`` and ``ending``, as a file system takes them.

    Of a name that is too long, the first 40 characters stay, followed by the
    digest of the whole name, so that different names stay different.
    """
    short = F.concat(F.left(name, F.lit(40)), F.lit("_"), F.sha2(name, 256))
    return F.concat(F.when(F.octet_length(name) > MAX_NAME - len(ending), short).otherwise(name), F.lit(ending))


def write_documents(restored: DataFrame, root: str) -> None:
    """Write each restored document as one PDF below ``root``, named after its pages.

    Names of files and folders that are too long are shortened by :func:`short_name`.
    """
    folder = F.array_join(F.transform(F.split("out_dir", "/"), lambda name: short_name(name)), "/")
    files = restored.where("content IS NOT NULL").select(folder.alias("out_dir"), short_name(F.col("base"), ".pdf").alias("out_name"), "content")
    write_files(files, root)
