"""Runnable jobs over an archive: each takes a Spark session and the archive's folder.

Every job reads the archive's tables (see :mod:`scanfiler.sources.tables`) and
returns a DataFrame; nothing is collected. Jobs that write files (pages, the
ledger, merged samples) write under a fresh folder in the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfiler.functions import paths as P
from scanfiler.operators import audit, documents, events, inventory, ledger, naming, orientation, page_images, page_text, readiness, sampling
from scanfiler.operators.documents import pdf_files, with_facts
from scanfiler.plans import archive as filing
from scanfiler.plans import renames, repairs, samples
from scanfiler.sources import errors as error_log
from scanfiler.sources.tables import Archive
from scanfiler.sources.trees import read_tree

# Seed of the sampling jobs when none is given.
DEFAULT_SEED = 42


def _folder(spark: SparkSession, given: str | None, purpose: str) -> str:
    """``given``, or a new folder under the session's shared checkpoint folder."""
    from scanfiler.session import work_dir

    return given or work_dir(spark, purpose)


def _log_warnings(spark: SparkSession, facts: DataFrame, log_root: str | None, purpose: str) -> str:
    """Append a warning per PDF-named file of ``facts`` that does not open; return the log folder."""
    root = _folder(spark, log_root, purpose)
    error_log.append_errors(error_log.open_errors(pdf_files(facts), level="warning"), root)
    return root


def _inbox_facts(a: Archive, pages: bool = True) -> DataFrame:
    return with_facts(pdf_files(a.inbox_files).select("path", "modified", "length", "content"), pages=pages)


def _filed_facts(a: Archive) -> DataFrame:
    return with_facts(a.filed_files.select("path", "content"), pages=False)


# ----------------------------------------------------------------- listings and names


def list_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every file and folder of the inbox tree."""
    return inventory.list_entries(Archive(spark, root))


def filter_pdfs(spark: SparkSession, root: str) -> DataFrame:
    """Inbox entries that are files named ``.pdf`` in any case."""
    return inventory.filter_pdfs(inventory.list_entries(Archive(spark, root)))


def parse_paths(spark: SparkSession, root: str) -> DataFrame:
    """Customer folder, subfolders and base name of every inbox file."""
    files = Archive(spark, root).inbox_files
    return files.select(
        "path",
        P.customer("path").alias("customer"),
        P.subfolders("path").alias("subfolders"),
        P.stem(P.file_name("path")).alias("base"),
    )


def clean_names(spark: SparkSession, root: str) -> DataFrame:
    """Every inbox file and folder name cleaned by the nine rules."""
    return inventory.clean_names(inventory.list_entries(Archive(spark, root)))


def invalid_names(spark: SparkSession, root: str) -> DataFrame:
    """Inbox entries whose clean name is empty or only an extension."""
    return inventory.invalid_names(inventory.clean_names(inventory.list_entries(Archive(spark, root))))


def shared_output_folders(spark: SparkSession, root: str) -> DataFrame:
    """Inbox customer folders whose cleaned names coincide."""
    return naming.shared_output_folders(audit.customer_folders(Archive(spark, root).folders, inventory.INBOX))


def name_pages(spark: SparkSession, root: str) -> DataFrame:
    """Output folder and flattened clean name of every page, before collisions."""
    return naming.name_pages(_inbox_facts(Archive(spark, root)))


def colliding_names(spark: SparkSession, root: str) -> DataFrame:
    """Output names requested by more than one page."""
    return naming.colliding_names(naming.name_pages(_inbox_facts(Archive(spark, root))))


def resolve_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Unique output names per folder, with ``_1``, ``_2``, ... suffixes."""
    a = Archive(spark, root)
    return naming.resolve_collisions(naming.name_pages(_inbox_facts(a)), naming.filed_names(a.filed_files))


def long_paths(spark: SparkSession, root: str) -> DataFrame:
    """Source and planned output paths over 260 characters."""
    a = Archive(spark, root)
    return naming.long_paths(a.inbox_files, naming.name_pages(_inbox_facts(a)))


def plan_renames(spark: SparkSession, root: str) -> DataFrame:
    """Clean, collision-free new paths for the whole inbox tree (a dry run: nothing is renamed)."""
    return naming.plan_renames(inventory.list_entries(Archive(spark, root)))


def apply_renames(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the inbox tree under its clean names to ``out_root`` and list every entry of it with its old path."""
    target = _folder(spark, out_root, "renamed-inbox")
    renames.apply_renames(Archive(spark, root), target)
    return renames.tree_entries(spark, target)


# ----------------------------------------------------------------- files and documents


def scan_files(spark: SparkSession, root: str, report_root: str | None = None) -> DataFrame:
    """Every inbox PDF with its bytes, hidden and empty ones included.

    The PDFs a plain file reader would skip (empty, or hidden by a leading
    ``_`` or ``.``) are appended, with the time of this run, to the report
    at ``report_root``.
    """
    files = Archive(spark, root).inbox_files
    report = _folder(spark, report_root, "skipped-files")
    at = F.lit(error_log.now()).cast("timestamp").alias("reported_at")
    inventory.unlisted_files(files).select(at, "*").write.mode("append").parquet(report)
    return inventory.scan_files(files)


def unlisted_files(spark: SparkSession, root: str) -> DataFrame:
    """PDFs a plain file reader would skip."""
    return inventory.unlisted_files(Archive(spark, root).inbox_files)


def file_type_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes by extension."""
    return inventory.file_type_inventory(Archive(spark, root).inbox_files)


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Inbox files with identical bytes."""
    return inventory.duplicate_documents(Archive(spark, root).inbox_files)


def count_pages(spark: SparkSession, root: str, log_root: str | None = None) -> DataFrame:
    """Declared page count of each inbox PDF; null and unreadable when it does not open.

    A warning per unreadable file is appended to the log at ``log_root``.
    """
    facts = _inbox_facts(Archive(spark, root), pages=False).checkpoint()
    _log_warnings(spark, facts, log_root, "count-pages-log")
    return facts.select(
        "path", F.when(F.col("opens"), F.col("declared_pages")).alias("declared_pages"), F.col("opens").alias("readable")
    )


def declared_vs_actual_pages(spark: SparkSession, root: str) -> DataFrame:
    """PDFs whose declared ``/Count`` differs from their page objects."""
    facts = _inbox_facts(Archive(spark, root))
    return facts.filter(F.col("opens") & (F.col("declared_pages") != F.col("real_pages"))).select(
        "path", "declared_pages", "real_pages", (F.col("declared_pages") - F.col("real_pages")).alias("difference")
    )


def validate_inbox(spark: SparkSession, root: str, quarantine_root: str | None = None) -> DataFrame:
    """Every inbox file classified as usable or bad, with the reason.

    The files that are not ``ok`` are appended with their status and the
    time of this run to the quarantine table at ``quarantine_root``.
    """
    facts = with_facts(Archive(spark, root).inbox_files.select("path", "length", "content")).checkpoint()
    status = (
        F.when(~P.is_pdf_name("path"), "not_pdf_name")
        .when((F.col("length") == 0) | (F.col("status") == "empty"), "empty")
        .otherwise(F.col("status"))
    )
    counted = status.isin("ok", "count_mismatch")
    result = facts.select(
        "path",
        status.alias("status"),
        "length",
        F.when(counted, F.col("declared_pages")).alias("declared_pages"),
        F.when(counted, F.col("real_pages")).alias("real_pages"),
    )
    quarantine = _folder(spark, quarantine_root, "inbox-quarantine")
    at = F.lit(error_log.now()).cast("timestamp").alias("quarantined_at")
    bad = result.filter(F.col("status") != "ok").select(at, "path", F.col("status").alias("reason"), "length")
    bad.write.mode("append").parquet(quarantine)
    return result


def largest_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 readable PDFs with the most declared pages."""
    return inventory.largest_documents(Archive(spark, root).inbox_files)


def daily_intake(spark: SparkSession, root: str) -> DataFrame:
    """PDFs, bytes and pages per UTC day."""
    return inventory.daily_intake(Archive(spark, root).inbox_files)


def monthly_pages_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Pages per customer and month, with a running total."""
    return inventory.monthly_pages_per_customer(Archive(spark, root).inbox_files)


def document_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate size and page quantiles per customer."""
    return inventory.document_size_quantiles(Archive(spark, root).inbox_files)


def split_pages(spark: SparkSession, root: str, log_root: str | None = None) -> DataFrame:
    """Each readable inbox PDF as one-page PDFs.

    Files that do not open give no pages; each is appended to the error log
    at ``log_root`` instead.
    """
    a = Archive(spark, root)
    errors = error_log.open_errors(_inbox_facts(a, pages=False))
    error_log.append_errors(errors, _folder(spark, log_root, "split-pages-log"))
    pages = documents.split_pages(pdf_files(a.inbox_files))
    return pages.select("path", "page_no", "page_count", "rotation", "content")


def rotate_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each page turned by its chosen correction."""
    a = Archive(spark, root)
    pages = documents.split_pages(pdf_files(a.inbox_files))
    angles = orientation.resolve_orientation(a.osd_trials).select("path", "page_no", "angle")
    joined = pages.join(angles, ["path", "page_no"], "left").withColumn("angle", F.coalesce("angle", F.lit(0)))
    new_rotation = F.pmod(F.col("rotation") + F.col("angle"), F.lit(360)).cast("int")
    return joined.select(
        "path",
        "page_no",
        F.col("rotation").alias("old_rotation"),
        F.col("angle").cast("int").alias("angle"),
        new_rotation.alias("new_rotation"),
        documents.turn_page("content", F.when(F.col("angle") != 0, new_rotation)).alias("_turned"),
        "content",
    ).select(
        "path", "page_no", "old_rotation", "angle", "new_rotation", F.coalesce("_turned", "content").alias("content")
    )


def merge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each document rebuilt from its split pages."""
    return documents.merge_pages(documents.split_pages(pdf_files(Archive(spark, root).inbox_files)))


def score_orientation(spark: SparkSession, root: str) -> DataFrame:
    """Orientation trials for every page, from the pages' text layer."""
    pages = documents.split_pages(pdf_files(Archive(spark, root).inbox_files))
    return orientation.score_orientation(pages)


# ----------------------------------------------------------------- orientation trials


def resolve_orientation(spark: SparkSession, root: str) -> DataFrame:
    """One correction angle per page from its trials."""
    return orientation.resolve_orientation(Archive(spark, root).osd_trials)


def detect_orientation_ocr(spark: SparkSession, root: str) -> DataFrame:
    """The clockwise correction of every scanned page image, by a model of the pages already checked."""
    return page_images.detect_orientation(Archive(spark, root).page_scans)


def evaluate_orientation(spark: SparkSession, root: str) -> DataFrame:
    """How far the orientation of page images can be trusted, on checked pages turned by known angles."""
    return page_images.evaluate_orientation(Archive(spark, root).page_scans)


def trial_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Detector acceptance per trial and DPI."""
    return orientation.trial_acceptance(Archive(spark, root).osd_trials)


def orientation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Chosen angles and their sources per customer."""
    return orientation.orientation_summary(orientation.resolve_orientation(Archive(spark, root).osd_trials))


def detector_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Detector error messages, how often and where."""
    return orientation.detector_error_summary(Archive(spark, root).osd_trials)


def collect_errors(spark: SparkSession, root: str, log_root: str | None = None) -> DataFrame:
    """Opening errors and detection warnings by document, page and stage.

    They are appended, with the time of this run, to the error table at
    ``log_root``; the result is what this run appended, read back.
    """
    a = Archive(spark, root)
    log = _folder(spark, log_root, "error-log")
    at = error_log.now()
    error_log.append_errors(error_log.collect_errors(_inbox_facts(a, pages=False), a.osd_trials), log, at)
    return error_log.read_errors(spark, log).filter(F.col("ts") == F.lit(at)).select(*error_log.ERROR_COLUMNS)


# ----------------------------------------------------------------- audit


def pages_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Declared pages per inbox customer folder."""
    a = Archive(spark, root)
    return audit.pages_per_customer(a.folders, _inbox_facts(a, pages=False))


def folder_presence(spark: SparkSession, root: str, match: str = audit.CLEAN) -> DataFrame:
    """Customers of either tree with presence flags; names are compared cleaned, or as they are with ``match="raw"``."""
    return audit.folder_presence(Archive(spark, root).folders, match)


def reconcile_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page totals of customers on both sides."""
    a = Archive(spark, root)
    return audit.reconcile_pages(a.folders, _inbox_facts(a, pages=False), _filed_facts(a))


def audit_archive(spark: SparkSession, root: str, match: str = audit.CLEAN, log_root: str | None = None) -> DataFrame:
    """Presence, page totals and agreement per customer.

    ``match="raw"`` compares folder names as written instead of cleaned. A
    warning per PDF of either tree that cannot be read is appended to the log
    at ``log_root``.
    """
    a = Archive(spark, root)
    inbox, filed = _inbox_facts(a, pages=False).checkpoint(), _filed_facts(a).checkpoint()
    log = _log_warnings(spark, inbox, log_root, "audit-log")
    _log_warnings(spark, filed, log, "audit-log")
    return audit.audit_archive(a.folders, inbox, filed, match)


def missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Expected pages with no filed file."""
    a = Archive(spark, root)
    return audit.missing_pages(a.folders, _inbox_facts(a, pages=False), a.filed_files)


def folder_page_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Pages at every inbox folder level."""
    a = Archive(spark, root)
    return audit.folder_page_rollup(a.folders, _inbox_facts(a, pages=False))


def empty_folders(spark: SparkSession, root: str) -> DataFrame:
    """Folders with no file below them."""
    a = Archive(spark, root)
    return audit.empty_folders(a.folders, a.inbox_files, a.filed_files)


def filed_tree_growth(spark: SparkSession, root: str) -> DataFrame:
    """Filed files and bytes per UTC day, with a running total of files."""
    return audit.filed_tree_growth(Archive(spark, root).filed_files)


def index_filed_tree(spark: SparkSession, root: str) -> DataFrame:
    """Folder, base, page, suffix and backup flag of every filed file."""
    return audit.index_filed_tree(_filed_facts(Archive(spark, root)))


def duplicate_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Filed pages present plain and suffixed."""
    a = Archive(spark, root)
    return audit.duplicate_outputs(audit.index_filed_tree(_filed_facts(a)), a.filed_files)


def orphan_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Filed pages no inbox or ledger document accounts for."""
    a = Archive(spark, root)
    return audit.orphan_outputs(a.filed_files, _inbox_facts(a), ledger.ledger_paths(a.done_ledger))


# ----------------------------------------------------------------- ledger


def update_ledger(
    spark: SparkSession,
    root: str,
    finished: DataFrame | None = None,
    ledger_root: str | None = None,
    reset: bool = False,
) -> DataFrame:
    """The ledger as a set, with each path's latest status.

    With ``finished`` (``path, status`` of documents just finished), one row
    per document is first appended to the ledger store at ``ledger_root``
    under a new batch id, one more than any recorded. ``reset`` starts from an
    empty ledger: the archive's ledger is then left out, and ``ledger_root``
    should name a new folder.
    """
    from scanfiler.sources.ledger import Ledger

    base = Archive(spark, root).done_ledger
    if finished is None and ledger_root is None:
        return ledger.update_ledger(base)
    store = Ledger(spark, _folder(spark, ledger_root, "ledger"))
    known = None if reset else base
    if finished is not None:
        store.append(finished.select("path", "status").dropDuplicates(["path"]), store.next_batch_id(known))
    rows = store.read() if reset else store.read().unionByName(base)
    return ledger.update_ledger(rows)


def skip_processed(spark: SparkSession, root: str) -> DataFrame:
    """Inbox PDFs not yet in the ledger."""
    a = Archive(spark, root)
    return ledger.skip_processed(a.inbox_files, a.done_ledger)


def pending_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Inbox PDFs still waiting, per customer."""
    a = Archive(spark, root)
    return ledger.pending_backlog(a.inbox_files, a.done_ledger)


def progress_summary(spark: SparkSession, root: str) -> DataFrame:
    """Done out of known documents."""
    a = Archive(spark, root)
    return ledger.progress_summary(a.inbox_files, a.done_ledger)


def progress_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative finished documents per batch."""
    return ledger.progress_by_batch(Archive(spark, root).done_ledger)


def reprocessed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents recorded in several batches."""
    return ledger.reprocessed_documents(Archive(spark, root).done_ledger)


def ledger_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Ledger paths still in the inbox, or gone."""
    a = Archive(spark, root)
    return ledger.ledger_orphans(a.done_ledger, a.inbox_files)


def customer_last_activity(spark: SparkSession, root: str) -> DataFrame:
    """Newest file, newest finished document and pending count per customer."""
    a = Archive(spark, root)
    return ledger.customer_last_activity(audit.customer_folders(a.folders, inventory.INBOX), a.inbox_files, a.done_ledger)


# ----------------------------------------------------------------- arrivals


def ready_files(spark: SparkSession, root: str) -> DataFrame:
    """Whether each polled file became ready within 20 polls."""
    return readiness.ready_files(Archive(spark, root).size_polls)


def admission_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from first size check to ready, per day."""
    return readiness.admission_latency(Archive(spark, root).size_polls)


def arrivals_from_events(spark: SparkSession, root: str) -> DataFrame:
    """One arrival per PDF path from the watcher's notifications."""
    return events.arrivals_from_events(Archive(spark, root).watch_events)


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Notifications more than ten minutes out of order."""
    return events.late_events(Archive(spark, root).watch_events)


def stale_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """PDFs whose file time is over 30 days before their arrival."""
    a = Archive(spark, root)
    return events.stale_arrivals(a.inbox_files, events.arrivals_from_events(a.watch_events))


# ----------------------------------------------------------------- filing


def _file(spark: SparkSession, root: str, run: filing.ArchiveRun | None, reset: bool, purpose: str):
    a = Archive(spark, root)
    run = run or filing.run_under(_folder(spark, None, purpose))
    _, plan = filing.file_archive(spark, a.inbox_files, a.osd_trials, a.filed_files, run, base_ledger=a.done_ledger, reset=reset)
    return a, run, plan


def process_archive(
    spark: SparkSession, root: str, run: filing.ArchiveRun | None = None, reset: bool = False
) -> DataFrame:
    """File every page of every unrecorded inbox PDF and return the plan that was carried out.

    Pages go to ``run.filed_root`` (and a page table partitioned by folder to
    ``run.pages_root``), failed pages to ``run.quarantine_root``, finished
    documents to the ledger and problems to the error log. ``reset`` ignores
    every ledger. Without ``run`` the state goes to a new folder under the
    session's checkpoint folder.
    """
    _, _, plan = _file(spark, root, run, reset, "process-archive")
    return plan.select(*filing.PLAN_COLUMNS)


def plan_archive(spark: SparkSession, root: str) -> DataFrame:
    """The filing plan alone, computed without writing anything."""
    a = Archive(spark, root)
    return filing.process_archive(a.inbox_files, a.done_ledger, a.osd_trials, a.filed_files)


def quarantine_pages(spark: SparkSession, root: str, run: filing.ArchiveRun | None = None) -> DataFrame:
    """File the archive and return the pages set aside, unrotated, under their assigned names."""
    _, _, plan = _file(spark, root, run, False, "quarantine-pages")
    return filing.quarantine_pages(plan)


def document_outcomes(spark: SparkSession, root: str, run: filing.ArchiveRun | None = None) -> DataFrame:
    """File the archive and return each candidate's status and whether its source may be removed."""
    a, _, plan = _file(spark, root, run, False, "document-outcomes")
    return filing.document_outcomes(a.inbox_files, a.done_ledger, plan)


def document_outcomes_by_customer(spark: SparkSession, root: str, run: filing.ArchiveRun | None = None) -> DataFrame:
    """File the archive and count done, partial and failed documents per customer folder."""
    return filing.outcomes_by_customer(document_outcomes(spark, root, run))


def refile_missing_pages(spark: SparkSession, root: str, run: filing.ArchiveRun | None = None) -> DataFrame:
    """File lost pages of recorded documents again, without filing whole documents twice."""
    a = Archive(spark, root)
    run = run or filing.run_under(_folder(spark, None, "refile-missing-pages"))
    return repairs.refile_missing_pages(spark, a.inbox_files, a.done_ledger, a.osd_trials, a.filed_files, run)


def restore_documents(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rebuild whole documents from the filed pages, write them below ``out_root`` and return them."""
    restored = repairs.restore_documents(Archive(spark, root).filed_files).checkpoint()
    repairs.write_documents(restored, _folder(spark, out_root, "restored-documents"))
    return restored


def removable_sources(spark: SparkSession, root: str) -> DataFrame:
    """Finished documents, and the pages that would be lost with them because the filed tree lacks their text."""
    a = Archive(spark, root)
    return page_text.removable_sources(a.inbox_files, a.done_ledger, a.filed_files)


def index_filed_text(spark: SparkSession, root: str, index_root: str | None = None) -> DataFrame:
    """Write an index of the words on the filed pages, sorted for look-ups, to ``index_root`` and return it."""
    target = f"{_folder(spark, index_root, 'word-index')}/words"
    page_text.write_word_index(page_text.word_index(Archive(spark, root).filed_files), target)
    return spark.read.parquet(target)


def write_pages(spark: SparkSession, root: str, run: filing.ArchiveRun | None = None) -> DataFrame:
    """File the pages into a new filed tree and read the written files back."""
    _, run, plan = _file(spark, root, run, False, "write-pages")
    written = read_tree(spark, run.filed_root)
    facts = written.select("path", documents.first_page_facts("content").alias("f")).select("path", "f.*")
    sources = plan.filter(F.col("outcome") == filing.FILED).select(
        F.when(F.col("out_dir") == "", F.col("out_name"))
        .otherwise(F.concat("out_dir", F.lit("/"), "out_name"))
        .alias("path"),
        F.col("path").alias("source_path"),
        F.col("page_no").alias("source_page"),
    )
    return facts.join(sources, "path", "left").select("path", "declared_pages", "rotation", "source_path", "source_page")


# ----------------------------------------------------------------- samples


def sample_documents(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, n: int = sampling.SAMPLE_SIZE) -> DataFrame:
    """A seeded uniform sample of readable inbox PDFs."""
    return sampling.sample_documents(_inbox_facts(Archive(spark, root), pages=False).filter("opens"), seed, n)


def augment_rotations(
    spark: SparkSession, root: str, seed: int = DEFAULT_SEED, p: float = sampling.ROTATE_PROBABILITY
) -> DataFrame:
    """A seeded random turn for every page, with probability ``p``, kept as ground truth."""
    return sampling.augment_rotations(documents.page_rows(_inbox_facts(Archive(spark, root))), seed, p)


def shuffle_pages(
    spark: SparkSession, root: str, seed: int = DEFAULT_SEED, page_cap: int | None = sampling.PAGE_CAP
) -> DataFrame:
    """The pages of the sampled documents in seeded random order, capped."""
    pages = samples.sampled_pages(Archive(spark, root).inbox_files, seed)
    return sampling.shuffle_pages(pages, seed, page_cap)


def sample_test_document(
    spark: SparkSession,
    root: str,
    seed: int = DEFAULT_SEED,
    n: int = sampling.SAMPLE_SIZE,
    page_cap: int | None = sampling.PAGE_CAP,
    p: float = sampling.ROTATE_PROBABILITY,
    out_path: str | None = None,
) -> DataFrame:
    """One merged test PDF of sampled, turned and shuffled pages; returns its page list."""
    from scanfiler.session import work_dir

    target = out_path or f"{work_dir(spark, 'sample-test-document')}/test_document.pdf"
    return samples.sample_test_document(Archive(spark, root).inbox_files, seed, target, n, page_cap, p)
