"""The stream jobs over an archive folder: each reads its tables as streams, to the end of what is there.

Every job takes a Spark session and the archive's folder and keeps its state
and results in a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanfiler.plans.archive import run_under
from scanfiler.session import work_dir
from scanfiler.sources.tables import Archive
from scanfiler.streaming import watch
from scanfiler.streaming.archive import run_stream_archive
from scanfiler.streaming.events import run_hourly_arrivals_stream
from scanfiler.streaming.files import run_stream_files
from scanfiler.streaming.readiness import run_ready_files_stream
from scanfiler.streaming.sources import archive_stream


def stream_files(spark: SparkSession, root: str) -> DataFrame:
    """Every inbox PDF as it arrives, once per path."""
    work = work_dir(spark, "stream-files")
    return run_stream_files(spark, archive_stream(spark, root, "inbox_files"), f"{work}/sink", f"{work}/checkpoint")


def stream_archive(spark: SparkSession, root: str) -> DataFrame:
    """Arriving inbox files filed page by page."""
    work, a = work_dir(spark, "stream-archive"), Archive(spark, root)
    files = archive_stream(spark, root, "inbox_files")
    return run_stream_archive(spark, files, a.osd_trials, a.filed_files, a.done_ledger, run_under(f"{work}/run"), f"{work}/checkpoint")


def ready_files_stream(spark: SparkSession, root: str) -> DataFrame:
    """When each arriving file was ready, from a stream of size checks."""
    work = work_dir(spark, "ready-files-stream")
    return run_ready_files_stream(spark, archive_stream(spark, root, "size_polls"), f"{work}/sink", f"{work}/checkpoint")


def hourly_arrivals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per hour of event time, from the watcher's notifications."""
    work = work_dir(spark, "hourly-arrivals-stream")
    return run_hourly_arrivals_stream(spark, archive_stream(spark, root, "watch_events"), f"{work}/state", f"{work}/checkpoint")


def watch_inbox(spark: SparkSession, root: str) -> DataFrame:
    """Which inbox PDFs are queued for filing, and why the others are not."""
    work, a = work_dir(spark, "watch-inbox"), Archive(spark, root)
    inbox = watch.Inbox(f"{work}/inbox")
    events, polls = (archive_stream(spark, root, name) for name in ("watch_events", "size_polls"))
    watch.watch(events, polls, a.inbox_files, a.done_ledger, inbox, f"{work}/checkpoint")
    watch.settle(spark, inbox, a.inbox_files, a.done_ledger)
    return watch.inbox_status(spark, inbox, a.inbox_files, a.done_ledger)
