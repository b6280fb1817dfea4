"""One queue of arriving inbox documents, from the watcher's notifications and size checks.

Both streams meet in one state for each path: whether the watcher has reported
it, and its size checks until they decide. What a batch finds out is stored
under the batch's number. From that, documents that are ready and not recorded
yet go to the queue, and those that never settled to the error log.

A batch that is repeated after a stop replaces its own rows, and the state
reports each decision once, so no path is queued twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from scanfiler.functions.paths import is_pdf_name
from scanfiler.operators.events import arrival_path
from scanfiler.operators.ledger import ledger_paths
from scanfiler.operators.readiness import MAX_POLLS
from scanfiler.sources.errors import ERROR_COLUMNS
from scanfiler.sources.folders import complete_batches, exists, is_complete
from scanfiler.streaming.readiness import GIVE_UP_MS, STATE, checks_of, follow
from scanfiler.streaming.sources import run_to_end

NEWS = "path string, arrived boolean, status string, decided boolean"
QUEUED, TIMEOUT, PENDING, RECORDED, GONE = "queued", "timeout", "pending", "recorded", "gone"
NEVER_READY = "the file was not complete after the last size check"


@dataclass
class Inbox:
    """Where a watched inbox keeps its tables; the folder must be shared by the cluster."""

    root: str

    @property
    def news(self) -> str:
        """What each batch found out about its paths."""
        return f"{self.root}/news"

    @property
    def queue(self) -> str:
        """Documents handed on by the stream."""
        return f"{self.root}/queue"

    @property
    def late_queue(self) -> str:
        """Documents handed on when the streams were settled."""
        return f"{self.root}/late-queue"

    @property
    def errors(self) -> str:
        return f"{self.root}/errors"


def follow_path(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new notifications and size checks of one path tell about it."""
    if state.hasTimedOut:
        state.remove()
        return
    arrived, checks = False, []
    for frame in frames:
        is_check = frame["poll_no"].notna()
        arrived |= not is_check.all()
        checks += checks_of(frame[is_check])
    found = follow(state, checks, MAX_POLLS) if checks else None
    if not checks and state.exists:
        state.setTimeoutDuration(GIVE_UP_MS)
    yield pd.DataFrame({"path": [key[0]], "arrived": [arrived], "status": [found and found[0]], "decided": [bool(found and found[3])]})


def inbox_news(events: DataFrame, polls: DataFrame) -> DataFrame:
    """Both streams as one stream of news about paths: ``path, arrived, status, decided``."""
    checks = polls.select(
        "path", "poll_no", F.unix_micros("polled_at").alias("polled_at"), "size", F.coalesce("readable", F.lit(False)).alias("readable")
    ).where(F.col("poll_no").isNotNull())
    missing = [F.lit(None).cast(t).alias(c) for c, t in (("poll_no", "int"), ("polled_at", "long"), ("size", "long"), ("readable", "boolean"))]
    arrivals = events.select(arrival_path().alias("path"), *missing).where("path IS NOT NULL")
    return arrivals.unionByName(checks).groupBy("path").applyInPandasWithState(
        follow_path, NEWS, STATE, "update", GroupStateTimeout.ProcessingTimeTimeout
    )


def _part(root: str, batch: int) -> str:
    return f"{root}/batch_id={batch}"


def _open_documents(paths: DataFrame, inbox_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Those of a few ``paths`` that are in the inbox and not recorded, with their length.

    The paths are joined with each table first, so that only their own rows of
    it take part in anything else.
    """
    here = inbox_files.select("path", "length").join(paths, "path")
    return here.join(ledger_paths(ledger).join(paths.select("path"), "path"), "path", "left_anti")


def _log(timeouts: DataFrame, folder: str) -> None:
    fields = {"path": F.col("path"), "page_no": F.lit(None).cast("int"), "trial": F.lit(None).cast("int"), "stage": F.lit("arrive"), "level": F.lit("error"), "message": F.lit(NEVER_READY)}
    timeouts.select(F.current_timestamp().alias("ts"), *(fields[c].alias(c) for c in ERROR_COLUMNS)).write.mode("overwrite").parquet(folder)


def watch(events: DataFrame, polls: DataFrame, inbox_files: DataFrame, ledger: DataFrame, inbox: Inbox, checkpoint: str) -> None:
    """Follow both streams over everything available; queue what is ready, log what timed out."""
    spark = events.sparkSession

    def take(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(_part(inbox.news, number))
        decided = spark.read.schema(NEWS).parquet(_part(inbox.news, number)).where("decided").select("path", "status")
        documents = _open_documents(decided.where(is_pdf_name("path")), inbox_files, ledger)
        ready = documents.where("status = 'ready'").select("path", "length")
        if exists(spark, inbox.late_queue):
            ready = ready.join(spark.read.parquet(inbox.late_queue).select("path").join(decided, "path"), "path", "left_anti")
        ready.write.mode("overwrite").parquet(_part(inbox.queue, number))
        _log(documents.where("status = 'timeout'"), _part(inbox.errors, number))

    news = inbox_news(events, polls).writeStream.outputMode("update").foreachBatch(take)
    run_to_end(news.option("checkpointLocation", checkpoint))


def inbox_status(spark: SparkSession, inbox: Inbox, inbox_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Where every inbox PDF stands by what has arrived so far: ``path, origin, status, length``.

    It includes PDFs that the watcher has reported but that are gone. One that
    is not empty and was never checked counts as queued.
    """
    news = spark.read.schema(f"{NEWS}, batch_id long").parquet(inbox.news) if complete_batches(spark, inbox.news) else spark.createDataFrame([], f"{NEWS}, batch_id long")
    # The batch that decided says the last word; before that, the latest one with a check.
    rank = F.when(F.col("status").isNotNull(), F.struct("decided", "batch_id"))
    latest = news.where(is_pdf_name("path")).groupBy("path").agg(F.bool_or("arrived").alias("arrived"), F.max_by("status", rank).alias("checked"))
    files = inbox_files.where(is_pdf_name("path")).select("path", "length", F.lit(True).alias("present"))
    done = ledger_paths(ledger).withColumn("done", F.lit(True))
    known = files.join(latest, "path", "full_outer").where("present OR arrived").join(done, "path", "left")
    status = (
        F.when(F.col("done"), RECORDED)
        .when(F.col("present").isNull(), GONE)
        .when(F.col("checked").isin(TIMEOUT, PENDING), F.col("checked"))
        .when(F.col("checked").isNull() & (F.col("length") == 0), TIMEOUT)
        .otherwise(QUEUED)
    )
    return known.select("path", F.when(F.col("arrived"), "arrival").otherwise("backlog").alias("origin"), status.alias("status"), "length")


def settle(spark: SparkSession, inbox: Inbox, inbox_files: DataFrame, ledger: DataFrame) -> None:
    """Hand on what the streams leave open, once no more notifications are on their way.

    That is the backlog that nobody ever checked, and files with gaps in their
    checks. Settling again without new batches changes nothing.
    """
    number = max(complete_batches(spark, inbox.news), default=-1)
    if is_complete(spark, _part(f"{inbox.root}/settled", number)):
        return
    status = inbox_status(spark, inbox, inbox_files, ledger)
    seen = lambda *folders: [spark.read.parquet(f).select("path") for f in folders if complete_batches(spark, f)]
    for folder, wanted, earlier in (
        (inbox.late_queue, QUEUED, seen(inbox.queue, inbox.late_queue)),
        (f"{inbox.root}/late-errors", TIMEOUT, seen(inbox.errors, f"{inbox.root}/late-errors")),
    ):
        rows = status.where(F.col("status") == wanted).select("path", "length")
        for paths in earlier:
            rows = rows.join(paths, "path", "left_anti")
        if folder == inbox.late_queue:
            rows.write.mode("overwrite").parquet(_part(folder, number))
        else:
            _log(rows, _part(folder, number))
    spark.range(1).write.mode("overwrite").parquet(_part(f"{inbox.root}/settled", number))


def queued(spark: SparkSession, inbox: Inbox) -> DataFrame:
    """All documents handed on so far, each once: ``path, length``."""
    rows = spark.createDataFrame([], "path string, length long")
    for folder in (inbox.queue, inbox.late_queue):
        if complete_batches(spark, folder):
            rows = rows.unionByName(spark.read.parquet(folder).select("path", "length"))
    return rows
