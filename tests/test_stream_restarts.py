"""Streams stopped half way and started again give what their batch forms give, and hand nothing on twice."""

import os

import pytest
from pyspark.sql import functions as F

from scanfiler import jobs
from scanfiler.functions.paths import is_pdf_name
from scanfiler.operators import events as E
from scanfiler.plans.archive import run_under
from scanfiler.reference_sql import load
from scanfiler.sources.tables import Archive
from scanfiler.streaming import watch
from scanfiler.streaming.archive import run_stream_archive
from scanfiler.streaming.events import run_arrivals_stream, run_hourly_arrivals_stream
from scanfiler.streaming.files import run_stream_files
from scanfiler.streaming.readiness import REMEMBER_MS, follow, run_ready_files_stream
from scanfiler.streaming.sources import inbox_stream, table_stream
from tests.helpers import  rows_of_spark


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def arriving(table, order, source, parts=4):
    """``table`` arriving at ``source`` in parts: yields after the first half of them and at the end."""
    dealt = table.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).persist()
    for part in range(parts):
        dealt.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(source)
        if part in (parts // 2 - 1, parts - 1):
            yield part


def test_each_pdf_is_taken_once(spark, folder, tmp_path):
    inbox, source = Archive(spark, folder).inbox_files, str(tmp_path / "inbox")
    for _ in arriving(inbox, ["modified", "path"], source):
        got = run_stream_files(spark, inbox_stream(spark, source, max_files_per_trigger=1), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    assert rows_of_spark(got) == rows_of_spark(inbox.filter(is_pdf_name("path")).select("path", "modified", "length"))


def test_readiness_equals_batch(spark, folder, tmp_path):
    source = str(tmp_path / "polls")
    # Rows arrive in an order unrelated to poll order, so one file's checks span batches.
    for _ in arriving(Archive(spark, folder).size_polls, [F.xxhash64("path", "poll_no", "polled_at")], source):
        got = run_ready_files_stream(spark, table_stream(spark, source, "size_polls"), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    assert rows_of_spark(got) == rows_of_spark(jobs.ready_files(spark, folder))


def test_hourly_arrivals_equal_batch(spark, folder, tmp_path):
    events, source = Archive(spark, folder).watch_events, str(tmp_path / "events")
    for _ in arriving(events, ["event_id"], source):
        got = run_hourly_arrivals_stream(spark, table_stream(spark, source, "watch_events"), str(tmp_path / "state"), str(tmp_path / "checkpoint"))
    assert rows_of_spark(got) == rows_of_spark(E.hourly_arrivals(E.with_high_ts(events)))


def test_arrivals_per_path_equal_batch(spark, folder, tmp_path):
    source = str(tmp_path / "events")
    for _ in arriving(Archive(spark, folder).watch_events, ["event_id"], source):
        got = run_arrivals_stream(spark, table_stream(spark, source, "watch_events"), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    assert rows_of_spark(got) == rows_of_spark(jobs.arrivals_from_events(spark, folder))


def test_filing_equals_batch_plan(spark, folder, tmp_path):
    a, source = Archive(spark, folder), str(tmp_path / "inbox")
    for _ in arriving(a.inbox_files, ["modified", "path"], source):
        files = inbox_stream(spark, source, max_files_per_trigger=1)
        got = run_stream_archive(spark, files, a.osd_trials, a.filed_files, a.done_ledger, run_under(str(tmp_path / "run")), str(tmp_path / "checkpoint"))
    assert rows_of_spark(got.drop("out_name")) == rows_of_spark(jobs.process_archive(spark, folder).drop("out_name"))
    # Names are unique per folder and are the cleaned name or a suffixed form of it.
    assert got.groupBy("out_dir", "out_name").count().filter("count > 1").count() == 0
    joined = got.join(jobs.name_pages(spark, folder), ["path", "page_no"])
    unsuffixed = F.regexp_replace("out_name", r"_[1-9][0-9]*\.pdf$", ".pdf")
    assert joined.filter((F.col("out_name") != F.col("name")) & (unsuffixed != F.col("name"))).count() == 0
    assert joined.count() == got.count()


class State:
    """A stand-in for the state of one path."""

    def __init__(self):
        self.get, self.duration = None, None

    exists = property(lambda self: self.get is not None)

    def update(self, value):
        self.get = value

    def setTimeoutDuration(self, duration):
        self.duration = duration


def test_checks_after_a_decision_leave_only_a_mark_that_expires():
    state = State()
    assert follow(state, [(n, n, 10, True) for n in (1, 2, 3)], 20) == ("ready", 3, 10, True)
    assert follow(state, [(4, 4, 11, True)], 20) is None
    assert (state.get, state.duration) == (([], True), REMEMBER_MS)
