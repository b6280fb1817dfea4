"""Jobs that leave a log, report or quarantine table behind as well as returning rows."""

import os

from scanfiler import jobs
from scanfiler.functions import pdf


def test_validate_inbox_quarantines_files_that_are_not_ok(spark, medium, tmp_path):
    table = str(tmp_path / "quarantine")
    rows = jobs.validate_inbox(spark, medium, quarantine_root=table).collect()
    expected = sorted((r.path, r.status) for r in rows if r.status != "ok")
    got = sorted(tuple(r) for r in spark.read.parquet(table).select("path", "reason").collect())
    assert got == expected and got


def test_scan_files_reports_what_a_file_reader_skips(spark, medium, tmp_path):
    report = str(tmp_path / "report")
    jobs.scan_files(spark, medium, report_root=report).count()
    expected = sorted(r.path for r in jobs.unlisted_files(spark, medium).collect())
    assert sorted(r.path for r in spark.read.parquet(report).collect()) == expected
    assert os.path.isdir(report)


def test_update_ledger_appends_a_new_batch_and_resets(spark, medium, tmp_path):
    base = jobs.update_ledger(spark, medium).collect()
    top = max(r.batch_id for r in base)
    # Made-up finished documents: one new path and one already recorded.
    finished = spark.createDataFrame(
        [("Nuovo Cliente/a.pdf", "ok"), (base[0].path, "partial")], "path string, status string"
    )
    store = str(tmp_path / "ledger")
    after = {r.path: r for r in jobs.update_ledger(spark, medium, finished=finished, ledger_root=store).collect()}
    assert len(after) == len(base) + 1
    assert after["Nuovo Cliente/a.pdf"].batch_id == top + 1 and after["Nuovo Cliente/a.pdf"].records == 1
    assert after[base[0].path].status == "partial" and after[base[0].path].records == base[0].records + 1

    fresh = str(tmp_path / "fresh")
    reset = jobs.update_ledger(spark, medium, finished=finished, ledger_root=fresh, reset=True).collect()
    assert sorted((r.path, r.batch_id) for r in reset) == sorted([("Nuovo Cliente/a.pdf", 0), (base[0].path, 0)])
