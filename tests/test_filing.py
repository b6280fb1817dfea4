"""Filing pages: files written, ledger recorded, and a rerun that changes nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from scanfiler.functions import pdf
from scanfiler.plans import archive as filing
from scanfiler.sources.ledger import Ledger
from scanfiler.plans.pages import filed_pages, read_page_table
from scanfiler.sources.tables import Archive
from scanfiler.sources.trees import list_tree, read_tree


def _run(base):
    return filing.run_under(base)


def test_file_archive_writes_every_planned_page_once(spark, small):
    a = Archive(spark, small)
    base = tempfile.mkdtemp(prefix="filing-")
    run = _run(base)
    batch, plan = filing.file_archive(spark, a.inbox_files, a.osd_trials, a.filed_files, run, base_ledger=a.done_ledger)
    plan_rows = plan.collect()
    expected = filing.process_archive(a.inbox_files, a.done_ledger, a.osd_trials, a.filed_files).collect()
    assert sorted(tuple(r)[:7] for r in plan_rows) == sorted(map(tuple, expected))

    written = {r.path: r.content for r in read_tree(spark, run.filed_root).collect()}
    filed = [r for r in plan_rows if r.outcome == "filed"]
    assert len(written) == len(filed)
    for r in filed:
        target = f"{r.out_dir}/{r.out_name}" if r.out_dir else r.out_name
        d = pdf.describe(written[target])
        assert d["declared_pages"] == 1 and d["rotations"] == [r.rotation]

    # The page table holds the same pages, partitioned by folder.
    table = read_page_table(spark, f"{run.pages_root}/batch_id={batch}").filter(F.col("outcome") == "filed")
    assert sorted((r.out_dir, r.out_name) for r in table.select("out_dir", "out_name").collect()) == sorted(
        (r.out_dir, r.out_name) for r in filed
    )
    assert any(name.startswith("out_dir=") for name in os.listdir(f"{run.pages_root}/batch_id={batch}"))

    ledger = Ledger(spark, run.ledger_root).read()
    assert ledger.filter(F.col("batch_id") == batch).count() == len({r.path for r in plan_rows})
    assert os.path.isdir(run.errors_root)

    # A second run finds nothing new to file and writes nothing.
    batch2, plan2 = filing.file_archive(spark, a.inbox_files, a.osd_trials, a.filed_files, run, base_ledger=a.done_ledger)
    assert batch2 == batch + 1 and plan2.count() == 0
    assert read_tree(spark, run.filed_root).count() == len(filed)


def test_stopped_run_reuses_its_stored_plan(spark, small):
    a = Archive(spark, small)
    base = tempfile.mkdtemp(prefix="filing-")
    run = _run(base)
    batch = Ledger(spark, run.ledger_root).next_batch_id(a.done_ledger)
    # A stop after the plan was stored and before any page was written.
    plan = filing.process_archive(a.inbox_files, a.done_ledger, a.osd_trials, a.filed_files)
    plan.write.parquet(f"{run.plans_root}/batch_id={batch}")
    stored = sorted(map(tuple, spark.read.parquet(f"{run.plans_root}/batch_id={batch}").collect()))
    batch2, plan2 = filing.file_archive(spark, a.inbox_files, a.osd_trials, a.filed_files, run, base_ledger=a.done_ledger)
    assert batch2 == batch
    assert sorted(tuple(r)[:7] for r in plan2.collect()) == stored


def _pdf(*pages):
    """A small PDF made for the test, with one content stream for each page; None makes a reference to nothing."""
    objects = [b"<</Type/Catalog/Pages 2 0 R>>", b"<</Type/Pages/Kids[%s]/Count %d>>" % (b" ".join(b"%d 0 R" % (3 + 2 * i) for i in range(len(pages))), len(pages))]
    for i, text in enumerate(pages):
        objects.append(b"<</Type/Page/Parent 2 0 R/MediaBox[0 0 9 9]/Contents %d 0 R>>" % (4 + 2 * i))
        objects.append(b"<</Length %d>>\nstream\n%s\nendstream" % (len(text or b""), text or b""))
    out, offsets = b"%PDF-1.4\n", []
    for number, body in enumerate(objects, 1):
        offsets.append(len(out) + (3 if number > 3 and number % 2 == 0 and pages[(number - 4) // 2] is None else 0))
        out += b"%d 0 obj\n%s\nendobj\n" % (number, body)
    table = b"".join(b"%010d 00000 n \n" % at for at in offsets)
    return out + b"xref\n0 %d\n0000000000 65535 f \n%strailer\n<</Size %d/Root 1 0 R>>\nstartxref\n%d\n%%%%EOF\n" % (len(objects) + 1, table, len(objects) + 1, len(out))


def _file(spark, run, documents, trials=()):
    from scanfiler.sources.tables import SCHEMAS

    rows = [(path, None, len(body), body) for path, body in documents.items()]
    inbox = spark.createDataFrame(rows, SCHEMAS["inbox_files"])
    empty = spark.createDataFrame([], SCHEMAS["filed_files"])
    return filing.file_archive(spark, inbox, spark.createDataFrame(list(trials), SCHEMAS["osd_trials"]), empty, run)


def test_each_page_is_filed_once_over_idle_runs_and_new_arrivals(spark):
    run = _run(tempfile.mkdtemp(prefix="filing-"))
    documents = {"anna/a.pdf": _pdf(b"1", b"2")}
    batches = [_file(spark, run, documents), _file(spark, run, documents)]
    documents["anna/b.pdf"] = _pdf(b"3")
    batches += [_file(spark, run, documents), _file(spark, run, documents)]
    assert [batch for batch, _ in batches] == [0, 1, 2, 3]
    assert [plan.count() for _, plan in batches] == [2, 0, 1, 0]
    assert read_tree(spark, run.filed_root).count() == 3
    assert sorted(r.path for r in Ledger(spark, run.ledger_root).read().collect()) == ["anna/a.pdf", "anna/b.pdf"]


def test_one_malformed_document_does_not_stop_a_job():
    huge = _pdf(b"1").replace(b"/Count 1>>", b"/Count 3000000000>>")
    assert pdf.describe(huge)["status"] == pdf.UNREADABLE


def test_failed_pages_keep_their_rotation_and_hidden_folders_are_read_back(spark, tmp_path):
    """A page with a name that is too long, one customer whose folder looks hidden, and a correction for both."""
    from scanfiler import jobs
    from scanfiler.sources.tables import SCHEMAS
    from scanfiler.streaming.jobs import stream_archive

    long_name = f".git/{'n' * 250}.pdf"
    files = [(path, None, len(body), body) for path, body in ((long_name, _pdf(b"1")), (".git/x.pdf", _pdf(b"2")))]
    trials = [(path, 1, 1, 200, "ok", 90, 5.0, None, None) for path in (long_name, ".git/x.pdf")]
    rows = {"inbox_files": files, "osd_trials": trials, "filed_files": [], "done_ledger": []}
    for name, table in rows.items():
        spark.createDataFrame(table, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder, short = str(tmp_path), (".git/x.pdf", 1, "_git", "x_page_1.pdf", 90, 90, "filed")
    for job in (jobs.process_archive, stream_archive):
        filed, failed = sorted(map(tuple, job(spark, folder).collect()), key=lambda r: r[6], reverse=True)
        assert filed == short and (failed[0], failed[4:]) == (long_name, (90, 0, "failed"))
    assert [(r.path, r.rotation) for r in jobs.quarantine_pages(spark, folder).collect()] == [(long_name, 0)]
    assert list(map(tuple, jobs.write_pages(spark, folder).collect())) == [("_git/x_page_1.pdf", 1, 90, ".git/x.pdf", 1)]
    outcomes = {r.path: (r.status, r.failed, r.removable) for r in jobs.document_outcomes(spark, folder).collect()}
    assert outcomes == {long_name: ("partial", 1, False), ".git/x.pdf": ("done", 0, True)}


def test_listing_a_tree_leaves_nothing_out(spark, tmp_path):
    for path, size in (("a/b/c.pdf", 3), ("_x/.y/d", 0), (".hidden", 2), ("a/e e.txt", 0)):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(b"x" * size)
    (tmp_path / "empty").mkdir()
    found = {(r.path, r.parent, r.name, r.kind, r.length) for r in list_tree(spark, str(tmp_path)).collect()}
    expected = {("a/b/c.pdf", "a/b", "c.pdf", "file", 3), ("_x/.y/d", "_x/.y", "d", "file", 0), (".hidden", "", ".hidden", "file", 2), ("a/e e.txt", "a", "e e.txt", "file", 0)}
    folders = (("a", "", "a"), ("a/b", "a", "b"), ("_x", "", "_x"), ("_x/.y", "_x", ".y"), ("empty", "", "empty"))
    assert found == expected | {(*f, "dir", None) for f in folders}
    assert {(r.path, r.content) for r in read_tree(spark, str(tmp_path)).collect()} == {("a/b/c.pdf", b"xxx"), ("_x/.y/d", b""), (".hidden", b"xx"), ("a/e e.txt", b"")}
    assert list_tree(spark, str(tmp_path / "nowhere")).count() == 0


def test_a_batch_reads_only_the_names_of_its_own_folders(spark):
    run = _run(tempfile.mkdtemp(prefix="filing-"))
    _file(spark, run, {f"customer {i}/a.pdf": _pdf(b"1") for i in range(20)})
    documents = spark.createDataFrame([("customer 3/b.pdf",)], "path string")
    names = filing.names_given(spark, run, documents, 1)
    assert [tuple(r) for r in names.filter("out_dir = 'customer_3'").collect()] == [("customer_3", "a_page_1.pdf")]
    assert len({os.path.dirname(os.path.dirname(f)) for f in names.inputFiles()}) == 1
    _, plan = _file(spark, run, {"customer 3/A.pdf": _pdf(b"2")})
    assert [r.out_name for r in plan.collect()] == ["a_page_1_1.pdf"]
    assert filed_pages(spark, run).count() == 21
