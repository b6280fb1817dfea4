"""Lost pages filed again and documents restored, against plain-Python computations."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scanfiler import jobs
from scanfiler.functions import pdf
from scanfiler.plans import archive as filing
from scanfiler.plans import repairs
from scanfiler.sources.tables import SCHEMAS, Archive
from scanfiler.sources.trees import read_tree
from tests import brute
from tests.test_filing import _pdf


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def expected_lost(folder):
    """Every recorded page whose name fewer files hold than pages ask for."""
    done = {r["path"].removesuffix("\r") for r in brute.table(folder, "done_ledger")}
    asked = defaultdict(list)
    for path, found in brute.facts(folder).items():
        if path in done and found["status"] in pdf.OPENS:
            for number in range(1, found["real_pages"] + 1):
                asked[brute.page_name(path, number)].append((path, number))
    held = Counter()
    for row in brute.table(folder, "filed_files"):
        parent, _, name = row["path"].rpartition("/")
        if not re.fullmatch(r"page_[0-9]+_backup\.pdf", name):
            held.update({(parent, name), (parent, re.sub(r"_[0-9]+\.pdf$", ".pdf", name))})
    return sorted(page for name, pages in asked.items() if held[name] < len(pages) for page in pages)


def test_only_lost_pages_are_filed_again(spark, folder, tmp_path):
    a, run = Archive(spark, folder), filing.run_under(str(tmp_path))
    filed = repairs.refile_missing_pages(spark, a.inbox_files, a.done_ledger, a.osd_trials, a.filed_files, run).collect()
    assert sorted((r.path, r.page_no) for r in filed) == expected_lost(folder) != []
    occupied = {r["path"] for r in brute.table(folder, "filed_files")}
    written = {r.path: r.content for r in read_tree(spark, run.filed_root).collect()}
    targets = {f"{r.out_dir}/{r.out_name}".lstrip("/"): r.rotation for r in filed if r.outcome == "filed"}
    assert written.keys() == targets.keys() and not occupied & written.keys()
    assert all(pdf.describe(written[path])["rotations"] == [rotation] for path, rotation in targets.items())
    if all(r.outcome == "filed" for r in filed):
        both = a.filed_files.unionByName(read_tree(spark, run.filed_root))
        again = repairs.refile_missing_pages(spark, a.inbox_files, a.done_ledger, a.osd_trials, both, filing.run_under(str(tmp_path / "again")))
        assert again.count() == 0


def expected_documents(folder):
    pages = defaultdict(lambda: defaultdict(set))
    for row in brute.table(folder, "filed_files"):
        parent, _, name = row["path"].rpartition("/")
        found = re.fullmatch(r"(?s)(.*)_page_([0-9]+)(?:_([0-9]+))?\.pdf", name)
        if found and int(found[2]) >= 1 and pdf.describe(row["content"])["status"] in pdf.OPENS:
            pages[parent, found[1]][int(found[2])].add(row["content"])
    result = {}
    for key, numbers in pages.items():
        missing = max(numbers) - len(numbers)
        conflict = any(len(contents) > 1 for contents in numbers.values())
        status = "conflict" if conflict else "gaps" if missing else "whole"
        result[key] = (status, len(numbers), missing, None if conflict else [next(iter(numbers[n])) for n in sorted(numbers)])
    return result


def drawn(page):
    """What makes a page: its rotation and its decoded content."""
    return page.rotation, pdf.decoded_content(page)


def test_restored_documents_have_their_pages_in_order(spark, folder, tmp_path):
    rows = jobs.restore_documents(spark, folder, str(tmp_path)).collect()
    expected = expected_documents(folder)
    assert {(r.out_dir, r.base): (r.status, r.pages, r.missing) for r in rows} == {key: found[:3] for key, found in expected.items()}
    assert len(rows) == len(expected)
    for r in rows:
        single = expected[r.out_dir, r.base][3]
        if single is None:
            assert r.content is None
        else:
            assert [drawn(p) for p in pdf.Document(r.content).pages()] == [drawn(p) for one in single for p in pdf.Document(one).pages()]
    written = {r.path: r.content for r in read_tree(spark, str(tmp_path)).collect()}
    assert written == {f"{r.out_dir}/{r.base}.pdf".lstrip("/"): r.content for r in rows if r.content}


def test_whole_documents_gaps_and_conflicts(spark):
    """Made-up pages: copies agree in one document, a page is missing in another, and two documents share the third name."""
    files = {
        "c/a_page_1.pdf": b"1", "c/a_page_2.pdf": b"2", "c/a_page_2_1.pdf": b"2", "c/a_page_10.pdf": b"10",
        "c/b_page_1.pdf": b"1", "c/b_page_2.pdf": b"2", "c/x_page_1.pdf": b"1", "c/x_page_1_1.pdf": b"other", "c/page_1_backup.pdf": b"1", "c/notes.pdf": b"1",
    }
    rows = [(path, None, 1, bytearray(_pdf(text))) for path, text in files.items()]
    restored = repairs.restore_documents(spark.createDataFrame(rows, SCHEMAS["filed_files"]))
    assert sorted(map(tuple, restored.select("base", "status", "pages", "missing", F.col("content").isNull()).collect())) == [
        ("a", "gaps", 3, 7, False), ("b", "whole", 2, 0, False), ("x", "conflict", 1, 0, True)
    ]


def test_documents_with_names_too_long_for_a_file_are_written(spark, tmp_path):
    """Made-up names: two differ only after the longest name a file can have, one just fits, and one has a long folder."""
    names = [("c", "\xe8" * 130 + "a"), ("c", "\xe8" * 130 + "b"), ("c", "x" * 251), ("c/" + "d" * 256, "y"), ("", "z")]
    rows = [(folder, base, bytearray(str(i).encode())) for i, (folder, base) in enumerate(names)]
    repairs.write_documents(spark.createDataFrame(rows, "out_dir string, base string, content binary"), str(tmp_path))
    written = {bytes(r.content): r.path for r in read_tree(spark, str(tmp_path)).collect()}
    assert sorted(written) == [b"0", b"1", b"2", b"3", b"4"]
    assert written[b"2"] == "c/" + "x" * 251 + ".pdf" and written[b"4"] == "z.pdf"
    assert all(written[key].startswith("c/" + "\xe8" * 40 + "_") for key in (b"0", b"1"))
    assert written[b"3"].startswith("c/" + "d" * 40 + "_") and written[b"3"].endswith("/y.pdf")


def test_outcomes_are_counted_by_customer(spark):
    rows = [("a/1.pdf", "done", 0), ("a/b/2.pdf", "partial", 2), ("A/3.pdf", "failed", 0), ("root.pdf", "done", 0)]
    counted = filing.outcomes_by_customer(spark.createDataFrame(rows, "path string, status string, failed int"))
    assert sorted(map(tuple, counted.collect()), key=str) == [("A", 1, 0, 0, 1, 0), ("a", 2, 1, 1, 0, 2), (None, 1, 1, 0, 0, 0)]
