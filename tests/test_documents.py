"""PDF-reading jobs against plain-Python computations over the same bytes."""

import os
import subprocess
import sys

import pytest

from scanfiler import jobs
from scanfiler.functions import pdf
from scanfiler.operators import documents
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_count_pages(spark, folder):
    facts = brute.facts(folder)
    expected = sorted(
        (p, f["declared_pages"] if f["status"] in pdf.OPENS else None, f["status"] in pdf.OPENS) for p, f in facts.items()
    )
    assert sorted(tuple(r) for r in jobs.count_pages(spark, folder).collect()) == expected


def test_validate_inbox(spark, folder):
    expected = []
    for r in brute.table(folder, "inbox_files"):
        d = pdf.describe(r["content"])
        status = "not_pdf_name" if not brute.is_pdf(r["path"]) else ("empty" if r["length"] == 0 else d["status"])
        counted = status in ("ok", "count_mismatch")
        expected.append((r["path"], status, r["length"], d["declared_pages"] if counted else None, d["real_pages"] if counted else None))
    assert sorted(tuple(r) for r in jobs.validate_inbox(spark, folder).collect()) == sorted(expected)


def test_validate_classifies_bad_files():
    # Made-up bytes standing for the damaged files an archive receives.
    assert pdf.classify(b"") == "empty"
    assert pdf.classify(b"<html><body>502 Bad Gateway</body></html>") == "not_pdf"
    assert pdf.classify(b"%PDF-1.4\n1 0 obj\n<</Type/Catalog>>\nendobj\n") == "unreadable"


def test_large_documents_reach_python_few_at_a_time(spark):
    # Made-up bytes; what counts is their size.
    files = spark.range(0, 150, 1, 1).selectExpr("cast(id as string) path", "cast(repeat('x', 1000000) as binary) content")
    sizes = [r[0] for r in documents.spread(files).selectExpr("octet_length(content)").collect()]
    assert sizes.count(1_000_000) == 150
    hundreds = [sum(n or 0 for n in sizes[i : i + 100]) for i in range(0, len(sizes), 100)]
    assert max(hundreds) < 30_000_000
    facts = documents.with_facts(files).collect()
    assert sorted((r.path, r.status) for r in facts) == sorted((str(i), "not_pdf") for i in range(150))


def test_files_without_content_have_facts(spark):
    files = spark.createDataFrame([("a.pdf", None), ("b.pdf", b"")], "path string, content binary")
    assert sorted((r.path, r.status, r.opens) for r in documents.with_facts(files).collect()) == [
        ("a.pdf", "empty", False),
        ("b.pdf", "empty", False),
    ]


@pytest.mark.parametrize("function", ["pdf_facts", "pdf_declared"])
def test_facts_are_read_without_data_frame_libraries(function):
    """Each Python worker would hold them, at more memory than its documents."""
    module = getattr(documents, function).func.__module__
    code = f"import sys, {module}; print(sorted({{'pandas', 'pyarrow'}} & set(sys.modules)))"
    assert subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout.strip() == "[]"


def test_pages_per_customer(spark, folder):
    facts = brute.facts(folder)
    tops = {r["name"] for r in brute.table(folder, "folders") if r["tree"] == "inbox" and r["parent"] == ""}
    expected = []
    for t in tops:
        mine = [f for p, f in facts.items() if p.startswith(t + "/")]
        pages = sum(f["declared_pages"] for f in mine if f["status"] in pdf.OPENS)
        bad = sum(1 for f in mine if f["status"] not in pdf.OPENS)
        expected.append((t, pages, len(mine), bad))
    assert sorted(tuple(r) for r in jobs.pages_per_customer(spark, folder).collect()) == sorted(expected)


def test_name_pages_match_per_page_cleaning(spark, folder):
    facts = brute.facts(folder)
    expected = []
    for path, f in facts.items():
        if f["status"] in pdf.OPENS:
            for k in range(1, f["real_pages"] + 1):
                d, n = brute.page_name(path, k)
                expected.append((path, k, d, n))
    got = [tuple(r) for r in jobs.name_pages(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def test_resolve_collisions_matches_sequential_assignment(spark, folder):
    named = [tuple(r) for r in jobs.name_pages(spark, folder).collect()]
    occupied = set()
    for r in brute.table(folder, "filed_files"):
        d, _, n = r["path"].rpartition("/")
        occupied.add((d, n))
    expected = brute.resolve_collisions(named, occupied)
    got = {(r.path, r.page_no): r.out_name for r in jobs.resolve_collisions(spark, folder).collect()}
    assert got == expected
    per_dir = {}
    for r in jobs.resolve_collisions(spark, folder).collect():
        assert (r.out_dir, r.out_name) not in occupied
        per_dir.setdefault(r.out_dir, []).append(r.out_name)
    for names in per_dir.values():
        assert len(names) == len(set(names))


def test_plan_renames_matches_one_claim_at_a_time(spark, folder):
    entries = []
    for r in brute.table(folder, "inbox_files"):
        p = r["path"]
        entries.append((p, p.rpartition("/")[0], p.rpartition("/")[2], "file"))
    seen = set()
    for r in brute.table(folder, "folders"):
        if r["tree"] == "inbox" and r["path"] not in seen:
            seen.add(r["path"])
            p = r["path"]
            entries.append((p, p.rpartition("/")[0], p.rpartition("/")[2], "dir"))
    expected = brute.plan_renames(entries)
    got = {(r.old_path, r.kind): (r.new_path, r.status) for r in jobs.plan_renames(spark, folder).collect()}
    assert got == expected


def test_split_then_merge_restores_documents(spark, folder):
    merged = {r.path: (r.pages, r.content) for r in jobs.merge_pages(spark, folder).collect()}
    facts = brute.facts(folder)
    readable = {p: f for p, f in facts.items() if f["status"] in pdf.OPENS and f["real_pages"] > 0}
    assert set(merged) == set(readable)
    for path, (pages, content) in merged.items():
        d = pdf.describe(content)
        assert pages == readable[path]["real_pages"] == d["real_pages"] == d["declared_pages"]
        assert d["rotations"] == readable[path]["rotations"]


def test_rotate_pages_turns_by_the_resolved_angle(spark, folder):
    angles = {(r.path, r.page_no): r.angle for r in jobs.resolve_orientation(spark, folder).collect()}
    for r in jobs.rotate_pages(spark, folder).collect():
        assert r.angle == angles.get((r.path, r.page_no), 0)
        assert r.new_rotation == (r.old_rotation + r.angle) % 360
        assert pdf.describe(r.content)["rotations"] == [r.new_rotation]


def test_missing_pages_against_name_search(spark, folder):
    facts = brute.facts(folder)
    filed = [r["path"] for r in brute.table(folder, "filed_files")]
    tops = {}
    for r in brute.table(folder, "folders"):
        if r["parent"] == "":
            tops.setdefault(brute.expected_name(r["name"], "dir"), set()).add(r["tree"])
    both = {c for c, t in tops.items() if t == {"inbox", "filed"}}
    found = {}
    import re

    for p in filed:
        if "/" in p:
            c = brute.expected_name(p.split("/")[0], "dir")
            n = p.rpartition("/")[2]
            found.setdefault(c, set()).update({n, re.sub(r"_[0-9]+\.pdf$", ".pdf", n)})
    expected = {}
    for path, f in facts.items():
        if f["status"] not in pdf.OPENS or "/" not in path:
            continue
        c = brute.expected_name(path.split("/")[0], "dir")
        if c not in both:
            continue
        miss = [k for k in range(1, f["declared_pages"] + 1) if brute.page_name(path, k)[1] not in found.get(c, set())]
        if miss:
            expected[path] = (c, miss, len(miss))
    got = {r.path: (r.customer, list(r.missing), r.n_missing) for r in jobs.missing_pages(spark, folder).collect()}
    assert got == expected


def test_orphan_outputs_against_listed_names(spark, folder):
    import re

    facts = brute.facts(folder)
    known = set()
    for path, f in facts.items():
        if f["status"] in pdf.OPENS:
            for k in range(1, f["real_pages"] + 1):
                known.add(brute.page_name(path, k))
    for r in brute.table(folder, "done_ledger"):
        p = re.sub(r"\r$", "", r["path"])
        for k in range(1, 1000):
            known.add(brute.page_name(p, k))
    expected = set()
    for r in brute.table(folder, "filed_files"):
        d, _, n = r["path"].rpartition("/")
        if re.fullmatch(r"page_[0-9]+_backup\.pdf", n):
            continue
        forms = {n, re.sub(r"_[0-9]+\.pdf$", ".pdf", n)}
        if not any((d, f) in known for f in forms):
            expected.add((r["path"], d))
    got = {(r.path, r.out_dir) for r in jobs.orphan_outputs(spark, folder).collect()}
    assert got == expected


def test_sampling_is_reproducible_and_exact(spark, small):
    a = sorted(r.path for r in jobs.sample_documents(spark, small, seed=3).collect())
    b = sorted(r.path for r in jobs.sample_documents(spark, small, seed=3).collect())
    assert a == b and len(a) == len(set(a)) == min(10, sum(1 for f in brute.facts(small).values() if f["status"] in pdf.OPENS))
    many = jobs.sample_documents(spark, small, seed=3, n=10_000).count()
    assert many == sum(1 for f in brute.facts(small).values() if f["status"] in pdf.OPENS)


def test_sampling_does_not_depend_on_partitioning(spark, small):
    from scanfiler.operators import sampling

    facts = spark.createDataFrame([(f"doc{i}.pdf",) for i in range(500)], "path string")
    one = sorted(r.path for r in sampling.sample_documents(facts.repartition(1), 9, 25).collect())
    many = sorted(r.path for r in sampling.sample_documents(facts.repartition(13), 9, 25).collect())
    assert one == many and len(one) == 25


def test_augment_rotations_rate_and_truth(spark, medium):
    rows = jobs.augment_rotations(spark, medium, seed=11).collect()
    turned = sum(1 for r in rows if r.injected_angle != 0)
    assert 0.75 < turned / len(rows) < 0.85
    assert {r.injected_angle for r in rows} == {0, 90, 180, 270}


def test_shuffle_pages_positions(spark, medium):
    capped = jobs.shuffle_pages(spark, medium, seed=5).collect()
    assert [r.position for r in sorted(capped, key=lambda r: r.position)] == list(range(1, len(capped) + 1))
    everything = jobs.shuffle_pages(spark, medium, seed=5, page_cap=None).collect()
    assert len(everything) >= len(capped)
    assert sorted(r.position for r in everything) == list(range(1, len(everything) + 1))
    assert len({(r.path, r.page_no) for r in everything}) == len(everything)
    first = {r.position: (r.path, r.page_no) for r in everything if r.position <= len(capped)}
    assert first == {r.position: (r.path, r.page_no) for r in capped}
