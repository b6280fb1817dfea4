"""What pages say: drawn strings, removable sources and the word index, against plain-Python computations."""

import os
import re
from collections import Counter, defaultdict

import pytest

from scanfiler import jobs
from scanfiler.functions import pdf
from scanfiler.functions.page_text import drawn_strings, page_strings
from scanfiler.operators.page_text import removable_sources, word_index
from scanfiler.sources.tables import SCHEMAS
from tests import brute
from tests.test_filing import _pdf


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def shown(content):
    """The strings of every page of a generated file, which draws them all with ``(...) Tj`` and without escapes."""
    if pdf.describe(content)["status"] not in pdf.OPENS:
        return None
    return [re.findall(r"\(([^()]*)\) Tj", pdf.decoded_content(page).decode("latin-1")) for page in pdf.Document(content).pages()]


@pytest.mark.parametrize(
    "content, strings",
    [
        (rb"BT /F1 9 Tf (a\(b\)) Tj (c(d)e) ' ET", ["a(b)", "c(d)e"]),
        (rb"[(Stra) -20 (\337e)] TJ <4142 4> Tj", ["Stra", "\xdfe", "AB@"]),
        (b"(one\\\ntwo\\n) Tj % (remark) Tj\n1 2 (three) \" (unused) Td", ["onetwo\n", "three"]),
        (b"/Tag <</Alt (hidden)>> BDC (seen) Tj EMC BI /W 1 ID (x) Tj\x00 EI (after) Tj", ["seen", "after"]),
        (b"", []),
    ],
)
def test_only_drawn_strings_are_read(content, strings):
    assert drawn_strings(content) == strings


def test_files_that_do_not_open_have_no_pages():
    assert page_strings(None) is None and page_strings(b"no document") is None
    assert page_strings(_pdf(b"(a) Tj", b"")) == [["a"], []]


def test_removable_sources_of_an_archive(spark, folder):
    held = defaultdict(set)
    for row in brute.table(folder, "filed_files"):
        parent, _, name = row["path"].rpartition("/")
        if not re.fullmatch(r"page_[0-9]+_backup\.pdf", name):
            held[parent].update(map(tuple, shown(row["content"]) or []))
    done, expected = {r["path"].removesuffix("\r") for r in brute.table(folder, "done_ledger")}, {}
    for row in brute.table(folder, "inbox_files"):
        if row["path"] in done and brute.is_pdf(row["path"]):
            pages, home = shown(row["content"]) or [], held[brute.page_name(row["path"], 1)[0]]
            lost = [i for i, page in enumerate(pages, 1) if not "".join(page).strip() or tuple(page) not in home]
            expected[row["path"]] = (len(pages), lost, bool(pages) and not lost)
    rows = jobs.removable_sources(spark, folder).collect()
    assert {r.path: (r.pages, r.lost, r.removable) for r in rows} == expected and len(rows) == len(expected) > 0


def test_pages_are_safe_only_in_their_own_folder(spark):
    """Made-up files: a held document, one with a page elsewhere and a blank one, one held by a backup only, one that does not open."""
    one, two, blank = b"(one) Tj", b"(two) Tj", b"( ) Tj"
    inbox = {"a/x.pdf": _pdf(one, one), "a/y.PDF": _pdf(one, two, blank), "b/z.pdf": _pdf(one), "b/bad.pdf": b"bad", "a/new.pdf": _pdf(one), "top.pdf": _pdf(two)}
    filed = {"a/any.pdf": _pdf(blank, one), "a/sub/y.pdf": _pdf(two), "b/page_1_backup.pdf": _pdf(one), "b/bad.pdf": b"bad"}
    tables = [spark.createDataFrame([(path, None, 1, bytearray(data)) for path, data in files.items()], SCHEMAS["filed_files"]) for files in (inbox, filed)]
    ledger = spark.createDataFrame([(path,) for path in inbox if path != "a/new.pdf"] + [("a/x.pdf\r",)], "path string")
    found = {r.path: (r.pages, r.lost, r.removable) for r in removable_sources(tables[0], ledger, tables[1]).collect()}
    assert found == {"top.pdf": (1, [1], False), "a/x.pdf": (2, [], True), "a/y.PDF": (3, [2, 3], False), "b/z.pdf": (1, [1], False), "b/bad.pdf": (0, [], False)}
    assert removable_sources(tables[0].limit(0), ledger, tables[1]).count() == 0


def test_word_index_of_an_archive(spark, folder, tmp_path):
    hits = Counter()
    for row in brute.table(folder, "filed_files"):
        for page in shown(row["content"]) or []:
            hits.update((word.lower(), row["path"]) for string in page for word in re.findall(r"[^\W_]+", string))
    files = Counter(word for word, _ in hits)
    rows = jobs.index_filed_text(spark, folder, str(tmp_path)).collect()
    assert {(r.word, r.path): (r.hits, r.files) for r in rows} == {key: (n, files[key[0]]) for key, n in hits.items()}
    assert len(rows) == len(hits) > 0


def test_words_end_at_string_ends_and_underscores(spark):
    rows = [("a.pdf", None, 1, bytearray(_pdf(b"(Caff\\350_no 12) Tj (CAFF) Tj (\\310) Tj", b"(12,caff\\350) Tj"))), ("b.pdf", None, 1, bytearray(b"bad"))]
    found = word_index(spark.createDataFrame(rows, SCHEMAS["filed_files"])).collect()
    assert {r.word: r.hits for r in found} == {"caff\xe8": 2, "no": 1, "12": 2, "caff": 1, "\xe8": 1}


def test_counted_words_are_not_dealt_again(spark, capsys):
    """The number of files joins each word where its rows lie, as rows with a path each are many times the text."""
    files = spark.createDataFrame([(path, None, 1, bytearray(_pdf(b"(one two) Tj"))) for path in ("a.pdf", "b.pdf", "b.pdf")], SCHEMAS["filed_files"])
    index = word_index(files)
    capsys.readouterr()
    index.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(map(tuple, index.collect())) == [("one", "a.pdf", 1, 2), ("one", "b.pdf", 2, 2), ("two", "a.pdf", 1, 2), ("two", "b.pdf", 2, 2)]
