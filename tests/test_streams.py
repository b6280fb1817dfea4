"""Stream forms over a real folder tree: files taken once per path across a restart."""

import os

from scanfiler.streaming.files import run_stream_files
from scanfiler.streaming.sources import inbox_stream


def _put(root, rel, data, mtime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    os.utime(path, (mtime, mtime))


def test_binary_file_stream_takes_each_pdf_once_across_a_restart(spark, tmp_path):
    inbox, sink, checkpoint = str(tmp_path / "inbox"), str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    old = 1_600_000_000  # a file time years before the stream starts
    # Made-up document bytes; only names, sizes and times matter here.
    _put(inbox, "Cliente A/Documenti 2026/a.pdf", b"%PDF-1.4 a", old)
    _put(inbox, "Cliente A/b.PDF", b"%PDF-1.4 bb", old)
    _put(inbox, "Cliente A/notes.txt", b"text", old)
    first = run_stream_files(spark, inbox_stream(spark, inbox, fmt="binaryFile", max_files_per_trigger=1), sink, checkpoint)
    assert sorted((r.path, r.length) for r in first.collect()) == [
        ("Cliente A/Documenti 2026/a.pdf", 10),
        ("Cliente A/b.PDF", 11),
    ]
    # New arrivals after a stop; an already taken file is rewritten with the same name.
    _put(inbox, "Cliente B/c.Pdf", b"%PDF-1.4 ccc", old + 100)
    _put(inbox, "Cliente A/b.PDF", b"%PDF-1.4 bb changed", old + 200)
    second = run_stream_files(spark, inbox_stream(spark, inbox, fmt="binaryFile", max_files_per_trigger=1), sink, checkpoint)
    rows = sorted((r.path, r.length) for r in second.collect())
    assert [p for p, _ in rows] == ["Cliente A/Documenti 2026/a.pdf", "Cliente A/b.PDF", "Cliente B/c.Pdf"]
    assert dict(rows)["Cliente A/b.PDF"] == 11
