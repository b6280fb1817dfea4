"""The detector loop: rising DPI until confident, failures as data, and the angle chosen from the trials."""

from scanfiler.operators.orientation import DetectorFailed, resolve_orientation, score_orientation


def test_trials_stop_when_confident_and_record_failures(spark):
    # Made-up page bytes that tell the stand-in detector how to behave.
    pages = spark.createDataFrame(
        [("a.pdf", 1, b"sure"), ("a.pdf", 2, b"unsure"), ("b.pdf", 1, b"late"), ("b.pdf", 2, b"broken")],
        "path string, page_no int, content binary",
    )

    def detect(page: bytes, dpi: int):
        if page == b"sure":
            return 90, 3.0
        if page == b"unsure":
            return (180, 1.0) if dpi < 400 else (0, 0.5)
        if page == b"late":
            if dpi == 200:
                raise DetectorFailed("too few characters")
            if dpi == 300:
                raise ValueError("render failed")
            return 270, 2.0
        raise RuntimeError("no page")

    trials = score_orientation(pages, detect).cache()
    got = sorted((r.path, r.page_no, r.trial, r.dpi, r.status, r.rotate, r.conf) for r in trials.collect())
    assert got == [
        ("a.pdf", 1, 1, 200, "ok", 90, 3.0),
        ("a.pdf", 2, 1, 200, "ok", 180, 1.0),
        ("a.pdf", 2, 2, 300, "ok", 180, 1.0),
        ("a.pdf", 2, 3, 400, "ok", 0, 0.5),
        ("b.pdf", 1, 1, 200, "osd_failed", 0, 0.0),
        ("b.pdf", 1, 2, 300, "error", None, None),
        ("b.pdf", 1, 3, 400, "ok", 270, 2.0),
        ("b.pdf", 2, 1, 200, "error", None, None),
        ("b.pdf", 2, 2, 300, "error", None, None),
        ("b.pdf", 2, 3, 400, "error", None, None),
    ]
    errors = [r.error for r in trials.collect() if r.status == "error"]
    assert all(e for e in errors) and any("render failed" in e for e in errors)

    angles = {(r.path, r.page_no): r.angle for r in resolve_orientation(trials).collect()}
    # Confident at once; the last fallback (not the most confident one); accepted at 400 DPI; nothing usable.
    assert angles == {("a.pdf", 1): 90, ("a.pdf", 2): 0, ("b.pdf", 1): 270, ("b.pdf", 2): 0}
