"""Orientation learned from page images: pages drawn for the tests with letters of made-up shapes."""

import numpy as np
import pytest

from scanfiler import jobs
from scanfiler.operators import page_images as images

SCHEMA = "page_id long, path string, page_no int, width int, height int, pixels binary, checked_upright boolean"


def drawn(rng, letters, lines=12):
    """An upright page: lines of letters, ragged on the right."""
    page = np.zeros((160, 120), np.uint8)
    for top in range(8, 8 + 10 * lines, 10):
        for left in range(8, int(rng.integers(40, 112)), 6):
            page[top : top + 7, left : left + 5] = letters[rng.integers(len(letters))]
    return page


def row(i, page, checked):
    return (i, f"s/{i}.pdf", 1, page.shape[1], page.shape[0], bytearray(np.packbits(page).tobytes()), checked)


@pytest.fixture(scope="module")
def scans(spark):
    rng = np.random.default_rng(5)
    letters = rng.integers(0, 2, (20, 7, 5), np.uint8)
    rows = [row(i, drawn(rng, letters), True) for i in range(60)]
    rows += [row(100 + i, np.rot90(drawn(rng, letters), -i), False) for i in range(4)]
    rows += [row(200, drawn(rng, letters, 0), True), (201, "s/a.pdf", 1, 120, 160, None, True), (202, "s/b.pdf", 1, 120, 160, bytearray(9), True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_turned_pages_are_set_right(scans):
    found = {r["page_id"]: (r["angle"], r["confidence"]) for r in images.detect_orientation(scans).collect()}
    assert [found[100 + i][0] for i in range(4)] == [0, 270, 180, 90]
    assert all(found[100 + i][1] >= 2 for i in range(4))
    assert found[200] == found[201] == found[202] == (0, 0.0)


def test_evaluation_counts_checked_pages_with_ink(scans):
    rows = sorted(map(tuple, images.evaluate_orientation(scans).collect()))
    assert [r[:2] for r in rows] == [(0, 60), (90, 60), (180, 60), (270, 60)]
    assert all(correct >= 54 and accepted_correct <= min(correct, accepted) for _, _, correct, accepted, accepted_correct in rows)
    none = images.evaluate_orientation(scans.where("NOT checked_upright"))
    assert sorted(map(tuple, none.collect())) == [(a, 0, 0, 0, 0) for a in (0, 90, 180, 270)]


def test_no_page_is_judged_by_what_it_taught(spark):
    """A lone checked page, and copies of it, get no judgement: nothing else has taught the model anything."""
    page = drawn(np.random.default_rng(1), np.random.default_rng(2).integers(0, 2, (9, 7, 5), np.uint8))
    copies = spark.createDataFrame([row(i, page, True) for i in range(5)], SCHEMA)
    assert images.learn_patterns(copies).any()
    assert {tuple(r)[1:] for r in images.detect_orientation(copies).collect()} == {(0, 0.0)}


def test_patterns_turn_with_the_page():
    page = np.random.default_rng(3).integers(0, 2, (30, 21), np.uint8)
    counts = images.pattern_counts(page)
    for quarter in range(4):
        turned = np.zeros_like(counts)
        np.add.at(turned, images.turned_patterns()[quarter], counts)
        assert np.array_equal(images.pattern_counts(np.rot90(page, -quarter)), turned)


def test_real_scans_are_mostly_right(spark, medium):
    rows = jobs.evaluate_orientation(spark, medium).collect()
    assert len(rows) == 4 and all(r["pages"] >= 50 and r["correct"] >= 0.9 * r["pages"] for r in rows)
