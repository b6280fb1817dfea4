"""Which way up scanned page images stand, learned from pages that someone has checked.

A page image is judged by the small patterns of dots that its print is made of:
every 4 x 4 window of the picture. Upright pages tell how common each pattern
is; the page is then tried at all four angles, and the one at which its patterns
are likeliest wins. Turning a page only turns its patterns, so upright pages are
all that has to be learned from.

Checked pages are dealt into folds by their picture. A page is always judged by
what the other folds have taught, so no page, nor a copy of it, is judged by a
model that has learned from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfiler.operators.orientation import CONFIDENT
from scanfiler.session import ship_package

SIDE = 4
PATTERNS = 1 << SIDE * SIDE
FOLDS = 5
ANGLES = (0, 90, 180, 270)

# A page with fewer dots of ink than this is no test of the model.
MIN_INK = 200


def picture(pixels: bytes | None, width: int, height: int) -> np.ndarray | None:
    """The page as rows of dots, 1 for ink; None if the bytes are missing or of another size."""
    if pixels is None or width % 8 or len(pixels) * 8 != width * height or not pixels:
        return None
    return np.unpackbits(np.frombuffer(pixels, np.uint8)).reshape(height, width)


def pattern_counts(page: np.ndarray) -> np.ndarray:
    """How often each pattern is in the picture; the empty one doesn't count."""
    high, wide = (max(0, n - SIDE + 1) for n in page.shape)
    codes = np.zeros((high, wide), np.int32)
    for bit in range(SIDE * SIDE):
        row, column = divmod(bit, SIDE)
        codes |= page[row : row + high, column : column + wide].astype(np.int32) << bit
    counts = np.bincount(codes.ravel(), minlength=PATTERNS)
    counts[0] = 0
    return counts


@lru_cache(maxsize=1)
def turned_patterns() -> np.ndarray:
    """``(4, patterns)``: what each pattern becomes when it is turned clockwise by 0, 90, 180 and 270 degrees."""
    bits = (np.arange(PATTERNS)[:, None] >> np.arange(SIDE * SIDE)) & 1
    squares = bits.reshape(-1, SIDE, SIDE)
    return np.array([(np.rot90(squares, -k, axes=(1, 2)).reshape(PATTERNS, -1) << np.arange(SIDE * SIDE)).sum(axis=1) for k in range(4)])


def judge(page: np.ndarray, learned: np.ndarray) -> tuple[int, float]:
    """The clockwise correction that turns the page upright, and how sure that is.

    ``learned`` counts the patterns of upright pages. The confidence tells by how
    many standard errors the best angle leads over the next one; windows overlap,
    so a page counts as having only a ``SIDE``-th of its evidence. Without ink, or
    if nothing was learned, it is 0.
    """
    counts = pattern_counts(page)
    found = np.flatnonzero(counts)
    if not len(found) or not learned.any():
        return 0, 0.0
    weights = counts[found]
    logs = np.log(learned + 0.5)[turned_patterns()[:, found]]
    order = np.argsort(-(logs @ weights), kind="stable")
    lead = logs[order[0]] - logs[order[1]]
    mean = np.average(lead, weights=weights)
    spread = np.sqrt(np.average((lead - mean) ** 2, weights=weights))
    return ANGLES[order[0]], float(mean * np.sqrt(weights.sum()) / spread / SIDE) if spread else 0.0


def with_fold(scans: DataFrame) -> DataFrame:
    """``scans`` with the fold that each picture belongs to; equal pictures share one."""
    return scans.withColumn("fold", F.pmod(F.xxhash64("pixels"), F.lit(FOLDS)).cast("int"))


def learn_patterns(scans: DataFrame) -> np.ndarray:
    """``(folds, patterns)``: how often each pattern is in the checked pages of each fold.

    Every task sums up its own pages, so what is shuffled and brought together
    has at most one number for each fold and pattern, however many pages there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, PATTERNS), np.int64)
        for batch in batches:
            for pixels, width, height, fold in zip(*(batch[c].to_pylist() for c in ("pixels", "width", "height", "fold")), strict=True):
                if (page := picture(pixels, width, height)) is not None:
                    sums[fold] += pattern_counts(page)
        fold, pattern = np.nonzero(sums)
        yield pa.record_batch([pa.array(fold), pa.array(pattern), pa.array(sums[fold, pattern])], ["fold", "pattern", "n"])

    ship_package(scans.sparkSession)
    checked = with_fold(scans.where("checked_upright AND pixels IS NOT NULL")).select("pixels", "width", "height", "fold")
    summed = checked.mapInArrow(count, "fold long, pattern long, n long").groupBy("fold", "pattern").agg(F.sum("n").alias("n")).toArrow()
    learned = np.zeros((FOLDS, PATTERNS), np.int64)
    learned[summed["fold"].to_numpy(), summed["pattern"].to_numpy()] = summed["n"].to_numpy()
    return learned


def _judged(scans: DataFrame, turns: tuple[int, ...]) -> DataFrame:
    """``(page_id, turn, ink, angle, confidence)``: every page judged once for each clockwise ``turn`` given to it first."""
    learned = learn_patterns(scans)
    others = scans.sparkSession.sparkContext.broadcast(learned.sum(axis=0) - learned)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place, (pixels, width, height, fold) in enumerate(zip(*(batch[c].to_pylist() for c in ("pixels", "width", "height", "fold")), strict=True)):
                page = picture(pixels, width, height)
                for turn in turns:
                    angle, confidence = (0, 0.0) if page is None else judge(np.rot90(page, -turn // 90), others.value[fold])
                    rows.append((place, turn, 0 if page is None else int(page.sum()), angle, confidence))
            place, turn, ink, angle, confidence = zip(*rows, strict=True) if rows else ((),) * 5
            found = [pa.array(turn, pa.int32()), pa.array(ink, pa.int64()), pa.array(angle, pa.int32()), pa.array(confidence, pa.float64())]
            yield pa.record_batch([batch["page_id"].take(pa.array(place, pa.int64())), *found], ["page_id", "turn", "ink", "angle", "confidence"])

    dealt = with_fold(scans).select("page_id", "pixels", "width", "height", "fold")
    return dealt.mapInArrow(detect, "page_id long, turn int, ink long, angle int, confidence double")


def detect_orientation(scans: DataFrame) -> DataFrame:
    """``(page_id, angle, confidence)``: the clockwise correction of each page image, learned from the checked ones.

    A page without a usable picture, or without ink, has angle 0 and confidence 0.
    """
    return _judged(scans, (0,)).select("page_id", "angle", "confidence")


def evaluate_orientation(scans: DataFrame) -> DataFrame:
    """How many checked pages are set right after being turned by each angle.

    One row for each ``injected_angle``: the test ``pages``, how many were judged
    ``correct``, how many with enough confidence to be ``accepted``, and how many
    of these correctly. Test pages have a usable picture with some ink on it.
    """
    judged = _judged(scans.where("checked_upright"), ANGLES).where(F.col("ink") >= MIN_INK)
    right, sure = F.col("angle") == (360 - F.col("turn")) % 360, F.col("confidence") >= CONFIDENT
    counts = judged.groupBy(F.col("turn").alias("injected_angle")).agg(
        F.count("*").alias("pages"), F.count_if(right).alias("correct"), F.count_if(sure).alias("accepted"), F.count_if(right & sure).alias("accepted_correct")
    )
    angles = scans.sparkSession.range(4).select((F.col("id") * 90).cast("int").alias("injected_angle"))
    return angles.join(counts, "injected_angle", "left").na.fill(0)
