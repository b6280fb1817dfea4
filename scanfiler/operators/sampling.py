"""Reproducible random samples of documents and pages, for building test files.

Every random draw is a seeded 64-bit hash of the row's identity (path, page
number) and a purpose tag, so a draw depends only on the seed and the row,
never on partitioning or row order. Ordering rows by such a hash is a uniform
random permutation; its first ``n`` rows are a uniform sample without
replacement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanfiler.operators.ordering import rank_within

ROTATE_PROBABILITY = 0.8
SAMPLE_SIZE = 10
PAGE_CAP = 30
TURNS = (90, 180, 270)

_UNIT = 1 << 53


def draw(seed: int, tag: str, *cols: str) -> Column:
    """A seeded 64-bit hash of the given columns, for one purpose (``tag``)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *[F.col(c) for c in cols])


def uniform(seed: int, tag: str, *cols: str) -> Column:
    """A seeded draw in [0, 1)."""
    return F.pmod(draw(seed, tag, *cols), F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def sample_documents(population: DataFrame, seed: int, n: int = SAMPLE_SIZE) -> DataFrame:
    """Exactly ``min(n, population)`` distinct paths, uniformly without replacement.

    Plans as a top-``n`` (``TakeOrderedAndProject``): each partition keeps its
    own ``n`` best keys, and only those reach the final merge.
    """
    keyed = population.select("path").distinct().withColumn("_key", draw(seed, "sample", "path"))
    return keyed.orderBy("_key", "path").limit(n).select("path")


def injected_angle(seed: int, p: float = ROTATE_PROBABILITY) -> Column:
    """0 with probability ``1 - p``, else 90, 180 or 270 with equal chance, per ``(path, page_no)``."""
    turn = F.lit(90) * (F.pmod(draw(seed, "angle", "path", "page_no"), F.lit(3)) + 1)
    return F.when(uniform(seed, "turn", "path", "page_no") < p, turn).otherwise(F.lit(0)).cast("int")


def augment_rotations(pages: DataFrame, seed: int, p: float = ROTATE_PROBABILITY) -> DataFrame:
    """Each page's injected turn (ground truth) and its new ``/Rotate``."""
    return pages.select(
        "path",
        "page_no",
        injected_angle(seed, p).alias("injected_angle"),
        "rotation",
    ).select("path", "page_no", "injected_angle", F.pmod(F.col("rotation") + F.col("injected_angle"), F.lit(360)).cast("int").alias("new_rotation"))


def shuffle_pages(pages: DataFrame, seed: int, page_cap: int | None = PAGE_CAP) -> DataFrame:
    """Pages in a seeded random order, numbered from 1; the first ``page_cap`` are kept.

    With a cap, the order is a top-``page_cap`` and numbering runs on those
    rows only. Without one (``None`` or 0), positions come from a ranking that
    splits the order into range slices, so no task holds every page.
    """
    keyed = pages.select("path", "page_no").withColumn("_key", draw(seed, "shuffle", "path", "page_no"))
    order = ["_key", "path", "page_no"]
    if page_cap:
        top = keyed.orderBy(*order).limit(int(page_cap))
        ranked = top.withColumn("position", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
    else:
        ranked = rank_within(keyed, [], order, out="position")
    return ranked.select(F.col("position").cast("int").alias("position"), "path", "page_no")
