"""Deciding when an arriving file is ready to read, from repeated size checks.

A file is ready at the first poll where the last three successful size checks
agree on a size above zero and the file could be opened. Only the first 20
polls count; a failed check (null size) uses up its poll. A file that never
settles is ``timeout`` once it has been polled 20 times, else still
``pending``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanfiler.functions import paths as P

MAX_POLLS = 20
STABLE_CHECKS = 3


def ready_polls(polls: DataFrame, max_polls: int = MAX_POLLS) -> DataFrame:
    """The polls at which a file is ready, with the size then: ``path, poll_no, size``.

    The window holds one file's polls, at most ``max_polls`` rows after the
    filter, so no group grows with the data.
    """
    checks = polls.distinct().filter((F.col("poll_no") <= max_polls) & F.col("size").isNotNull())
    # Two differing rows for one poll number are taken in the order they were polled.
    w = Window.partitionBy("path").orderBy("poll_no", "polled_at")
    stable = (
        (F.col("size") > 0)
        & (F.lag("size", 1).over(w) == F.col("size"))
        & (F.lag("size", 2).over(w) == F.col("size"))
        & F.coalesce("readable", F.lit(False))
    )
    return checks.withColumn("_ready", stable).filter("_ready").select("path", "poll_no", "polled_at", "size")


def ready_files(polls: DataFrame, max_polls: int = MAX_POLLS) -> DataFrame:
    """One row per polled file: ``path, status, ready_poll, size``."""
    first = (
        ready_polls(polls, max_polls)
        .groupBy("path")
        .agg(F.min_by(F.struct("poll_no", "size", "polled_at"), F.struct("poll_no", "polled_at")).alias("_r"))
    )
    seen = polls.groupBy("path").agg(F.max("poll_no").alias("_last"))
    out = seen.join(first, "path", "left")
    return out.select(
        "path",
        F.when(F.col("_r").isNotNull(), "ready")
        .when(F.col("_last") >= max_polls, "timeout")
        .otherwise("pending")
        .alias("status"),
        F.col("_r.poll_no").cast("int").alias("ready_poll"),
        F.col("_r.size").cast("bigint").alias("size"),
    )


def admission_latency(polls: DataFrame, max_polls: int = MAX_POLLS) -> DataFrame:
    """Seconds from a file's first size check to its ready poll, per UTC day of the first check."""
    at_ready = (
        ready_polls(polls, max_polls)
        .groupBy("path")
        .agg(F.min_by("polled_at", F.struct("poll_no", "polled_at")).alias("ready_at"))
    )
    first = polls.groupBy("path").agg(F.min("polled_at").alias("first_at"))
    latency = at_ready.join(first, "path").select(
        P.utc_day("first_at").alias("day"), P.seconds_between("ready_at", "first_at").alias("latency_s")
    )
    return latency.groupBy("day").agg(
        F.count("*").alias("ready"), F.avg("latency_s").alias("mean_s"), F.max("latency_s").alias("max_s")
    )
