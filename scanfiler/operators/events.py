"""File-system notifications from the inbox watcher: arrivals, lateness and stale files.

An arrival is a ``created`` event of a non-directory whose path ends in
``.pdf`` (any case), or a ``moved`` event whose destination does; a move
arrives at its destination, which is how files written under a temporary
name (``x.pdf.part``) become visible. Event ids give the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfiler.functions import paths as P
from scanfiler.operators.ordering import max_before

LATE_AFTER_SECONDS = 600
STALE_AFTER_DAYS = 30


def arrival_path() -> F.Column:
    """Where an event makes a PDF arrive, or null when it is not an arrival."""
    created = (F.col("event") == "created") & ~F.coalesce("is_directory", F.lit(False)) & P.is_pdf_name("path")
    moved = (F.col("event") == "moved") & F.coalesce(P.is_pdf_name("dest_path"), F.lit(False))
    return F.when(created, F.col("path")).when(moved, F.col("dest_path"))


def arrival_events(events: DataFrame) -> DataFrame:
    """Arrival events, repeats included: ``event_id, ts, arrived``."""
    return events.select("event_id", "ts", arrival_path().alias("arrived")).filter(F.col("arrived").isNotNull())


def arrivals_from_events(events: DataFrame) -> DataFrame:
    """One row per arriving PDF path: first arrival, its time, arrival count and later deletion."""
    keyed = events.select(
        F.coalesce(arrival_path(), F.when(F.col("event") == "deleted", F.col("path"))).alias("path"),
        "event_id",
        "ts",
        arrival_path().isNotNull().alias("_arrival"),
        (F.col("event") == "deleted").alias("_deleted"),
    ).filter(F.col("path").isNotNull())
    return arrivals_from_keyed(keyed)


def arrivals_from_keyed(keyed: DataFrame) -> DataFrame:
    """The aggregation of :func:`arrivals_from_events`, also used by its streaming form."""
    per_path = keyed.groupBy("path").agg(
        F.min(F.when(F.col("_arrival"), F.col("event_id"))).alias("first_event_id"),
        F.min_by("ts", F.when(F.col("_arrival"), F.col("event_id"))).alias("first_ts"),
        F.count_if(F.col("_arrival")).alias("arrivals"),
        F.max(F.when(F.col("_deleted"), F.col("event_id"))).alias("_last_delete"),
    )
    return per_path.filter(F.col("arrivals") > 0).select(
        "path",
        "first_event_id",
        "first_ts",
        "arrivals",
        F.coalesce(F.col("_last_delete") > F.col("first_event_id"), F.lit(False)).alias("deleted"),
    )


def with_high_ts(events: DataFrame) -> DataFrame:
    """Add ``high_ts``: the latest ``ts`` among events with a smaller id (null for the first).

    A running maximum over the whole event order, computed in range slices so
    that no single task sees every event.
    """
    return max_before(events, [], ["event_id"], "ts", "high_ts")


def late_events(events: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Events that arrived more than ``late_after_seconds`` behind the latest earlier event."""
    marked = with_high_ts(events.select("event_id", "ts", "event", "path"))
    lag = P.seconds_between("high_ts", "ts")
    return marked.filter(lag > late_after_seconds).select("event_id", "ts", "event", "path", lag.alias("lag_s"))


def stale_arrivals(inbox_files: DataFrame, arrivals: DataFrame, days: int = STALE_AFTER_DAYS) -> DataFrame:
    """PDFs whose file time is more than ``days`` before their first arrival event."""
    joined = inbox_files.select("path", "modified").join(arrivals.select("path", "first_ts"), "path")
    age = P.seconds_between("first_ts", "modified") / F.lit(86_400.0)
    return joined.filter(age > days).select("path", "modified", "first_ts", age.alias("age_days"))


def hourly_arrivals(events_with_high: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Arrivals, distinct arriving paths and late arrivals per UTC hour of event time.

    ``events_with_high`` is the event table with ``high_ts`` from
    :func:`with_high_ts` (or its streaming equivalent).
    """
    arrivals = events_with_high.select(
        P.utc_hour("ts").alias("hour"),
        arrival_path().alias("arrived"),
        (P.seconds_between("high_ts", "ts") > late_after_seconds).alias("_late"),
    ).filter(F.col("arrived").isNotNull())
    return arrivals.groupBy("hour").agg(
        F.count("*").alias("arrivals"),
        F.count_distinct("arrived").alias("distinct_paths"),
        F.count_if(F.coalesce("_late", F.lit(False))).alias("late"),
    )
