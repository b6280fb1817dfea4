"""Watcher notifications as a stream: arrivals per path and arrivals per hour.

Arrivals per path are a streaming aggregation keyed by path; each micro-batch
emits the paths it changed and the latest row per path is the result, equal
to :func:`scanfiler.operators.events.arrivals_from_events` over the same
events.

Hourly counts need, for each event, the latest time among all events with a
smaller id. That is event-time state carried from one micro-batch to the
next: the latest time seen so far, and per hour the arrivals, their paths
and the late ones, so notifications that arrive late still count in the hour
they happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfiler.functions import paths as P
from scanfiler.operators import events as E
from scanfiler.sources.folders import exists
from scanfiler.streaming.sources import run_to_end


def keyed_events(events: DataFrame) -> DataFrame:
    """Arrival and deletion events keyed by the path they concern."""
    return events.select(
        F.coalesce(E.arrival_path(), F.when(F.col("event") == "deleted", F.col("path"))).alias("path"),
        "event_id",
        "ts",
        E.arrival_path().isNotNull().alias("_arrival"),
        (F.col("event") == "deleted").alias("_deleted"),
    ).filter(F.col("path").isNotNull())


def arrivals_stream(events: DataFrame) -> DataFrame:
    """Per path: first arrival id and time, arrival count and last deletion id, updated per batch."""
    return keyed_events(events).groupBy("path").agg(
        F.min(F.when(F.col("_arrival"), F.col("event_id"))).alias("first_event_id"),
        F.min_by("ts", F.when(F.col("_arrival"), F.col("event_id"))).alias("first_ts"),
        F.count_if(F.col("_arrival")).alias("arrivals"),
        F.max(F.when(F.col("_deleted"), F.col("event_id"))).alias("_last_delete"),
    )


def run_arrivals_stream(spark: SparkSession, events: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Run the arrivals stream over everything available; return one row per arriving path."""

    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")

    writer = arrivals_stream(events).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    run_to_end(writer)
    latest = spark.read.parquet(sink).groupBy("path").agg(
        F.max_by(F.struct("first_event_id", "first_ts", "arrivals", "_last_delete"), "epoch").alias("a")
    )
    rows = latest.select("path", "a.*").filter(F.col("arrivals") > 0)
    return rows.select(
        "path",
        "first_event_id",
        "first_ts",
        "arrivals",
        F.coalesce(F.col("_last_delete") > F.col("first_event_id"), F.lit(False)).alias("deleted"),
    )


def run_hourly_arrivals_stream(
    spark: SparkSession,
    events: DataFrame,
    state_root: str,
    checkpoint: str,
    late_after_seconds: int = E.LATE_AFTER_SECONDS,
) -> DataFrame:
    """Count arrivals per UTC hour of event time as the notifications stream in.

    The state is keyed by epoch and kept in ``state_root`` next to the
    checkpoint: ``high/epoch=<n>`` holds the latest event time seen up to and
    including epoch ``n`` (one row), and ``hours/epoch=<n>`` the epoch's
    arrivals and late arrivals per ``(hour, path)``. An event is late when its
    time is more than ``late_after_seconds`` before the latest time of every
    earlier event: the earlier epochs' carried maximum, combined with a running
    maximum over the epoch's own events in id order. Watcher ids grow in the
    order of arrival, so earlier epochs hold the smaller ids. A replayed epoch
    reads the state of the epochs before it and replaces its own folders, so
    restarts give the same counts. Late events count in the hour they happened.
    """
    root = state_root.rstrip("/")

    def update(batch: DataFrame, epoch: int) -> None:
        rows = batch.select("event_id", "ts", "event", "path", "dest_path", "is_directory").persist()
        try:
            carried = _carried_high(spark, root, epoch)
            marked = E.with_high_ts(rows)
            if carried is not None:
                marked = marked.withColumn("high_ts", F.greatest("high_ts", F.lit(carried).cast("timestamp")))
            late = P.seconds_between("high_ts", "ts") > late_after_seconds
            per_pair = (
                marked.select(P.utc_hour("ts").alias("hour"), E.arrival_path().alias("arrived"), late.alias("_late"))
                .filter(F.col("arrived").isNotNull())
                .groupBy("hour", "arrived")
                .agg(F.count("*").alias("arrivals"), F.count_if(F.coalesce("_late", F.lit(False))).alias("late"))
            )
            per_pair.write.mode("overwrite").parquet(f"{root}/hours/epoch={epoch}")
            high = rows.agg(F.max("ts").alias("high"))
            if carried is not None:
                high = high.select(F.greatest("high", F.lit(carried).cast("timestamp")).alias("high"))
            high.coalesce(1).write.mode("overwrite").parquet(f"{root}/high/epoch={epoch}")
        finally:
            rows.unpersist()

    run_to_end(events.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))
    return hourly_state(spark, root)


def _carried_high(spark: SparkSession, root: str, epoch: int):
    """The latest event time of all epochs before ``epoch`` (None before the first)."""
    if not exists(spark, f"{root}/high"):
        return None
    highs = spark.read.parquet(f"{root}/high")
    return highs.filter(F.col("epoch") < epoch).agg(F.max("high")).first()[0]


def hourly_state(spark: SparkSession, state_root: str) -> DataFrame:
    """``hour, arrivals, distinct_paths, late`` from the per-epoch state of the hourly stream."""
    schema = "hour timestamp, arrived string, arrivals bigint, late bigint, epoch int"
    hours = f"{state_root.rstrip('/')}/hours"
    pairs = spark.read.schema(schema).parquet(hours) if exists(spark, hours) else spark.createDataFrame([], schema)
    return pairs.groupBy("hour").agg(
        F.sum("arrivals").cast("bigint").alias("arrivals"),
        F.count_distinct("arrived").alias("distinct_paths"),
        F.sum("late").cast("bigint").alias("late"),
    )
