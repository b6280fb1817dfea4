"""Admitting arriving files from a stream of size checks, with state per file.

Each file keeps the size checks seen so far (at most the first 20 polls
count, so the state is small) and re-decides its status whenever new checks
arrive, whatever their order. A decision is final once every poll up to it
has been seen. The file's checks are dropped then; a mark that it was decided
stays for a while, so that checks still on their way open no new state. The
mark, and the checks of a file that nobody checks any more, expire.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from scanfiler.operators.readiness import MAX_POLLS, STABLE_CHECKS

OUTPUT = "path string, status string, ready_poll int, size bigint, decided boolean"
STATE = "checks array<struct<poll_no:int, polled_at:long, size:long, readable:boolean>>, decided boolean"

# How long a decided file is remembered, and how long one may go without a check before it is given up.
REMEMBER_MS = 24 * 3600 * 1000
GIVE_UP_MS = 90 * REMEMBER_MS


def decide(checks: list[tuple], max_polls: int = MAX_POLLS) -> tuple[str, int | None, int | None, bool]:
    """Status, ready poll, size and whether the decision is final, from ``(poll_no, polled_at, size, readable)``."""
    rows = sorted(set(checks), key=lambda c: (c[0], c[1]))
    polls = {c[0] for c in rows}
    usable = [c for c in rows if c[0] <= max_polls and c[2] is not None]
    for i in range(STABLE_CHECKS - 1, len(usable)):
        window = usable[i - STABLE_CHECKS + 1 : i + 1]
        poll_no, _, size, readable = usable[i]
        if size > 0 and all(w[2] == size for w in window) and readable:
            final = all(p in polls for p in range(1, poll_no + 1))
            return "ready", poll_no, size, final
    if rows and max(polls) >= max_polls:
        return "timeout", None, None, all(p in polls for p in range(1, max_polls + 1))
    return "pending", None, None, False


def checks_of(frame: pd.DataFrame) -> list[tuple]:
    """The size checks in a frame as ``(poll_no, polled_at, size, readable)``."""
    return [
        (int(row.poll_no), int(row.polled_at), None if pd.isna(row.size) else int(row.size), bool(row.readable))
        for row in frame[["poll_no", "polled_at", "size", "readable"]].itertuples(index=False)
    ]


def follow(state: GroupState, new: list[tuple], max_polls: int) -> tuple[str, int | None, int | None, bool] | None:
    """Add checks to a file's state and decide anew; None if it was decided before."""
    checks, decided = state.get if state.exists else ([], False)
    if decided:
        state.update(([], True))
        state.setTimeoutDuration(REMEMBER_MS)
        return None
    checks = sorted({*map(tuple, checks or []), *new}, key=lambda c: (c[0], c[1]))
    found = decide(checks, max_polls)
    state.update(([], True) if found[3] else (checks, False))
    state.setTimeoutDuration(REMEMBER_MS if found[3] else GIVE_UP_MS)
    return found


def _track(max_polls: int):
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        found = follow(state, [check for frame in frames for check in checks_of(frame)], max_polls)
        if found is None:
            return
        status, poll, size, final = found
        yield pd.DataFrame(
            {
                "path": [key[0]],
                "status": [status],
                "ready_poll": pd.array([poll], dtype="Int32"),
                "size": pd.array([size], dtype="Int64"),
                "decided": [final],
            }
        )

    return update


def ready_files_stream(polls: DataFrame, max_polls: int = MAX_POLLS) -> DataFrame:
    """The current decision for each file whose checks arrived in a micro-batch."""
    rows = polls.select(
        "path",
        "poll_no",
        F.unix_micros("polled_at").alias("polled_at"),
        "size",
        F.coalesce("readable", F.lit(False)).alias("readable"),
    )
    return rows.groupBy("path").applyInPandasWithState(
        _track(max_polls), OUTPUT, STATE, "update", GroupStateTimeout.ProcessingTimeTimeout
    )


def run_ready_files_stream(spark: SparkSession, polls: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Run the readiness stream over everything available; return each file's latest decision.

    Every micro-batch writes its decisions to its own folder of the sink
    (replacing it if the batch is replayed); the result is each path's first
    final decision, or its latest one while it is undecided.
    """
    from scanfiler.streaming.sources import run_to_end

    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")

    writer = ready_files_stream(polls).writeStream.outputMode("update").foreachBatch(write)
    run_to_end(writer.option("checkpointLocation", checkpoint))
    return latest_decisions(spark, sink)


def latest_decisions(spark: SparkSession, sink: str) -> DataFrame:
    decisions = spark.read.parquet(sink)
    # Final decisions come first (earliest epoch), then undecided ones (latest epoch).
    rank = F.struct(F.col("decided"), F.when(F.col("decided"), -F.col("epoch")).otherwise(F.col("epoch")))
    latest = decisions.groupBy("path").agg(F.max_by(F.struct("status", "ready_poll", "size"), rank).alias("d"))
    return latest.select("path", "d.status", "d.ready_poll", "d.size")

