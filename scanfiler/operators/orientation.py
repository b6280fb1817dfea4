"""Page orientation: running a detector on pages, and choosing one angle per page.

A detector returns a clockwise correction (0, 90, 180 or 270) and a confidence
for a page rendered at some DPI. Trials run at rising DPI until one is
confident (confidence >= 2). Each trial has a status:

* ``ok``: the detector answered; confident answers are accepted, others
  become the fallback;
* ``osd_failed``: the detector reported that it could not decide; it counts as
  angle 0 at confidence 0 and replaces the fallback;
* ``error``: anything else went wrong; the fallback is kept.

Missing angles and confidences of ``ok`` trials count as 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfiler.functions import paths as P
from scanfiler.functions import pdf
from scanfiler.functions.names import strip_unicode_space

CONFIDENT = 2.0
DPIS = (200, 300, 400)

TRIALS = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("trial", T.IntegerType()),
        T.StructField("dpi", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("rotate", T.IntegerType()),
        T.StructField("conf", T.DoubleType()),
        T.StructField("error", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)


class DetectorFailed(Exception):
    """Raised by a detector that ran but could not decide the orientation."""


def text_layer_detector(page: bytes, dpi: int) -> tuple[int, float]:
    """Orientation from the page's text layer; the same at every DPI."""
    return pdf.text_orientation(page)


def _score_batches(detect: Callable[[bytes, int], tuple[int, float]], dpis: Sequence[int]):
    from datetime import datetime, timezone

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {f: [] for f in TRIALS.fieldNames()}
            for path, page_no, content in zip(
                batch.column("path").to_pylist(), batch.column("page_no").to_pylist(), batch.column("content").to_pylist()
            ):
                for trial, dpi in enumerate(dpis, start=1):
                    rotate, conf, error = None, None, None
                    try:
                        rotate, conf = detect(content, dpi)
                        rotate, conf, status = int(rotate or 0), float(conf or 0.0), "ok"
                    except DetectorFailed as exc:
                        rotate, conf, status, error = 0, 0.0, "osd_failed", str(exc)
                    except Exception as exc:  # any other failure is recorded on the trial and retried
                        status, error = "error", f"trial {trial} at {dpi} DPI: {type(exc).__name__}: {exc}"
                    for key, val in zip(
                        TRIALS.fieldNames(),
                        (path, page_no, trial, dpi, status, rotate, conf, error, datetime.now(timezone.utc)),
                    ):
                        out[key].append(val)
                    if status == "ok" and conf >= CONFIDENT:
                        break
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema(
                    [
                        ("path", pa.string()),
                        ("page_no", pa.int32()),
                        ("trial", pa.int32()),
                        ("dpi", pa.int32()),
                        ("status", pa.string()),
                        ("rotate", pa.int32()),
                        ("conf", pa.float64()),
                        ("error", pa.string()),
                        ("scored_at", pa.timestamp("us", tz="UTC")),
                    ]
                ),
            )

    return run


def score_orientation(
    pages: DataFrame,
    detect: Callable[[bytes, int], tuple[int, float]] = text_layer_detector,
    dpis: Sequence[int] = DPIS,
    partitions: int | None = None,
) -> DataFrame:
    """Run ``detect`` on every page at each DPI until confident; one row per trial.

    ``pages`` has ``path, page_no, content`` (one-page PDFs). Pages are
    hash-partitioned by ``(path, page_no)`` first, so the pages of one long
    document are scored by many tasks. ``detect(page, dpi)`` returns
    ``(rotate, conf)`` and raises :class:`DetectorFailed` when it cannot decide.
    """
    n = partitions or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = pages.filter(F.col("content").isNotNull()).select("path", "page_no", "content").repartition(
        n, "path", "page_no"
    )
    return spread.mapInArrow(_score_batches(detect, tuple(dpis)), TRIALS)


def distinct_trials(trials: DataFrame) -> DataFrame:
    """Trials with exact repeats removed."""
    return trials.distinct()


def resolve_orientation(trials: DataFrame) -> DataFrame:
    """One angle per page: first confident trial, else last fallback, else 0.

    ``source`` is ``accepted``, ``fallback`` or ``default``; ``trial_used`` is
    the deciding trial. A single aggregation by page, combined map-side.
    """
    rotate = F.when(F.col("status") == "osd_failed", F.lit(0)).otherwise(F.coalesce("rotate", F.lit(0)))
    accepted = (F.col("status") == "ok") & (F.coalesce("conf", F.lit(0.0)) >= CONFIDENT)
    fallback = F.col("status").isin("ok", "osd_failed")
    # Rows of one trial that disagree (a page scored again) are taken in time order.
    when = F.struct("trial", "scored_at")
    chosen = trials.groupBy("path", "page_no").agg(
        F.min_by(F.struct(F.col("trial").alias("t"), rotate.alias("r")), F.when(accepted, when)).alias("_acc"),
        F.max_by(F.struct(F.col("trial").alias("t"), rotate.alias("r")), F.when(fallback, when)).alias("_fb"),
    )
    acc = F.col("_acc.t").isNotNull()
    fb = F.col("_fb.t").isNotNull()
    return chosen.select(
        "path",
        "page_no",
        F.when(acc, F.col("_acc.r")).when(fb, F.col("_fb.r")).otherwise(F.lit(0)).cast("int").alias("angle"),
        F.when(acc, F.col("_acc.t")).when(fb, F.col("_fb.t")).cast("int").alias("trial_used"),
        F.when(acc, "accepted").when(fb, "fallback").otherwise("default").alias("source"),
    )


def trial_acceptance(trials: DataFrame) -> DataFrame:
    """Attempts, outcomes and acceptance rate per trial number and DPI."""
    t = distinct_trials(trials)
    accepted = (F.col("status") == "ok") & (F.coalesce("conf", F.lit(0.0)) >= CONFIDENT)
    return (
        t.groupBy("trial", "dpi")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("status") == "ok").alias("ok"),
            F.count_if(F.col("status") == "osd_failed").alias("osd_failed"),
            F.count_if(F.col("status") == "error").alias("errors"),
            F.count_if(accepted).alias("accepted"),
        )
        .withColumn("accept_rate", F.col("accepted") / F.col("attempts"))
    )


def orientation_summary(resolved: DataFrame) -> DataFrame:
    """Pages per customer folder, chosen angle and where the angle came from."""
    return resolved.groupBy(P.top_folder("path").alias("customer"), "angle", "source").agg(F.count("*").alias("pages"))


def detector_error_summary(trials: DataFrame) -> DataFrame:
    """Detector errors grouped by message (trimmed): trials, pages, first and last time seen."""
    errors = distinct_trials(trials).filter(F.col("status") == "error")
    return errors.groupBy(strip_unicode_space(F.col("error")).alias("message")).agg(
        F.count("*").alias("trials"),
        F.count_distinct("path", "page_no").alias("pages"),
        F.min("scored_at").alias("first_at"),
        F.max("scored_at").alias("last_at"),
    )
