"""Filing arriving inbox files continuously, surviving stops and restarts.

Each micro-batch of arriving files is filed by
:func:`scanfiler.plans.archive.file_archive` under a batch id fixed by the
stream's epoch, so a replayed epoch finds its stored plan, reuses its names
and writes no page twice. The ledger and the filed tree grow with every
batch and count as occupied and finished for later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanfiler.plans import archive as filing
from scanfiler.plans.pages import filed_pages
from scanfiler.sources.folders import is_complete
from scanfiler.sources.ledger import Ledger
from scanfiler.sources.pagefiles import register
from scanfiler.streaming.sources import run_to_end


def run_stream_archive(
    spark: SparkSession,
    files: DataFrame,
    trials: DataFrame,
    filed_files: DataFrame,
    base_ledger: DataFrame,
    run: filing.ArchiveRun,
    checkpoint: str,
) -> DataFrame:
    """Run the filing stream over everything available; return what happened to every page."""
    first_batch = Ledger(spark, run.ledger_root).next_batch_id(base_ledger.select("batch_id"))
    first_batch = _fixed_first_batch(spark, checkpoint, first_batch)

    # The stream runs each batch in a copy of the session made at start, and
    # data sources are registered per session: register the page writer first.
    register(spark)

    def file_batch(batch: DataFrame, epoch: int) -> None:
        register(batch.sparkSession)
        filing.file_archive(
            spark, batch, trials, filed_files, run, base_ledger=base_ledger, batch_id=first_batch + epoch
        )

    run_to_end(files.writeStream.foreachBatch(file_batch).option("checkpointLocation", checkpoint))
    return filed_pages(spark, run)


def _fixed_first_batch(spark: SparkSession, checkpoint: str, proposed: int) -> int:
    """The batch id of epoch 0, stored next to the checkpoint on first start."""
    marker = f"{checkpoint.rstrip('/')}-first-batch"
    if is_complete(spark, marker):
        return int(spark.read.parquet(marker).first()[0])
    spark.createDataFrame([(proposed,)], "first_batch long").write.mode("overwrite").parquet(marker)
    return proposed
