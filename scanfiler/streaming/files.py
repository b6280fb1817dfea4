"""The inbox as a restartable stream: each arriving PDF once per path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanfiler.functions.paths import is_pdf_name
from scanfiler.streaming.sources import run_to_end


def stream_files(files: DataFrame) -> DataFrame:
    """Arriving PDFs (any case of ``.pdf``): ``path, modified, length``, each path once.

    Deduplication by path keeps one state entry per path seen, so a file that
    arrives again (overwritten, or moved back in) is not taken twice.
    """
    return files.filter(is_pdf_name("path")).select("path", "modified", "length").dropDuplicates(["path"])


def run_stream_files(spark: SparkSession, files: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Run :func:`stream_files` over everything available into a Parquet sink; return the sink.

    The file sink commits each micro-batch exactly once through its log, and
    the checkpoint records which source files were taken, so a stop and
    restart continues where it left off.
    """
    writer = stream_files(files).writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    run_to_end(writer)
    return spark.read.parquet(sink)
