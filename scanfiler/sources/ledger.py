"""The ledger of finished documents, stored as Parquet with one folder per batch.

Each run that finishes documents appends one batch of rows (``path, status,
batch_id, recorded_at``) under ``batch_id=<n>``. Writing a batch replaces only
that batch's folder, so a replayed batch leaves the same rows behind. A reset
starts a new, empty ledger folder; old ledgers are left untouched.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfiler.sources.tables import SCHEMAS

LEDGER_SCHEMA = SCHEMAS["done_ledger"]


class Ledger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self) -> DataFrame:
        """All ledger rows; empty when nothing was recorded yet."""
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.root).select(*LEDGER_SCHEMA.fieldNames())
        except Exception as exc:  # a ledger folder that does not exist yet reads as empty
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return self.spark.createDataFrame([], LEDGER_SCHEMA)
            raise

    def next_batch_id(self, base: DataFrame | None = None) -> int:
        """One more than the largest batch id recorded here or in ``base``."""
        frames = [self.read().select("batch_id")]
        if base is not None:
            frames.append(base.select("batch_id"))
        top = frames[0]
        for f in frames[1:]:
            top = top.unionByName(f)
        value = top.agg(F.max("batch_id")).first()[0]
        return 0 if value is None else int(value) + 1

    def append(self, finished: DataFrame, batch_id: int, recorded_at: datetime | None = None) -> None:
        """Record ``finished`` (``path, status``) as batch ``batch_id``, replacing a partial earlier try."""
        at = recorded_at or datetime.now(timezone.utc)
        rows = finished.select(
            "path",
            "status",
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.lit(at).cast("timestamp").alias("recorded_at"),
        )
        # Replaces only this batch's own folder, left by an earlier attempt of the same batch.
        rows.drop("batch_id").write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")
