"""Folders of tables in the store that Spark writes to: which exist, and which are complete."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    """True if there is a file or folder at ``path``; errors of the store are raised."""
    store, where = _open(spark, path)
    return store.exists(where)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if a table was written to ``path`` and committed."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def complete_batches(spark: SparkSession, root: str) -> list[int]:
    """The numbers of the committed ``batch_id=<n>`` folders under ``root``, in order."""
    store, where = _open(spark, root)
    if not store.exists(where):
        return []
    names = [status.getPath().getName() for status in store.listStatus(where)]
    found = [int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id=")]
    return sorted(n for n in found if is_complete(spark, f"{root.rstrip('/')}/batch_id={n}"))
