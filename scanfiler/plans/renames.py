"""Carrying out a rename plan: the whole inbox tree under its new names, as one change.

A tree is stored in versions. A version's files, folders and rename log are
written first; a marker written last makes it the current one. A run that stops
half way leaves the tree as it was, and the next run writes the version anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfiler.functions import paths as P
from scanfiler.operators.inventory import INBOX, folders_of, list_entries
from scanfiler.operators.naming import plan_renames
from scanfiler.session import materialize
from scanfiler.sources.folders import complete_batches
from scanfiler.sources.tables import Archive


def _version(root: str, part: str, version: int) -> str:
    return f"{root.rstrip('/')}/{part}/batch_id={version}"


def current_version(spark: SparkSession, root: str) -> int | None:
    """The latest version that was written to its end; None before the first."""
    return max(complete_batches(spark, f"{root.rstrip('/')}/done"), default=None)


def read_version(spark: SparkSession, root: str, part: str) -> DataFrame:
    """``files``, ``folders`` or the rename ``log`` of the current version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no tree has been renamed under {root}")
    return spark.read.parquet(_version(root, part, version))


def _moved(table: DataFrame, plan: DataFrame, kind: str) -> DataFrame:
    """The table's rows under their new paths, with ``old_path`` beside them."""
    moves = plan.where(F.col("kind") == kind).select("old_path", "new_path")
    moved = table.withColumnRenamed("path", "old_path").join(moves, "old_path", "left")
    return moved.withColumn("path", F.coalesce("new_path", "old_path")).drop("new_path")


def apply_renames(archive: Archive, root: str) -> None:
    """Write the inbox tree as :func:`plan_renames` leaves it, as the next version under ``root``.

    Files keep their bytes and times. The folder table gets new parents and names
    with its new paths. The log has every entry whose path changed.
    """
    spark = archive.spark
    plan = materialize(plan_renames(list_entries(archive)))
    version = current_version(spark, root)
    version = 0 if version is None else version + 1
    folders = _moved(folders_of(archive, INBOX), plan, "dir").withColumns({"parent": P.parent("path"), "name": P.file_name("path")})
    log = plan.where("old_path != new_path").select(F.current_timestamp().alias("renamed_at"), "old_path", "new_path", "kind")
    for part, table in (("files", _moved(archive.inbox_files, plan, "file")), ("folders", folders), ("log", log)):
        table.write.mode("overwrite").parquet(_version(root, part, version))
    spark.range(1).write.mode("overwrite").parquet(_version(root, "done", version))


def tree_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every file and folder of the current version: ``path, kind, old_path, parent, name, modified, length``."""
    files = read_version(spark, root, "files").select("path", F.lit("file").alias("kind"), "old_path", "modified", "length")
    none = F.lit(None).cast("timestamp").alias("modified"), F.lit(None).cast("long").alias("length")
    folders = read_version(spark, root, "folders").select("path", F.lit("dir").alias("kind"), "old_path", *none)
    return files.unionByName(folders).select("path", "kind", "old_path", P.parent("path").alias("parent"), P.file_name("path").alias("name"), "modified", "length")
