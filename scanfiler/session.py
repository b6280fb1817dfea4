"""Spark session settings and the shared folder for work files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the archive jobs are written for. Page bytes cross into Python in
# Arrow batches, so batches are capped by bytes as well as rows: one PDF can be
# hundreds of megabytes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    # Stream state (paths seen, size checks per file) grows with the archive;
    # RocksDB keeps it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Lineage is cut with checkpoint() into the shared folder; Spark removes
    # those files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "scanfiler", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from the session (``spark.checkpoint.dir`` or a directory set
    with ``setCheckpointDir``). Only a local session without one gets a fresh
    folder of its own; a cluster must name a shared one, since a folder on one
    machine is not visible to the executors of another.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="scanfiler-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared checkpoint folder, unique to this call."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=False)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Used right after an expensive step (parsing document bytes in Python)
    whose result feeds several branches of a plan: without it each branch,
    and each sampling pass of a range partitioning, would parse the bytes
    again. The checkpoint is reliable storage, so a lost executor costs a
    re-read, not a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local session.

    The jobs run Python code on executors (PDF reading, page writing). On a
    cluster the package is installed on every node or passed with
    ``--py-files``; a local session gets it zipped once per application into
    its work folder and added with ``addPyFile``.
    """
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    package = Path(__file__).resolve().parent
    folder = work_dir(spark, "package").removeprefix("file:")
    archive = os.path.join(folder, "scanfiler.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for file in package.rglob("*"):
            if file.is_file() and "__pycache__" not in file.parts:
                zf.write(file, file.relative_to(package.parent).as_posix())
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
