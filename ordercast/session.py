"""Session helpers: a tuned local session and a shared working folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ordercast") -> SparkSession:
    """Return a session configured the way the library expects.

    Timestamps are kept as ``timestamp_ntz`` throughout, so the session time
    zone only matters for functions that still produce zoned values; UTC keeps
    those stable.  Adaptive execution re-plans joins and coalesces partitions
    at run time.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None under Spark Connect."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def is_local(spark: SparkSession) -> bool:
    sc = _context(spark)
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    return str(master).startswith("local")


def parallelism(spark: SparkSession) -> int:
    """Task slots to spread CPU-heavy groups over (at least the shuffle partitions)."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sc = _context(spark)
    return max(shuffle, sc.defaultParallelism) if sc is not None else shuffle


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory) as
    the cluster names it.  Only a local-mode session with neither set gets a
    fresh private folder, so tests and laptops work; on a cluster the setting
    is required, since executors cannot see a machine-local folder.
    """
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or (
        sc.getCheckpointDir() if sc is not None else None)
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="ordercast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def database(spark: SparkSession, area: str, data: str) -> str:
    """The catalog database where all runs over one data folder keep the tables of an area."""
    name = f"ordercast_{area}_{hashlib.sha256(data.rstrip('/').encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{checkpoint_root(spark)}/ordercast-tables/{name}'")
    return name


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root}/ordercast-work/{name}-{uuid.uuid4().hex[:12]}"
