"""Session helpers: where jobs write their side outputs, and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "reqsift", shuffle_partitions: int | None = None):
    """A session with the settings these jobs assume (UTC, AQE on, no web UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    It is the folder named by ``spark.checkpoint.dir`` (or set on the
    SparkContext). On a cluster it must be reachable by every executor, so it is
    required there; only a local session without one gets a folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a shared folder before running these jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reqsift-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return os.path.join(shared_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def broadcast_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``max_rows`` rows.

    The frame is cached and counted first, so the hint is only given behind a
    checked size; larger frames are left to the planner (sort-merge or AQE).
    """
    df = df.cache()
    return F.broadcast(df) if df.count() <= max_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder, computing it once.

    The frame is persisted first, because checkpointing an unpersisted frame
    runs its plan twice; the partitioning is kept, and a lost executor
    re-reads the checkpoint instead of recomputing the lineage.
    """
    shared_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
