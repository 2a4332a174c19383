"""Session helpers: the shared working folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup tables (codebooks, registers, code lists) are broadcast only when they
# hold at most this many rows; above it the join falls back to a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written intermediates.

    Read from ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``); falls back to the SQL warehouse folder,
    which is where managed tables live anyway.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/wavefold/{job}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` is small enough.

    Returns ``df`` unchanged when it is larger, so the planner picks a
    shuffle join instead of shipping an unbounded table to every executor.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
