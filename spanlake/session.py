"""Session settings the jobs rely on, and lineage cutting through the shared checkpoint folder."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, from the context or ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; jobs that keep state or write tables need one."""
    found = checkpoint_dir(spark)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return found.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once so that every later use sees the same rows.

    With a shared checkpoint folder this is a reliable checkpoint, which also
    cuts the lineage.  Without one the rows are persisted to memory and disk;
    a lost block is then rebuilt from the same physical plan (same shuffle and
    partitioner), so the rows stay the same, but configuring
    ``spark.checkpoint.dir`` is the intended setup.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    _log.warning("spark.checkpoint.dir is not set; persisting instead of checkpointing")
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
