"""Exact top-k rankings without sending a whole group to one task.

A window partitioned by the group alone puts every candidate of a group in one
task.  Here candidates are first ranked within (group, bucket), where the
bucket is a hash of the candidate; a group's overall top k must be among the top
k of its buckets, so the second, per-group window sees at most k rows per
bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlake.session import shuffle_partitions


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    bucket_cols: Sequence[str],
    rank_col: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order)."""
    n = buckets or shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*bucket_cols), F.lit(n))
    first = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    return first.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)).cast("int")
    ).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows);
    the final numbering runs over those k rows only.
    """
    kept = df.orderBy(*order).limit(k)
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
