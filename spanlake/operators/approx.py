"""Bounded-memory statistics: distinct counts, heavy hitters, quantiles and sampled totals.

All of them are mergeable aggregates: each task builds a fixed-size sketch of
its rows and only sketches are shuffled, so memory does not grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(
    df: DataFrame, group_cols: Sequence[str], item_col: str, out_col: str, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct non-null items per group (HyperLogLog++, relative error ``rsd``).

    Groups whose items are all null estimate 0.
    """
    return df.groupBy(*group_cols).agg(F.approx_count_distinct(item_col, rsd).cast("bigint").alias(out_col))


#: Counters that Spark allows a frequent-items sketch.
MOST_TRACKED = 1_000_000


def heavy_hitters(df: DataFrame, item_col: str, report_share: float, error_share: float) -> DataFrame:
    """Items whose estimated count is at least ``report_share`` of all rows.

    A frequent-items sketch tracks enough counters that each estimate is within
    ``error_share`` of the total row count; with ``report_share`` between the
    thresholds that must and must not be reported, both are honoured.
    Columns: item, estimate.
    """
    k = math.ceil(1.0 / report_share) + 1
    tracked = max(k, math.ceil(16.0 / error_share))
    if tracked > MOST_TRACKED:
        raise ValueError(f"an error share below {16.0 / MOST_TRACKED} needs more counters than a sketch can hold")
    summary = df.agg(
        F.expr(f"approx_top_k({item_col}, {k}, {tracked})").alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    return (
        summary.select(F.explode("_top").alias("_t"), "_n")
        .where(F.col("_t.count") >= F.lit(report_share) * F.col("_n"))
        .select(F.col("_t.item").alias("item"), F.col("_t.count").cast("bigint").alias("estimate"))
    )


def quantiles(df: DataFrame, value_col: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles as rows (q, value); rank error at most n / accuracy."""
    summary = df.agg(
        F.percentile_approx(value_col, [float(q) for q in qs], accuracy).alias("_v")
    )
    return summary.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))).alias("_r")
    ).select(F.col("_r.q").cast("double").alias("q"), F.col("_r.value").cast("bigint").alias("value"))


def sampled_total(df: DataFrame, per_row: Column, fraction: float, seed: int | None = None) -> DataFrame:
    """Estimate the sum of ``per_row`` from a Bernoulli sample, in one pass.

    Each row is kept independently with probability ``fraction``; ``per_row``
    is only evaluated for kept rows.  Columns: articles (all rows), sampled and
    estimate = articles times the mean over kept rows (null when none is kept).
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    keep = F.rand(seed) < F.lit(fraction) if seed is not None else F.rand() < F.lit(fraction)
    marked = df.withColumn("_keep", keep)
    summary = marked.agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if("_keep").alias("sampled"),
        F.avg(F.when(F.col("_keep"), per_row)).alias("_mean"),
    )
    return summary.select(
        "articles", "sampled", (F.col("articles") * F.col("_mean")).cast("double").alias("estimate")
    )
