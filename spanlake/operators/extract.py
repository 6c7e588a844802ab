"""Span extraction over a table of texts.

Every operator takes a DataFrame, the name of its text column and the key
columns to carry, so a span always points back to its row.  Positions come from
the Arrow span function (map-only); counts and matched texts use Spark's own
regular-expression functions and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.functions.patterns import TRIGRAM_PATTERN
from spanlake.functions.spans import (
    group_span_function,
    match_count,
    match_texts,
    rule_span_array,
    span_array,
    span_function,
    SPAN_ARRAY_TYPE,
)


def regex_span_arrays(
    df: DataFrame,
    text_col: str = "text",
    keys: Sequence[str] = (),
    pattern: str = TRIGRAM_PATTERN,
    units: str = "codepoints",
    out_col: str = "spans",
) -> DataFrame:
    """One row per input row: the keys and the ordered array of match spans.

    Null text gives an empty array here, so every row has a list to inspect.
    """
    spans = span_array(F.col(text_col), pattern, units)
    return df.select(
        *keys, F.coalesce(spans, F.array().cast(SPAN_ARRAY_TYPE)).alias(out_col)
    )


def span_rows(
    df: DataFrame,
    text_col: str = "text",
    keys: Sequence[str] = (),
    pattern: str = TRIGRAM_PATTERN,
    units: str = "codepoints",
) -> DataFrame:
    """One row per match: the keys, span_begin and span_end.  Rows without a match give none."""
    spans = span_array(F.col(text_col), pattern, units)
    return df.select(*keys, F.explode(spans).alias("_span")).select(
        *keys,
        F.col("_span.begin").alias("span_begin"),
        F.col("_span.end").alias("span_end"),
    )


def span_counts(
    df: DataFrame,
    text_col: str = "text",
    keys: Sequence[str] = (),
    pattern: str = TRIGRAM_PATTERN,
    out_col: str = "span_count",
) -> DataFrame:
    """The number of matches of every row, 0 when there is none (JVM only)."""
    return df.select(*keys, match_count(F.col(text_col), pattern).alias(out_col))


def total_span_count(df: DataFrame, text_col: str = "text", pattern: str = TRIGRAM_PATTERN) -> DataFrame:
    """A one-row table with the total number of matches, duplicates included."""
    return df.agg(
        F.coalesce(F.sum(match_count(F.col(text_col), pattern)), F.lit(0)).cast("bigint").alias("span_count")
    )


def matched_text_rows(
    df: DataFrame,
    text_col: str = "text",
    keys: Sequence[str] = (),
    pattern: str = TRIGRAM_PATTERN,
    out_col: str = "match",
) -> DataFrame:
    """One row per match with its text, for frequency jobs that need no positions."""
    return df.select(*keys, F.explode(match_texts(F.col(text_col), pattern)).alias(out_col))


def rule_span_rows(
    df: DataFrame,
    rules: Sequence[tuple[int, str, str]],
    text_col: str = "text",
    keys: Sequence[str] = (),
) -> DataFrame:
    """One row per (row, rule, match): the keys, rule_id, category, span_begin, span_end.

    All rules run in a single pass over each text.
    """
    arr = rule_span_array(F.col(text_col), rules)
    return df.select(*keys, F.explode(arr).alias("_m")).select(
        *keys,
        F.col("_m.rule_id").alias("rule_id"),
        F.col("_m.category").alias("category"),
        F.col("_m.begin").alias("span_begin"),
        F.col("_m.end").alias("span_end"),
    )


def group_span_rows(df: DataFrame, text_col: str, keys: Sequence[str], pattern: str) -> DataFrame:
    """One row per (match, capture group): keys, match_no, group, span_begin, span_end."""
    arr = group_span_function(pattern)(F.col(text_col))
    return df.select(*keys, F.explode(arr).alias("_g")).select(
        *keys,
        F.col("_g.match_no").alias("match_no"),
        F.col("_g.group").alias("group"),
        F.col("_g.begin").alias("span_begin"),
        F.col("_g.end").alias("span_end"),
    )


def register_span_function(spark: SparkSession, name: str = "RGX", pattern: str = TRIGRAM_PATTERN) -> None:
    """Make ``name(text)`` available in SQL, returning the text's ordered span list.

    The function can be exploded directly (``SELECT explode(RGX(text)) FROM t``).
    """
    spark.udf.register(name, span_function(pattern))


def register_corpus_view(df: DataFrame, name: str = "articles", cache: bool = False) -> DataFrame:
    """Name a corpus for SQL, optionally caching it first."""
    if cache:
        df = df.cache()
    df.createOrReplaceTempView(name)
    return df
