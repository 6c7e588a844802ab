"""Caller-supplied rule tables: extraction rules, a sentiment lexicon and watch terms.

These tables configure jobs rather than hold data; they do not grow with the
corpus.  Extraction rules are compiled into the span function and lexicons travel
with the sentence function, so both are read on the driver.  Term lists are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_rules(spark: SparkSession, path: str, exclude_categories: tuple[str, ...] = ()) -> list[tuple[int, str, str]]:
    """(rule_id, category, pattern) triples of a rule table, ordered by rule_id."""
    df = spark.read.parquet(path).select("rule_id", "category", "pattern")
    if exclude_categories:
        df = df.where(~F.col("category").isin(*exclude_categories))
    return rules_from_frame(df)


def rules_from_frame(df: DataFrame) -> list[tuple[int, str, str]]:
    """The rules of a DataFrame, ordered by rule_id."""
    rows = df.select("rule_id", "category", "pattern").collect()
    return sorted((int(r.rule_id), r.category, r.pattern) for r in rows)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """A sentiment lexicon, normalised: one row per token with its summed weight.

    Tokens are trimmed of white space and lower-cased; rows then equal in token
    and weight count once, and a token left with several weights uses their sum.
    """
    raw = spark.read.parquet(path).select("token", "weight")
    return normalise_lexicon(raw)


def normalise_lexicon(raw: DataFrame) -> DataFrame:
    cleaned = raw.select(
        F.lower(F.trim(F.col("token"), F.lit(" \t\r\n\f\u000b"))).alias("token"),
        F.col("weight").cast("int").alias("weight"),
    ).where(F.col("token").isNotNull() & F.col("weight").isNotNull())
    return cleaned.distinct().groupBy("token").agg(F.sum("weight").cast("int").alias("weight"))


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    """Watch terms: term_id and the case-sensitive token to look for."""
    return spark.read.parquet(path).select("term_id", "term")
