"""Keep one current row per article id, merging later versions in.

A version is a valid news line whose top-level ``id`` is a non-empty string.
The current version of an id has the latest ``arrived_at``, ties going to the
greater file_path and then line_no.  The stored table has two parts:

* ``current``: one row per id, folded with ``max_by`` over that order, an
  aggregate with a map-side partial step;
* ``keys``: the distinct (id, file_path, line_no) lines seen, so a re-delivered
  line is never counted twice, however many batches apart it arrives.

Both folds are associative and commutative: merging batch by batch, in any
order, gives the table one merge of everything gives, and an older version can
never replace a newer stored one.  No id's versions are ever gathered into one
row, so an id with a huge number of versions stays spread over tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.sources import news

_ORDER_FIELDS = ("arrived_at", "file_path", "line_no")
_CURRENT_FIELDS = ("source", "arrived_at", "content", "file_path", "line_no")


@dataclass(frozen=True)
class ArticleTable:
    """The stored upsert state: current versions and the distinct version keys."""

    current: DataFrame
    keys: DataFrame


def article_versions(lines: DataFrame) -> DataFrame:
    """Valid lines with a JSON id: article_id, file_path, line_no, source, arrived_at, content."""
    classified = news.with_line_class(news.distinct_lines(lines))
    return classified.where(F.col("line_class").isin(*news.ARTICLE_CLASSES)).select(
        F.col("json_id").alias("article_id"),
        "file_path",
        "line_no",
        "source",
        "arrived_at",
        "content",
    ).where(F.col("article_id").isNotNull())


def merge_articles(table: ArticleTable | None, versions: DataFrame) -> ArticleTable:
    """The stored table after merging ``versions`` into ``table`` (None for an empty table)."""
    batch_current = versions.select("article_id", *_CURRENT_FIELDS)
    batch_keys = versions.select("article_id", "file_path", "line_no")
    if table is not None:
        batch_current = batch_current.unionByName(table.current.select("article_id", *_CURRENT_FIELDS))
        batch_keys = batch_keys.unionByName(table.keys.select("article_id", "file_path", "line_no"))
    folded = batch_current.groupBy("article_id").agg(
        F.max_by(F.struct(*_CURRENT_FIELDS), F.struct(*_ORDER_FIELDS)).alias("_cur")
    )
    current = folded.select("article_id", *[F.col(f"_cur.{f}").alias(f) for f in _CURRENT_FIELDS])
    keys = batch_keys.dropDuplicates(["article_id", "file_path", "line_no"])
    return ArticleTable(current, keys)


def public_columns(table: ArticleTable) -> DataFrame:
    """The published view: article_id, source, arrived_at, content, versions."""
    versions = table.keys.groupBy("article_id").agg(F.count(F.lit(1)).alias("versions"))
    return table.current.join(versions, "article_id").select(
        "article_id", "source", "arrived_at", "content", F.col("versions").cast("bigint")
    )


def upsert(spark: SparkSession, current_path: str | None, versions: DataFrame, new_path: str) -> DataFrame:
    """Merge a batch into the table stored at ``current_path`` and store the result at ``new_path``.

    Writing a new table instead of rewriting the old one keeps the previous
    version readable until the new one is complete, so a failed merge can be
    rerun from the same inputs.  Returns the published view of the new table.
    """
    table = None
    if current_path:
        table = ArticleTable(spark.read.parquet(f"{current_path}/current"), spark.read.parquet(f"{current_path}/keys"))
    merged = merge_articles(table, versions)
    merged.current.write.mode("errorifexists").parquet(f"{new_path}/current")
    merged.keys.write.mode("errorifexists").parquet(f"{new_path}/keys")
    stored = ArticleTable(spark.read.parquet(f"{new_path}/current"), spark.read.parquet(f"{new_path}/keys"))
    return public_columns(stored)
