"""Tables that the jobs store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spanlake.session import require_checkpoint_dir


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh table folder under the shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark)}/tables/{name}-{uuid.uuid4().hex}"


def store_ingest(articles: DataFrame, quarantine: DataFrame, root: str) -> DataFrame:
    """Store both tables of an ingest as ``root``/articles and ``root``/quarantine; returns the stored articles."""
    quarantine.write.mode("errorifexists").parquet(f"{root}/quarantine")
    articles.write.mode("errorifexists").parquet(f"{root}/articles")
    return articles.sparkSession.read.schema(articles.schema).parquet(f"{root}/articles")


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` in a new folder under the checkpoint folder and read it back, so that nothing before it runs again."""
    path = new_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
