"""Streaming jobs over a data folder, each run until the landed lines are consumed.

Each job streams ``news_lines.parquet`` from the folder (one file or a folder of part files), writes its sink and
checkpoint under a fresh folder in the shared checkpoint folder (or the
``output_root`` given), waits for the ``availableNow`` trigger to finish, and
returns the sink's final table.  Running the returned job again against the
same ``output_root`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanlake.sources.rules import read_rules, read_terms
from spanlake.sources.tables import new_table_path
from spanlake.streaming import news_stream as ns

NEWS_FILE = "news_lines[.]parquet"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A file stream takes a plain path for a folder; a pattern also names a single file.
    return ns.read_news_stream(spark, f"{data_dir}/{NEWS_FILE}")


def _root(spark: SparkSession, name: str, output_root: str | None) -> str:
    return output_root or new_table_path(spark, name)


def news_stream_ingest(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Valid lines appended to an article table keyed by (file_path, line_no)."""
    root = _root(spark, "news_stream_ingest", output_root)
    ns.start_ingest(_stream(spark, data_dir), root, f"{root}/_checkpoint").awaitTermination()
    return ns.ingested_articles(spark, root)


def stream_trigram_counts_by_source(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Running per-outlet article and trigram counts, as of the last batch."""
    root = _root(spark, "stream_trigram_counts_by_source", output_root)
    ns.start_trigram_counts(_stream(spark, data_dir), root, f"{root}/_checkpoint").awaitTermination()
    return ns.latest_snapshot(spark, root).select("source", "article_count", "span_count")


def hourly_mentions_by_arrival(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Articles mentioning each watch term per arrival hour, as of the last batch."""
    root = _root(spark, "hourly_mentions_by_arrival", output_root)
    watch = read_terms(spark, f"{data_dir}/watch_terms.parquet")
    ns.start_hourly_mentions(_stream(spark, data_dir), watch, root, f"{root}/_checkpoint").awaitTermination()
    return ns.latest_snapshot(spark, root).select("window_start", "term_id", "articles")


def stream_entity_alerts(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Contact-like entity mentions appended as lines arrive."""
    root = _root(spark, "stream_entity_alerts", output_root)
    rules = read_rules(spark, f"{data_dir}/span_rules.parquet")
    ns.start_entity_alerts(_stream(spark, data_dir), rules, root, f"{root}/_checkpoint").awaitTermination()
    return ns.entity_alerts(spark, root).select(
        "file_path", "line_no", "source", "category", "span_begin", "span_end", "entity"
    )


def late_news_windowed_counts(
    spark: SparkSession, data_dir: str, output_root: str | None = None, allowed_delay: str = "1 day"
) -> DataFrame:
    """Articles per outlet and publication hour, windows closed by a watermark."""
    root = _root(spark, "late_news_windowed_counts", output_root)
    ns.start_windowed_counts(
        _stream(spark, data_dir), root, f"{root}/_checkpoint", allowed_delay=allowed_delay
    ).awaitTermination()
    return ns.windowed_counts(spark, root).select("source", "window_start", "window_end", "articles")
