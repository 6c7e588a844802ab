"""Structured Streaming jobs over news lines landing as Parquet files.

Every job reads the landed rows as a file stream, drops re-delivered copies
with streaming deduplication on (file_path, line_no), and keeps its progress in
a checkpoint location, so a stop and restart resumes from the last committed
batch without losing or repeating lines.

* Appended outputs (ingested lines, alerts, closed windows) go through the
  exactly-once file sink, whose metadata log ignores uncommitted files.
* Running totals use complete-mode aggregation; each batch writes a full
  snapshot to a fresh ``snapshots/batch=<id>/attempt=<uuid>`` folder, then a
  commit marker; readers take the newest marked one, so nothing is ever
  overwritten or removed.
* Deduplication without a watermark keeps one key per distinct line in the
  state store, so copies are caught however far apart they arrive; use the
  RocksDB state store provider for large streams.  The event-time window job
  deduplicates within its watermark instead, since anything older is dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanlake.functions.patterns import TRIGRAM_PATTERN
from spanlake.functions.spans import match_count
from spanlake.operators import annotate as ann
from spanlake.operators import terms as term_ops
from spanlake.sources import news

NEWS_SCHEMA = "file_path string, line_no bigint, source string, arrived_at timestamp, line string"
#: What the jobs append; given when the tables are read, because a stream without rows leaves no file to infer it from.
INGEST_SCHEMA = "file_path string, line_no bigint, source string, content string, line string, reason string, kind string"
ALERT_SCHEMA = (
    "file_path string, line_no bigint, source string, category string, span_begin int, span_end int, entity string"
)
WINDOW_SCHEMA = "source string, window_start timestamp, window_end timestamp, articles bigint"
CONTACT_CATEGORIES = ("EMAIL", "PHONE", "IP")


def read_news_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed news lines as a stream of the Parquet files in ``folder``."""
    reader = spark.readStream.schema(NEWS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def distinct_stream(stream: DataFrame) -> DataFrame:
    """Each delivered line once, however far apart its copies arrive."""
    return stream.dropDuplicates(["file_path", "line_no"])


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_ingest(
    stream: DataFrame, output_root: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append every distinct line to ``ingest/``, partitioned into articles and quarantine.

    Article rows carry (file_path, line_no, source, content); quarantined rows
    keep file_path, line_no, line and reason.  The file sink commits each batch
    in its metadata log, so a replayed batch is never read twice and nothing
    written earlier has to be removed.
    """
    classified = news.with_line_class(distinct_stream(stream))
    valid = F.col("line_class").isin(*news.ARTICLE_CLASSES)
    rows = classified.select(
        "file_path",
        "line_no",
        "source",
        F.when(valid, F.col("content")).alias("content"),
        F.when(~valid, F.col("line")).alias("line"),
        F.when(~valid, F.col("line_class")).alias("reason"),
        F.when(valid, F.lit("article")).otherwise(F.lit("quarantine")).alias("kind"),
    )
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("kind")
        .option("path", f"{output_root}/ingest")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def ingested_articles(spark: SparkSession, output_root: str) -> DataFrame:
    """The article rows written by :func:`start_ingest`."""
    table = spark.read.schema(INGEST_SCHEMA).parquet(f"{output_root}/ingest")
    return table.where(F.col("kind") == "article").select("file_path", "line_no", "source", "content")


def quarantined_lines(spark: SparkSession, output_root: str) -> DataFrame:
    """The malformed lines written by :func:`start_ingest`, with their reason."""
    table = spark.read.schema(INGEST_SCHEMA).parquet(f"{output_root}/ingest")
    return table.where(F.col("kind") == "quarantine").select("file_path", "line_no", "line", "reason")


def _articles(stream: DataFrame) -> DataFrame:
    classified = news.with_line_class(distinct_stream(stream))
    return classified.where(
        F.col("line_class").isin(*news.ARTICLE_CLASSES) & F.col("content").isNotNull()
    )


def _start_snapshots(result: DataFrame, output_root: str, checkpoint: str, available_now: bool, processing_time):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Every attempt gets its own folder, so a replayed batch never touches earlier output;
        # a one-row marker, written after the snapshot, says the snapshot is complete.
        attempt = uuid.uuid4().hex
        folder = f"{output_root}/snapshots/batch={batch_id}/attempt={attempt}"
        batch.write.mode("errorifexists").parquet(folder)
        marker = batch.sparkSession.createDataFrame([(batch_id, folder)], "batch long, folder string")
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{output_root}/commits/attempt={attempt}")

    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def latest_snapshot(spark: SparkSession, output_root: str) -> DataFrame:
    """The newest complete snapshot written by a running-totals job.

    Only snapshots with a commit marker count, so attempts cut short by a
    failure are ignored.  The markers hold one row per attempt.
    """
    markers = spark.read.parquet(f"{output_root}/commits").select("batch", "folder")
    newest = markers.orderBy(F.col("batch").desc(), F.col("folder")).first()
    if newest is None:
        raise FileNotFoundError(f"no complete snapshot under {output_root}/snapshots")
    return spark.read.parquet(newest.folder)


def start_trigram_counts(
    stream: DataFrame, output_root: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Running article and trigram counts per outlet."""
    totals = _articles(stream).groupBy("source").agg(
        F.count(F.lit(1)).alias("article_count"),
        F.sum(match_count(F.col("content"), TRIGRAM_PATTERN)).cast("bigint").alias("span_count"),
    )
    return _start_snapshots(totals, output_root, checkpoint, available_now, processing_time)


def start_hourly_mentions(
    stream: DataFrame,
    watch_terms: DataFrame,
    output_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running counts of articles mentioning each watch term, per arrival hour.

    Late and out-of-order lines still count in their own hour, so no hour is
    ever closed; the state holds one row per (hour, term).
    """
    found = term_ops.term_mentions(_articles(stream), "content", ["file_path", "line_no", "arrived_at"], watch_terms)
    counts = found.groupBy(F.window("arrived_at", "1 hour").alias("w"), "term_id").agg(
        F.count(F.lit(1)).alias("articles")
    ).select(F.col("w.start").alias("window_start"), "term_id", "articles")
    return _start_snapshots(counts, output_root, checkpoint, available_now, processing_time)


def start_entity_alerts(
    stream: DataFrame,
    rules,
    output_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append contact-like entity mentions (e-mail, phone, IP) as lines arrive."""
    contact_rules = [r for r in rules if r[1] in CONTACT_CATEGORIES]
    rows = ann.entity_text_rows(_articles(stream), "content", ["file_path", "line_no", "source"], contact_rules)
    alerts = rows.select(
        "file_path",
        "line_no",
        "source",
        "category",
        "span_begin",
        "span_end",
        "entity",
    )
    writer = (
        alerts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{output_root}/alerts")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def entity_alerts(spark: SparkSession, output_root: str) -> DataFrame:
    """The alert table written by :func:`start_entity_alerts`."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{output_root}/alerts")


def start_windowed_counts(
    stream: DataFrame,
    output_root: str,
    checkpoint: str,
    allowed_delay: str = "1 day",
    window: str = "1 hour",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Articles per outlet and publication-time window, closed by a watermark.

    Lines whose publication time is already behind the watermark are dropped
    as too late; a window's count is emitted once, when the watermark passes
    its end.  Lines without a usable publication time have no event time and
    are left out.
    """
    parsed = news.with_line_class(stream)
    dated = parsed.where(
        F.col("line_class").isin(*news.ARTICLE_CLASSES) & F.col("content").isNotNull()
    ).select("file_path", "line_no", "source", "published")
    dated = dated.where(F.col("published").isNotNull()).withWatermark("published", allowed_delay)
    unique = dated.dropDuplicatesWithinWatermark(["file_path", "line_no"])
    counts = unique.groupBy("source", F.window("published", window).alias("w")).agg(
        F.count(F.lit(1)).alias("articles")
    ).select("source", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "articles")
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{output_root}/windows")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def windowed_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """The closed windows written by :func:`start_windowed_counts`."""
    return spark.read.schema(WINDOW_SCHEMA).parquet(f"{output_root}/windows")
