"""Streaming jobs stopped and restarted between deliveries give the batch answer, once."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spanlake.functions.patterns import TRIGRAM_PATTERN
from spanlake.functions.spans import find_spans
from spanlake.sources import news
from spanlake.streaming import news_stream as ns
from tests.conftest import rows

# Made-up deliveries of news lines: each inner list lands as one Parquet file.
# Line (f1, 2) is delivered again in the third file; (f2, 1) arrives late and out of order.
DELIVERIES = [
    [
        ("f1", 1, "wire", "2026-01-01 10:05:00", '{"id":"a","content":"Ada Lovelace wrote to a@b.com today. One two three."}'),
        ("f1", 2, "wire", "2026-01-01 10:20:00", '{"id":"b","content":"Kestrel saw 10.0.0.1 and 555-1234 here"}'),
        ("f1", 3, "wire", "2026-01-01 10:30:00", "{broken"),
    ],
    [
        ("f1", 4, "wire", "2026-01-01 11:10:00", '{"id":"a","content":"Kestrel again, a new version of a b c"}'),
        ("f3", 1, "desk", "2026-01-01 12:00:00", '{"id":"c","content":null}'),
    ],
    [
        ("f1", 2, "wire", "2026-01-01 10:20:00", '{"id":"b","content":"Kestrel saw 10.0.0.1 and 555-1234 here"}'),
        ("f2", 1, "desk", "2026-01-01 09:00:00", '{"id":"d","content":"x y z w. Quillon"}'),
    ],
]
SCHEMA = "file_path string, line_no long, source string, arrived_at string, line string"


def _frame(spark, items):
    return spark.createDataFrame(items, SCHEMA).withColumn("arrived_at", F.to_timestamp("arrived_at"))


def _land(spark, landing, i):
    _frame(spark, DELIVERIES[i]).coalesce(1).write.mode("overwrite").parquet(f"{landing}/delivery={i}")


def _all_lines(spark):
    return _frame(spark, [row for d in DELIVERIES for row in d])


def _run_in_steps(spark, scratch, start):
    """Land each delivery, then run the job until caught up, restarting it every time."""
    landing = f"{scratch}/landing"
    out = f"{scratch}/out"
    for i in range(len(DELIVERIES)):
        _land(spark, landing, i)
        stream = ns.read_news_stream(spark, f"{landing}/delivery=*")
        start(stream, out, f"{scratch}/checkpoint").awaitTermination()
    return out


def test_ingest_resumes_without_loss_or_duplicates(spark, scratch):
    out = _run_in_steps(spark, scratch, ns.start_ingest)
    got = rows(ns.ingested_articles(spark, out))
    numbered = news.numbered_lines(_all_lines(spark))
    expected = rows(
        numbered.where(F.col("line_class").isin(*news.ARTICLE_CLASSES)).select("file_path", "line_no", "source", "content")
    )
    assert got == expected
    assert rows(ns.quarantined_lines(spark, out).select("file_path", "line_no", "reason")) == [("f1", 3, "invalid")]


def test_running_trigram_counts(spark, scratch):
    out = _run_in_steps(spark, scratch, ns.start_trigram_counts)
    got = rows(ns.latest_snapshot(spark, out).select("source", "article_count", "span_count"))
    texts = {}
    for d in DELIVERIES:
        for fp, ln, src, _, line in d:
            texts[(fp, ln)] = (src, line)
    per_source = {}
    for (fp, ln), (src, line) in texts.items():
        import json

        try:
            content = json.loads(line).get("content")
        except ValueError:
            continue
        if content is None:
            continue
        n, m = per_source.get(src, (0, 0))
        per_source[src] = (n + 1, m + len(find_spans(content, TRIGRAM_PATTERN)))
    assert got == sorted((s, n, m) for s, (n, m) in per_source.items())


def test_contact_alerts_are_appended_once(spark, scratch):
    rules = [(1, "EMAIL", r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"), (2, "IP", r"\d{1,3}(?:\.\d{1,3}){3}"), (3, "PHONE", r"\d{3}-\d{4}"), (4, "NAME", r"[A-Z][a-z]+ [A-Z][a-z]+")]
    out = _run_in_steps(spark, scratch, lambda s, o, c: ns.start_entity_alerts(s, rules, o, c))
    got = rows(ns.entity_alerts(spark, out).select("file_path", "line_no", "category", "entity"))
    assert got == [("f1", 1, "EMAIL", "a@b.com"), ("f1", 2, "IP", "10.0.0.1"), ("f1", 2, "PHONE", "555-1234")]


def test_hourly_mentions_count_late_lines_in_their_hour(spark, scratch):
    terms = spark.createDataFrame([(1, "Kestrel"), (2, "Quillon"), (3, "")], "term_id long, term string")
    out = _run_in_steps(spark, scratch, lambda s, o, c: ns.start_hourly_mentions(s, terms, o, c))
    got = rows(ns.latest_snapshot(spark, out))
    expected = [
        (datetime(2026, 1, 1, 9, 0), 2, 1),
        (datetime(2026, 1, 1, 10, 0), 1, 1),
        (datetime(2026, 1, 1, 11, 0), 1, 1),
    ]
    assert got == sorted(expected, key=repr)


def test_windowed_counts_close_with_the_watermark(spark, scratch):
    # Made-up lines with publication times; the last one is older than the watermark allows.
    lines = [
        [("g", 1, "wire", "2026-01-01 10:00:00", '{"content":"a","published":"2026-01-01T09:10:00Z"}'),
         ("g", 2, "wire", "2026-01-01 10:00:00", '{"content":"b","published":"2026-01-01T09:40:00Z"}')],
        [("g", 3, "wire", "2026-01-01 13:00:00", '{"content":"c","published":"2026-01-01T12:30:00Z"}'),
         ("g", 1, "wire", "2026-01-01 10:00:00", '{"content":"a","published":"2026-01-01T09:10:00Z"}')],
        [("g", 4, "wire", "2026-01-01 18:00:00", '{"content":"d","published":"2026-01-01T17:30:00Z"}'),
         ("g", 5, "wire", "2026-01-01 18:00:00", '{"content":"e","published":"2026-01-01T09:50:00Z"}')],
    ]
    landing = f"{scratch}/landing"
    for i, batch in enumerate(lines):
        _frame(spark, batch).coalesce(1).write.mode("overwrite").parquet(f"{landing}/delivery={i}")
        stream = ns.read_news_stream(spark, f"{landing}/delivery=*")
        ns.start_windowed_counts(stream, f"{scratch}/out", f"{scratch}/checkpoint", allowed_delay="1 hour").awaitTermination()
    got = rows(ns.windowed_counts(spark, f"{scratch}/out").select("window_start", "articles"))
    assert got == sorted([(datetime(2026, 1, 1, 9, 0), 2), (datetime(2026, 1, 1, 12, 0), 1)], key=repr)


@pytest.mark.parametrize("step", [0, 1])
def test_upsert_batches_in_any_order_match_one_merge(spark, step):
    from spanlake.operators import upsert

    batches = [upsert.article_versions(_frame(spark, d)) for d in DELIVERIES]
    order = [0, 1, 2] if step == 0 else [2, 0, 1]
    current = None
    for i in order:
        current = upsert.merge_articles(current, batches[i])
    all_at_once = upsert.merge_articles(None, upsert.article_versions(_all_lines(spark)))
    assert rows(upsert.public_columns(current)) == rows(upsert.public_columns(all_at_once))
    assert {r.article_id: r.versions for r in upsert.public_columns(current).collect()} == {"a": 2, "b": 1, "c": 1, "d": 1}


def test_upsert_through_stored_tables(spark, scratch):
    from spanlake.operators import upsert

    first = upsert.upsert(spark, None, upsert.article_versions(_frame(spark, DELIVERIES[0] + DELIVERIES[1])), f"{scratch}/v1")
    assert first.count() == 3
    second = upsert.upsert(spark, f"{scratch}/v1", upsert.article_versions(_frame(spark, DELIVERIES[2])), f"{scratch}/v2")
    expected = upsert.public_columns(upsert.merge_articles(None, upsert.article_versions(_all_lines(spark))))
    assert rows(second) == rows(expected)


def test_streams_over_the_whole_table_equal_the_batch_jobs(spark, sf001, scratch):
    from spanlake.plans import news_jobs, stream_jobs

    assert rows(stream_jobs.stream_trigram_counts_by_source(spark, sf001, f"{scratch}/counts")) == rows(
        news_jobs.news_trigram_counts_by_source(spark, sf001)
    )
    ingested = rows(stream_jobs.news_stream_ingest(spark, sf001, f"{scratch}/ingest"))
    numbered = news.numbered_lines(news.read_news_lines(spark, f"{sf001}/news_lines.parquet"))
    batch = rows(numbered.where(F.col("line_class").isin(*news.ARTICLE_CLASSES)).select("file_path", "line_no", "source", "content"))
    assert ingested == batch
    alerts = rows(stream_jobs.stream_entity_alerts(spark, sf001, f"{scratch}/alerts").select("file_path", "line_no", "category", "span_begin", "span_end"))
    articles = news.news_articles(news.read_news_lines(spark, f"{sf001}/news_lines.parquet"))
    spans = news_jobs.entity_spans(spark, sf001).where(F.col("category").isin("EMAIL", "PHONE", "IP"))
    expected = rows(spans.join(articles.select("doc_id", "file_path", "line_no"), "doc_id").select("file_path", "line_no", "category", "span_begin", "span_end"))
    assert alerts == expected


@pytest.mark.parametrize("files", [1, 3])
def test_stream_jobs_read_single_files_and_folders_of_parts(spark, scratch, files):
    from pathlib import Path

    from spanlake.plans import stream_jobs

    table = f"{scratch}/news_lines.parquet"
    _all_lines(spark).repartition(files).write.parquet(table if files > 1 else f"{scratch}/one")
    if files == 1:
        next(Path(f"{scratch}/one").glob("part-*")).rename(table)
    got = stream_jobs.news_stream_ingest(spark, scratch, f"{scratch}/out")
    assert got.count() == 5


def test_stream_jobs_over_an_empty_table_return_empty_tables(spark, sf001, scratch):
    from spanlake.plans import stream_jobs

    _all_lines(spark).limit(0).write.parquet(f"{scratch}/news_lines.parquet")
    for name in ("watch_terms", "span_rules"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    for job in (
        stream_jobs.news_stream_ingest,
        stream_jobs.stream_trigram_counts_by_source,
        stream_jobs.hourly_mentions_by_arrival,
        stream_jobs.stream_entity_alerts,
        stream_jobs.late_news_windowed_counts,
    ):
        found = job(spark, scratch, f"{scratch}/{job.__name__}")
        assert found.columns and found.count() == 0
