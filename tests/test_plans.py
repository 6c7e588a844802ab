"""Plan shapes: count-only jobs stay on the JVM, filters reach the scan, no whole-table windows."""

import pytest

from spanlake.plans import corpus_jobs, experiment, news_jobs, wiki_jobs
from spanlake.sources import wiki


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_needs_no_python(spark, sf001):
    for job in (corpus_jobs.trigram_experiment, wiki_jobs.article_trigram_counts, news_jobs.news_trigram_counts_by_source):
        text = plan_text(job(spark, sf001))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_variant_filter_reaches_the_scan(spark, sf001):
    text = corpus_jobs.scan_corpus_variant(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "EqualTo(test,bench_b)" in text and "EqualTo(split,whole)" in text


def test_windows_over_data_are_partitioned(spark, sf001):
    # The only unpartitioned windows rank per-partition offsets or the bounded term list.
    def wiki_articles(session, folder):
        return wiki.wiki_articles(session.read.parquet(f"{folder}/wiki_dump_lines.parquet"))

    for job in (news_jobs.sentence_spans, wiki_articles, corpus_jobs.number_corpus_lines):
        text = plan_text(job(spark, sf001))
        for line in text.splitlines():
            if "Window [" in line and "PARTITION BY" not in line.upper():
                assert "_part" in line


def test_spans_are_found_without_a_shuffle_of_matches(spark, sf001):
    text = plan_text(corpus_jobs.trigram_spans(spark, sf001))
    before_udf = text.split("ArrowEvalPython")[0]
    assert "Exchange" not in before_udf


def test_experiment_rejects_a_wrong_argument_count():
    with pytest.raises(ValueError, match="four arguments"):
        experiment.parse_arguments(["dir", "bench_b", "whole"])
    with pytest.raises(ValueError):
        experiment.parse_arguments(["dir", "bench_b", "whole", "maybe"])


def test_experiment_reports_the_variant_count(spark, sf001):
    report = experiment.run_experiment(spark, [sf001, "bench_b", "whole", "false"])
    expected = corpus_jobs.trigram_experiment(spark, sf001).where("test = 'bench_b' AND split = 'whole'").first().span_count
    assert report.span_count == expected
    assert "bench_b/whole" in report.render() and report.prepare_seconds >= 0 and report.run_seconds >= 0


def test_experiment_reads_plain_text_files(spark, scratch):
    folder = f"{scratch}/bench_x/whole"
    import os

    os.makedirs(folder)
    with open(f"{folder}/wiki-articles.csv", "w", newline="") as f:
        f.write('id,text\n1,"a b c d e f g"\r\n2,"x y z"\n')
    report = experiment.run_experiment(spark, [scratch, "bench_x", "whole", "true", "--text"])
    assert report.span_count == 3


def test_jobs_without_article_ids_number_nothing(spark, sf001, monkeypatch):
    def refuse(_):
        raise AssertionError("articles were numbered")

    monkeypatch.setattr("spanlake.operators.numbering.materialize", refuse)
    for job in (
        news_jobs.news_jsonl_quarantine,
        news_jobs.news_trigram_counts_by_source,
        news_jobs.top_trigrams,
        news_jobs.distinct_trigram_count,
        news_jobs.news_mentions_by_source,
        news_jobs.entity_counts_by_source,
        news_jobs.top_entities,
        news_jobs.entity_sentiment,
        news_jobs.sentiment_by_source_day,
        wiki_jobs.wiki_dump_quarantine,
        wiki_jobs.term_mention_ranking,
        wiki_jobs.term_cooccurrence,
        wiki_jobs.trigram_frequencies,
        wiki_jobs.spans_per_article_quantiles,
    ):
        job(spark, sf001)
