"""Jobs against the DuckDB statements kept beside them, at sf0.01 and on the odd tables."""

import os

import duckdb
import pytest

from spanlake.plans import corpus_jobs, news_jobs, wiki_jobs
from tests.conftest import rows

CHECKED = {
    corpus_jobs: "scan_text_lines scan_corpus_variant number_corpus_lines corpus_line_count trigram_spans "
    "span_preview trigram_experiment variant_count_comparison corpus_csv_parse rule_spans_over_corpus "
    "span_count corpus_count",
    wiki_jobs: "wiki_line_validation wiki_dump_ingest article_trigram_counts trigram_frequencies "
    "articles_mentioning_term term_mention_ranking term_article_index term_cooccurrence duplicate_wiki_pages "
    "split_corpus split_then_extract sentence_trigram_counts split_agreement split_agreement_whitespace_pattern "
    "wiki_article_stats split_disagreement_spans benchmark_corpus_build",
    news_jobs: "news_jsonl_ingest news_line_classification news_redelivery_report news_trigram_counts_by_source "
    "top_trigrams distinct_trigram_count sentence_spans entity_spans news_mentions_by_source sentiment_spans "
    "document_sentiment_summary entity_counts_by_source top_entities entity_sentences overlapping_entity_spans "
    "trigram_entity_containment most_negative_sentences sentiment_by_source_day",
}
CASES = [(module, name) for module, names in CHECKED.items() for name in names.split()]


def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[: -len('.parquet')]} AS SELECT * FROM '{folder}/{f}'")
    return con


def _plain(v):
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_its_statement(spark, data_root, module, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = rows(getattr(module, name)(spark, folder))
    sql = getattr(module, f"{name.upper()}_SQL")
    expected = sorted((tuple(_plain(v) for v in r) for r in duck(folder).sql(sql).fetchall()), key=repr)
    assert got == expected
