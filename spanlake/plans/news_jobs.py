"""Jobs over landed news JSON lines: ingestion audits, annotation, trigram statistics.

Each job takes a session and the folder holding ``news_lines.parquet`` (and the
rule tables it needs) and returns a DataFrame.  Articles are the distinct lines
numbered in (file_path, line_no) order; text jobs use those whose content is
not null.  Versions that share a JSON id are separate articles here; the upsert
job is the one that folds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.functions.intervals import contained_entities_of, overlap_pairs_of, sentence_numbers_of
from spanlake.functions.patterns import EMAIL_PARTS_PATTERN, SENTENCE_PATTERN, SENTIMENT_TOKEN_PATTERN, TRIGRAM_PATTERN
from spanlake.functions.spans import covered_texts, entity_struct_function, match_count, match_texts, span_array
from spanlake.operators import annotate as ann
from spanlake.operators import approx, terms, topk, upsert
from spanlake.plans.duckdb_sql import JSON_SPACE, TRAILING_SPACE, rule_span_sql, span_sql
from spanlake.sources import corpus, news
from spanlake.sources.rules import read_lexicon, read_rules, read_terms
from spanlake.sources.tables import new_table_path, store_ingest



def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.read_news_lines(spark, f"{data_dir}/news_lines.parquet")


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.news_articles(_lines(spark, data_dir))


def _articles_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.articles_by_line(_lines(spark, data_dir))


def _entity_rules(spark: SparkSession, data_dir: str):
    return read_rules(spark, f"{data_dir}/span_rules.parquet", exclude_categories=("TRIGRAM",))


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lexicon(spark, f"{data_dir}/sentiment_lexicon.parquet")


def _weights(spark: SparkSession, data_dir: str) -> dict[str, int]:
    weights = ann.lexicon_weights(_lexicon(spark, data_dir))
    return weights


# Ingestion and audits


def news_jsonl_ingest(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Numbered articles (id, content) of the valid lines; malformed lines are set aside.

    Both tables are stored under ``output_root``, by default a new folder under the checkpoint folder.
    """
    return store_ingest(*news.ingest_news(_lines(spark, data_dir)), output_root or new_table_path(spark, "news"))


def news_jsonl_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The malformed lines with file_path, line_no, line and reason."""
    return news.malformed_lines(_lines(spark, data_dir))


def news_line_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines per outlet and class of their content field."""
    return news.line_class_counts(_lines(spark, data_dir))


def news_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct lines and exact re-deliveries per landed file."""
    return news.redelivery_report(_lines(spark, data_dir))


def arrival_lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late lines arrive after publication, per outlet, to size a stream's allowed delay."""
    lines = news.with_line_class(news.distinct_lines(_lines(spark, data_dir)))
    dated = lines.where(F.col("published").isNotNull()).select("source", "arrived_at", "published")
    lag_us = F.unix_micros("arrived_at") - F.unix_micros("published")
    return dated.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag_us > F.lit(86_400 * 1_000_000)).alias("late_lines"),
        F.max(F.floor(lag_us / F.lit(1_000_000))).cast("bigint").alias("max_lag_seconds"),
        F.count_if(lag_us < 0).alias("negative_lag_lines"),
    )


def news_article_upsert(
    spark: SparkSession, data_dir: str, current_path: str | None = None, new_path: str | None = None
) -> DataFrame:
    """One current row per JSON article id; later arrivals replace earlier versions.

    The lines are merged into the table stored at ``current_path`` (none: an empty one).  The result is stored at
    ``new_path``, by default a new folder under the checkpoint folder.
    """
    versions = upsert.article_versions(_lines(spark, data_dir))
    return upsert.upsert(spark, current_path, versions, new_path or new_table_path(spark, "news_articles"))


# Annotation


def sentence_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based sentence spans of every article."""
    return ann.sentence_rows(_articles(spark, data_dir), "content", ["doc_id"])


def entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based entity spans and categories of every article."""
    return ann.entity_rows(_articles(spark, data_dir), "content", ["doc_id"], _entity_rules(spark, data_dir))


def sentiment_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentence with its lexicon-based sentiment label and value."""
    return ann.sentiment_rows(_articles(spark, data_dir), "content", ["doc_id"], _lexicon(spark, data_dir))


def annotate_news_articles(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every article with its sentence, entity and sentiment arrays, stored as Parquet.

    Articles with null or empty content get empty arrays.  The table is written
    to ``output_path`` (by default a new folder under the checkpoint folder)
    and read back.
    """
    articles, _ = news.ingest_news(_lines(spark, data_dir))
    annotated = ann.annotate(
        articles, "content", ["id"], _entity_rules(spark, data_dir), _lexicon(spark, data_dir)
    ).withColumnRenamed("id", "doc_id")
    path = output_path or new_table_path(spark, "annotated_news_articles")
    annotated.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def sql_entity_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity extraction as a SQL function ``NER`` over a view named ``news``."""
    articles, _ = news.ingest_news(_lines(spark, data_dir))
    articles.withColumnRenamed("id", "doc_id").createOrReplaceTempView("news")
    register_entity_function(spark, _entity_rules(spark, data_dir), "NER")
    return spark.sql("SELECT doc_id, explode(NER(content)) AS col FROM news")


def register_entity_function(spark: SparkSession, rules, name: str = "NER") -> None:
    """Register ``name(text)`` returning the text's entity structs (location, category)."""
    spark.udf.register(name, entity_struct_function(rules))


def entity_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity mentions and articles with a mention, per outlet and category.

    Mentions are counted per article and category inside the article's row, so
    only one small row per (article, category) is shuffled.
    """
    articles = _articles_by_line(spark, data_dir)
    ents = articles.select(
        "source", ann.entity_array(F.col("content"), _entity_rules(spark, data_dir)).alias("e")
    )
    per_article = ents.select(
        "source",
        F.explode(
            F.transform(
                F.array_distinct(F.transform("e", lambda x: x["category"])),
                lambda c: F.struct(
                    c.alias("category"), F.size(F.filter("e", lambda x: x["category"] == c)).alias("n")
                ),
            )
        ).alias("c"),
    )
    return per_article.groupBy("source", F.col("c.category").alias("category")).agg(
        F.sum("c.n").cast("bigint").alias("mentions"), F.count(F.lit(1)).alias("articles")
    )


def _entity_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = _articles_by_line(spark, data_dir)
    return ann.entity_text_rows(articles, "content", [], _entity_rules(spark, data_dir)).select("category", "entity")


def top_entities(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most mentioned entity texts per category."""
    counts = _entity_texts(spark, data_dir).groupBy("category", "entity").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    ranked = topk.top_k_per_group(
        counts, ["category"], [F.col("mentions").desc(), F.col("entity").asc()], k, ["entity"]
    )
    return ranked.select("category", "rank", "entity", "mentions")


def _placed_entities(spark: SparkSession, data_dir: str, articles: DataFrame, keys=(), categories=None) -> DataFrame:
    """Entity structs with the number of their containing sentence and that sentence's value."""
    rules = _entity_rules(spark, data_dir)
    if categories is not None:
        rules = [r for r in rules if r[1] in categories]
    weights = _weights(spark, data_dir)
    base = articles.select(
        *keys,
        "content",
        ann.sentiment_array(F.col("content"), weights).alias("sentiments"),
        ann.entity_array(F.col("content"), rules).alias("entities"),
    )
    with_values = base.withColumn("sentences", ann.locations(F.col("sentiments")))
    numbered = with_values.withColumn("_nos", sentence_numbers_of("sentences", "entities"))
    texts = covered_texts("content", ann.locations(F.col("entities")))
    placed = numbered.select(
        *keys,
        "sentiments",
        F.explode(
            F.arrays_zip(F.col("entities").alias("e"), F.col("_nos").alias("no"), texts.alias("text"))
        ).alias("p"),
    )
    return placed.select(
        *keys,
        F.col("p.e.category").alias("category"),
        F.col("p.e.location.begin").alias("span_begin"),
        F.col("p.e.location.end").alias("span_end"),
        F.col("p.no").cast("int").alias("sentence_no"),
        F.when(F.col("p.no").isNotNull(), F.element_at("sentiments", F.col("p.no"))["sentiment_value"]).alias(
            "sentence_value"
        ),
        F.col("p.text").alias("entity"),
    )


def entity_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity span with the number of the sentence that contains it (null when none)."""
    placed = _placed_entities(spark, data_dir, _articles(spark, data_dir), keys=["doc_id"])
    return placed.select("doc_id", "category", "span_begin", "span_end", "sentence_no")


def entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment of the sentences mentioning each person-like name."""
    placed = _placed_entities(spark, data_dir, _articles_by_line(spark, data_dir), categories=("NAME",)).where(
        F.col("sentence_no").isNotNull()
    )
    return placed.groupBy("entity").agg(
        F.count(F.lit(1)).alias("mentions"), F.avg("sentence_value").cast("double").alias("mean_value")
    )


def overlapping_entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of overlapping entity spans of different categories within one article.

    Pairs are found inside each article's row by a sweep over its sorted
    entities, so there is no self-join and no comparison of every pair.
    """
    articles = _articles(spark, data_dir)
    ents = articles.select("doc_id", ann.entity_array(F.col("content"), _entity_rules(spark, data_dir)).alias("e"))
    pairs = ents.select("doc_id", F.explode(overlap_pairs_of("e")).alias("p"))
    return pairs.select(
        "doc_id",
        F.col("p.a.category").alias("category_a"),
        F.col("p.a.begin").alias("begin_a"),
        F.col("p.a.end").alias("end_a"),
        F.col("p.b.category").alias("category_b"),
        F.col("p.b.begin").alias("begin_b"),
        F.col("p.b.end").alias("end_b"),
    )


def trigram_entity_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram spans that fully contain an entity span of the same article.

    Trigram matches are disjoint and sorted, so each entity's only possible
    container is found by binary search inside the article's row.
    """
    articles = _articles(spark, data_dir)
    both = articles.select(
        "doc_id",
        span_array(F.col("content"), TRIGRAM_PATTERN).alias("t"),
        ann.entity_array(F.col("content"), _entity_rules(spark, data_dir)).alias("e"),
    )
    hits = both.select("doc_id", F.explode(contained_entities_of("t", "e")).alias("h"))
    return hits.select(
        "doc_id",
        F.col("h.trigram_begin").alias("trigram_begin"),
        F.col("h.trigram_end").alias("trigram_end"),
        F.col("h.entity.category").alias("category"),
        F.col("h.entity.begin").alias("entity_begin"),
        F.col("h.entity.end").alias("entity_end"),
    )


def _sentence_values(spark: SparkSession, data_dir: str, articles: DataFrame) -> DataFrame:
    """The articles with the array of their sentence values."""
    return articles.select("*", ann.sentiment_array(F.col("content"), _weights(spark, data_dir)).alias("s"))


def document_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article: sentences, mean, minimum and maximum sentence value (map-only)."""
    scored = _sentence_values(spark, data_dir, _articles(spark, data_dir))
    values = F.transform("s", lambda x: x["sentiment_value"])
    return scored.where(F.size("s") > 0).select(
        "doc_id",
        F.size("s").cast("bigint").alias("sentences"),
        (F.aggregate(values, F.lit(0).cast("bigint"), lambda a, v: a + v) / F.size("s")).cast("double").alias("mean_value"),
        F.array_min(values).cast("int").alias("min_value"),
        F.array_max(values).cast("int").alias("max_value"),
    )


def most_negative_sentences(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k lowest-valued sentences, ties by doc_id and span_begin, with their text."""
    articles = _articles(spark, data_dir)
    rows = ann.sentiment_rows(articles, "content", ["doc_id"], _lexicon(spark, data_dir)).drop("sentiment_label")
    ranked = topk.top_k(rows, [F.col("sentiment_value").asc(), F.col("doc_id").asc(), F.col("span_begin").asc()], k)
    # Only the sentences that are kept are cut out of their articles.
    sentence = F.substring("content", F.col("span_begin"), F.col("span_end") - F.col("span_begin"))
    return ranked.join(articles.select("doc_id", "content"), "doc_id").select(
        "rank", "doc_id", "span_begin", "span_end", "sentiment_value", sentence.alias("sentence")
    )


def sentiment_by_source_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentence value per outlet and UTC publication day."""
    scored = _sentence_values(spark, data_dir, _articles_by_line(spark, data_dir)).where(F.col("published_day").isNotNull() & (F.size("s") > 0))
    per_article = scored.select(
        "source",
        F.col("published_day").alias("day"),
        F.size("s").alias("n"),
        F.aggregate(F.transform("s", lambda x: x["sentiment_value"]), F.lit(0).cast("bigint"), lambda a, v: a + v).alias("total"),
    )
    return per_article.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum("n").cast("bigint").alias("sentences"),
        (F.sum("total") / F.sum("n")).cast("double").alias("mean_value"),
    )


def email_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local part and domain of every e-mail address in news content, as spans.

    One row per (article, match, part): doc_id, match_no, group (``local`` or
    ``domain``), span_begin, span_end; the capture groups of one pattern are
    the extracted variables.
    """
    from spanlake.operators.extract import group_span_rows

    return group_span_rows(_articles(spark, data_dir), "content", ["doc_id"], EMAIL_PARTS_PATTERN)


def model_sentence_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence spans of every article from a segmenter trained on the pre-split benchmark corpus.

    The boundary classifier is fitted (Spark ML) on all candidates of the
    corpus articles whose split variant matches their whole text, then applied
    to news content map-only.
    """
    from spanlake.operators import segmenter

    files = corpus.read_corpus_files(spark, f"{data_dir}/corpus_files.parquet")
    model = segmenter.train(segmenter.training_examples(files))
    return segmenter.model_sentence_rows(_articles(spark, data_dir), "content", ["doc_id"], model)


# Trigram statistics


def news_trigram_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and trigram matches per outlet (counts on the JVM, partial aggregation per task)."""
    articles = _articles_by_line(spark, data_dir)
    return articles.groupBy("source").agg(
        F.count(F.lit(1)).alias("article_count"),
        F.sum(match_count(F.col("content"), TRIGRAM_PATTERN)).cast("bigint").alias("span_count"),
    )


def _trigram_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = _articles_by_line(spark, data_dir)
    return articles.select("source", F.explode_outer(match_texts(F.col("content"), TRIGRAM_PATTERN)).alias("trigram"))


def top_trigrams(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent trigram texts, ties in code-point order."""
    counts = _trigram_texts(spark, data_dir).where(F.col("trigram").isNotNull()).groupBy("trigram").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    ranked = topk.top_k(counts, [F.col("occurrences").desc(), F.col("trigram").asc()], k)
    return ranked.select("rank", "trigram", "occurrences")


def distinct_trigram_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct trigram texts and all matches per outlet."""
    texts = _trigram_texts(spark, data_dir)
    return texts.groupBy("source").agg(
        F.count_distinct("trigram").alias("distinct_trigrams"), F.count("trigram").alias("matches")
    )


def approx_distinct_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct trigram texts per outlet, from mergeable HyperLogLog sketches."""
    return approx.approx_distinct(_trigram_texts(spark, data_dir), ["source"], "trigram", "approx_distinct")


def approx_top_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent trigram texts with counts of bounded error, from mergeable frequent-item sketches."""
    texts = _trigram_texts(spark, data_dir).where(F.col("trigram").isNotNull())
    return approx.heavy_hitters(texts, "trigram", report_share=0.00075, error_share=0.00025).withColumnRenamed(
        "item", "trigram"
    ).withColumnRenamed("estimate", "approx_occurrences")


def sampled_span_count_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Total trigram matches estimated from a Bernoulli sample of articles."""
    articles = _articles_by_line(spark, data_dir)
    return approx.sampled_total(articles, match_count(F.col("content"), TRIGRAM_PATTERN), fraction, seed)


# Watch terms


def news_mentions_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles mentioning each watch term, per outlet."""
    articles = _articles_by_line(spark, data_dir)
    watch = read_terms(spark, f"{data_dir}/watch_terms.parquet")
    found = terms.term_mentions(articles, "content", ["source"], watch)
    # Each (article, term) mention is one row, so a plain count counts articles.
    return found.groupBy("source", "term_id").agg(F.count(F.lit(1)).alias("articles"))


# DuckDB statements of the same results, over views named after the tables.

_CLASSIFIED_SQL = f"""
SELECT *, row_number() OVER (ORDER BY file_path, line_no) AS id,
  CASE WHEN trim(t, {JSON_SPACE}) = '' THEN 'blank'
       WHEN NOT json_valid(t) THEN 'invalid'
       WHEN json_type(t) <> 'OBJECT' THEN 'not_object'
       WHEN NOT json_exists(t, '$.content') THEN 'missing'
       ELSE CASE json_type(t, '$.content')
              WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END
  END AS line_class
FROM (SELECT *, regexp_replace(line, '^\\x{{FEFF}}', '') AS t
      FROM (SELECT DISTINCT file_path, line_no, source, arrived_at, line FROM news_lines))
"""

NEWS_JSONL_INGEST_SQL = f"""
SELECT CAST(id AS BIGINT) AS id, t ->> '$.content' AS content FROM ({_CLASSIFIED_SQL})
WHERE line_class IN ('string', 'number', 'boolean', 'null')
"""

NEWS_LINE_CLASSIFICATION_SQL = f"""
SELECT source, line_class, CAST(count(*) AS BIGINT) AS lines FROM ({_CLASSIFIED_SQL}) GROUP BY 1, 2
"""

NEWS_REDELIVERY_REPORT_SQL = """
SELECT file_path, min(source) AS source, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT line_no) AS BIGINT) AS lines,
       CAST(count(*) - count(DISTINCT line_no) AS BIGINT) AS redelivered
FROM news_lines GROUP BY file_path
"""

_ARTICLES_SQL = f"""
SELECT CAST(id AS BIGINT) AS doc_id, source, t ->> '$.content' AS content FROM ({_CLASSIFIED_SQL})
WHERE line_class IN ('string', 'number', 'boolean', 'null') AND (t ->> '$.content') IS NOT NULL
"""

NEWS_TRIGRAM_COUNTS_BY_SOURCE_SQL = f"""
SELECT source, CAST(count(*) AS BIGINT) AS article_count,
       CAST(sum(len(regexp_extract_all(content, '{TRIGRAM_PATTERN}'))) AS BIGINT) AS span_count
FROM ({_ARTICLES_SQL}) GROUP BY source
"""

_TRIGRAM_TEXTS_SQL = f"""
SELECT doc_id, source, unnest(regexp_extract_all(content, '{TRIGRAM_PATTERN}')) AS trigram FROM ({_ARTICLES_SQL})
"""

TOP_TRIGRAMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, trigram) AS INTEGER) AS rank, trigram, occurrences
FROM (SELECT trigram, CAST(count(*) AS BIGINT) AS occurrences FROM ({_TRIGRAM_TEXTS_SQL}) GROUP BY trigram)
ORDER BY occurrences DESC, trigram LIMIT 100
"""

DISTINCT_TRIGRAM_COUNT_SQL = f"""
SELECT a.source, CAST(count(DISTINCT t.trigram) AS BIGINT) AS distinct_trigrams,
       CAST(count(t.trigram) AS BIGINT) AS matches
FROM (SELECT DISTINCT source FROM ({_ARTICLES_SQL})) a LEFT JOIN ({_TRIGRAM_TEXTS_SQL}) t USING (source)
GROUP BY a.source
"""

SENTENCE_SPANS_SQL = f"""
SELECT doc_id, span_begin, span_end FROM ({span_sql(_ARTICLES_SQL, "doc_id", "content", SENTENCE_PATTERN, trim=True)})
"""

ENTITY_RULES_SQL = "SELECT rule_id, category, pattern FROM span_rules WHERE category <> 'TRIGRAM'"

ENTITY_SPANS_SQL = f"""
SELECT DISTINCT doc_id, span_begin, span_end, category
FROM ({rule_span_sql(_ARTICLES_SQL, "doc_id", "content", ENTITY_RULES_SQL)})
"""

NEWS_MENTIONS_BY_SOURCE_SQL = f"""
SELECT a.source, t.term_id, CAST(count(DISTINCT a.doc_id) AS BIGINT) AS articles
FROM ({_ARTICLES_SQL}) a JOIN watch_terms t ON t.term <> '' AND list_contains(string_split(a.content, ' '), t.term)
GROUP BY 1, 2
"""

_LEXICON_SQL = f"""
SELECT token, CAST(sum(weight) AS INTEGER) AS weight
FROM (SELECT DISTINCT lower(trim(token, {TRAILING_SPACE})) AS token, weight FROM sentiment_lexicon) GROUP BY token
"""

SENTIMENT_SPANS_SQL = f"""
WITH s AS ({span_sql(_ARTICLES_SQL, "doc_id", "content", SENTENCE_PATTERN, trim=True)}),
tok AS (SELECT doc_id, span_begin, unnest(regexp_extract_all(lower(m), '{SENTIMENT_TOKEN_PATTERN}')) AS token FROM s),
score AS (SELECT doc_id, span_begin, sum(l.weight) AS w FROM tok JOIN ({_LEXICON_SQL}) l USING (token) GROUP BY 1, 2),
v AS (SELECT s.doc_id, s.span_begin, s.span_end,
             CAST(least(greatest(2 + coalesce(score.w, 0), 0), 4) AS INTEGER) AS sentiment_value
      FROM s LEFT JOIN score USING (doc_id, span_begin))
SELECT doc_id, span_begin, span_end,
       ['very negative', 'negative', 'neutral', 'positive', 'very positive'][sentiment_value + 1] AS sentiment_label,
       sentiment_value
FROM v
"""

DOCUMENT_SENTIMENT_SUMMARY_SQL = f"""
SELECT doc_id, CAST(count(*) AS BIGINT) AS sentences, avg(sentiment_value) AS mean_value,
       CAST(min(sentiment_value) AS INTEGER) AS min_value, CAST(max(sentiment_value) AS INTEGER) AS max_value
FROM ({SENTIMENT_SPANS_SQL}) GROUP BY doc_id
"""

_ARTICLE_TEXTS_SQL = f"""
SELECT CAST(id AS BIGINT) AS doc_id, source, t ->> '$.content' AS content,
       CASE WHEN json_type(t) = 'OBJECT' AND json_type(t, '$.published') = 'VARCHAR'
             AND regexp_matches(t ->> '$.published', '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z$')
            THEN CAST(strptime(t ->> '$.published', '%Y-%m-%dT%H:%M:%SZ') AS DATE) END AS day
FROM ({_CLASSIFIED_SQL})
WHERE line_class IN ('string', 'number', 'boolean', 'null') AND (t ->> '$.content') IS NOT NULL
"""

ENTITY_COUNTS_BY_SOURCE_SQL = f"""
SELECT a.source, e.category, CAST(count(*) AS BIGINT) AS mentions, CAST(count(DISTINCT e.doc_id) AS BIGINT) AS articles
FROM ({ENTITY_SPANS_SQL}) e JOIN ({_ARTICLES_SQL}) a USING (doc_id) GROUP BY 1, 2
"""

TOP_ENTITIES_SQL = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, entity, mentions FROM (
  SELECT category, entity, mentions, row_number() OVER (PARTITION BY category ORDER BY mentions DESC, entity) AS rank
  FROM (SELECT e.category, substring(a.content, e.span_begin, e.span_end - e.span_begin) AS entity, CAST(count(*) AS BIGINT) AS mentions
        FROM ({ENTITY_SPANS_SQL}) e JOIN ({_ARTICLES_SQL}) a USING (doc_id) GROUP BY 1, 2))
WHERE rank <= 20
"""

_NUMBERED_SENTENCES_SQL = f"""
SELECT doc_id, span_begin, span_end, row_number() OVER (PARTITION BY doc_id ORDER BY span_begin) AS sentence_no
FROM ({SENTENCE_SPANS_SQL})
"""

ENTITY_SENTENCES_SQL = f"""
SELECT e.doc_id, e.category, e.span_begin, e.span_end, CAST(s.sentence_no AS INTEGER) AS sentence_no
FROM ({ENTITY_SPANS_SQL}) e LEFT JOIN ({_NUMBERED_SENTENCES_SQL}) s
  ON s.doc_id = e.doc_id AND s.span_begin <= e.span_begin AND e.span_end <= s.span_end
"""

OVERLAPPING_ENTITY_SPANS_SQL = f"""
WITH e AS ({ENTITY_SPANS_SQL})
SELECT a.doc_id, a.category AS category_a, a.span_begin AS begin_a, a.span_end AS end_a,
       b.category AS category_b, b.span_begin AS begin_b, b.span_end AS end_b
FROM e a JOIN e b ON a.doc_id = b.doc_id AND a.category < b.category
  AND a.span_begin < b.span_end AND b.span_begin < a.span_end
"""

TRIGRAM_ENTITY_CONTAINMENT_SQL = f"""
SELECT t.doc_id, t.span_begin AS trigram_begin, t.span_end AS trigram_end, e.category,
       e.span_begin AS entity_begin, e.span_end AS entity_end
FROM ({span_sql(_ARTICLES_SQL, "doc_id", "content", TRIGRAM_PATTERN)}) t JOIN ({ENTITY_SPANS_SQL}) e
  ON t.doc_id = e.doc_id AND t.span_begin <= e.span_begin AND e.span_end <= t.span_end
"""

MOST_NEGATIVE_SENTENCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY s.sentiment_value, s.doc_id, s.span_begin) AS INTEGER) AS rank,
       s.doc_id, s.span_begin, s.span_end, s.sentiment_value,
       substring(a.content, s.span_begin, s.span_end - s.span_begin) AS sentence
FROM ({SENTIMENT_SPANS_SQL}) s JOIN ({_ARTICLES_SQL}) a USING (doc_id)
ORDER BY s.sentiment_value, s.doc_id, s.span_begin LIMIT 20
"""

SENTIMENT_BY_SOURCE_DAY_SQL = f"""
SELECT a.source, a.day, CAST(count(DISTINCT s.doc_id) AS BIGINT) AS articles, CAST(count(*) AS BIGINT) AS sentences,
       avg(s.sentiment_value) AS mean_value
FROM ({SENTIMENT_SPANS_SQL}) s JOIN ({_ARTICLE_TEXTS_SQL}) a USING (doc_id)
WHERE a.day IS NOT NULL GROUP BY 1, 2
"""
