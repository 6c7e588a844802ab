"""Jobs over wiki dump lines: validation, ingestion, mentions, trigram statistics and splitting.

Each job takes a session and the folder holding ``wiki_dump_lines.parquet`` (and
the rule tables it needs) and returns a DataFrame.  Articles are the valid
lines, numbered over all lines in (file_path, line_no) order; a page repeated
on several lines stays a separate article.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlake.functions.patterns import SENTENCE_PATTERN, TRIGRAM_PATTERN, WHITESPACE_TRIGRAM_PATTERN
from spanlake.functions.spans import match_count, match_texts
from spanlake.operators import annotate as ann
from spanlake.operators import approx, split, terms
from spanlake.plans.duckdb_sql import rule_span_sql, span_sql
from spanlake.sources import corpus_files, wiki
from spanlake.sources.rules import read_rules, read_terms
from spanlake.sources.tables import new_table_path, store_ingest


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return wiki.read_dump_lines(spark, f"{data_dir}/wiki_dump_lines.parquet")


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return wiki.wiki_articles(_lines(spark, data_dir))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return wiki.pages(_lines(spark, data_dir))


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_terms(spark, f"{data_dir}/watch_terms.parquet")


# Validation and ingestion


def wiki_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dump line flagged valid or malformed, with the reason."""
    return wiki.validate_lines(_lines(spark, data_dir))


def wiki_dump_ingest(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Numbered articles (id, title, text); malformed lines are set aside, not fatal.

    Both tables are stored under ``output_root``, by default a new folder under the checkpoint folder.
    """
    tables = wiki.ingest_dump(_lines(spark, data_dir), mode="flag")
    return store_ingest(*tables, output_root or new_table_path(spark, "wiki"))


def wiki_dump_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The malformed dump lines with file_path, line_no, line and reason."""
    return wiki.malformed_lines(_lines(spark, data_dir))


def duplicate_wiki_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of articles with identical title and text.

    Only a 256-bit digest of each page is shuffled to find candidate groups;
    the full texts of candidates are then grouped exactly, so digest
    collisions cannot merge different pages.
    """
    articles = _articles(spark, data_dir)
    digest = F.sha2(F.concat_ws("\u0000", F.col("title"), F.col("text")), 256)
    keyed = articles.withColumn("_digest", digest)
    repeated = keyed.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_digest")
    candidates = keyed.join(repeated, "_digest", "left_semi")
    groups = candidates.groupBy("title", "text").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") > 1)
    return groups.select("first_id", "title", F.length("text").cast("int").alias("text_chars"), "copies")


# Mentions of watch terms


def articles_mentioning_term(spark: SparkSession, data_dir: str, token: str = "Kestrel") -> DataFrame:
    """Articles whose text has ``token`` as a space-separated piece (case-sensitive)."""
    articles = _articles(spark, data_dir)
    return articles.where(terms.mentions(F.col("text"), token)).select("id", "title")


def _page_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.term_mentions(_pages(spark, data_dir), "text", ["page"], _terms(spark, data_dir))


def term_mention_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch terms by the number of articles mentioning them, with a competition rank."""
    counts = _page_mentions(spark, data_dir).groupBy("term_id").agg(F.count(F.lit(1)).alias("n"))
    all_terms = _terms(spark, data_dir).join(counts, "term_id", "left").select(
        "term_id", "term", F.coalesce("n", F.lit(0)).cast("bigint").alias("article_count")
    )
    # One row per watch term: the ranking window spans the term list only.
    return all_terms.withColumn("rank", F.rank().over(Window.orderBy(F.col("article_count").desc())).cast("int"))


def term_article_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index: each watch term with the ascending ids of the articles mentioning it."""
    mentions = terms.term_mentions(_articles(spark, data_dir), "text", ["id"], _terms(spark, data_dir))
    postings = mentions.groupBy("term_id").agg(
        F.array_sort(F.collect_set("id")).alias("ids")
    )
    return _terms(spark, data_dir).join(postings, "term_id", "left").select(
        "term_id", "term", F.coalesce("ids", F.array().cast("array<bigint>")).alias("article_ids")
    )


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles mentioning both terms of a pair, for every pair mentioned together."""
    per_article = _page_mentions(spark, data_dir).groupBy("page").agg(
        F.array_sort(F.collect_set("term_id")).alias("t")
    )
    pairs = per_article.select(
        F.explode(
            F.flatten(
                F.transform(
                    "t",
                    lambda a, i: F.transform(
                        F.slice("t", i + 2, F.greatest(F.size("t") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("term_id_a"), F.col("p.b").alias("term_id_b")).agg(
        F.count(F.lit(1)).alias("articles")
    )


# Trigram statistics


def article_trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram matches in every article's text, 0 when none (JVM only)."""
    articles = _articles(spark, data_dir)
    return articles.select("id", "title", match_count(F.col("text"), TRIGRAM_PATTERN).alias("span_count"))


def trigram_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct trigram text, and the articles containing it.

    Each task first folds an article's repeated matches (partial aggregation on
    (trigram, page)); the second aggregation then sees one row per article and trigram.
    """
    matches = _pages(spark, data_dir).select("page", F.explode(match_texts(F.col("text"), TRIGRAM_PATTERN)).alias("trigram"))
    per_article = matches.groupBy("trigram", "page").agg(F.count(F.lit(1)).alias("n"))
    return per_article.groupBy("trigram").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("article_count")
    )


def spans_per_article_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trigram matches per article."""
    counts = _pages(spark, data_dir).select(match_count(F.col("text"), TRIGRAM_PATTERN).alias("span_count"))
    return approx.quantiles(counts, "span_count", [0.5, 0.9, 0.99])


# Splitting into sentences


def split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split variant: one numbered row per sentence with its offset and text."""
    return split.split_corpus(_articles(spark, data_dir), "id", "text")


def benchmark_corpus_build(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """The articles written as benchmark text files, whole and split into sentences, and read back without headers.

    The files stay under ``output_root``, by default a new folder under the checkpoint folder.
    """
    root = output_root or new_table_path(spark, "benchmark_corpus")
    corpus_files.write_corpus(_articles(spark, data_dir), root)
    return corpus_files.read_corpus(spark, root)


def split_then_extract(spark: SparkSession, data_dir: str, pattern: str = TRIGRAM_PATTERN) -> DataFrame:
    """Matches found in each sentence on its own, reported in article offsets."""
    return split.split_then_extract(split_corpus(spark, data_dir), "id", pattern)


def sentence_trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram matches in every sentence, 0 when none."""
    return split.sentence_match_counts(split_corpus(spark, data_dir), "id", TRIGRAM_PATTERN)


def split_agreement(spark: SparkSession, data_dir: str, pattern: str = TRIGRAM_PATTERN) -> DataFrame:
    """Per article, spans lost or gained by extracting sentence by sentence."""
    return split.split_agreement(_articles(spark, data_dir), "id", "text", pattern)


def split_agreement_whitespace_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles whose spans change under splitting when words are runs of non-space characters."""
    agreement = split.split_agreement(_articles(spark, data_dir), "id", "text", WHITESPACE_TRIGRAM_PATTERN)
    return agreement.where(F.col("lost") + F.col("gained") > 0)


def split_disagreement_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The individual spans that splitting loses or gains under the non-space word pattern."""
    return split.split_disagreement_spans(_articles(spark, data_dir), "id", "text", WHITESPACE_TRIGRAM_PATTERN)


# Profiles


def wiki_article_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article: length, sentences, trigram matches and distinct entity spans."""
    rules = read_rules(spark, f"{data_dir}/span_rules.parquet", exclude_categories=("TRIGRAM",))
    articles = _articles(spark, data_dir)
    text = F.col("text")
    return articles.select(
        "id",
        F.coalesce(F.length(text), F.lit(0)).cast("int").alias("chars"),
        match_count(text, SENTENCE_PATTERN).alias("sentences"),
        match_count(text, TRIGRAM_PATTERN).alias("trigrams"),
        F.size(ann.entity_array(text, rules)).cast("bigint").alias("entities"),
    )


# DuckDB statements of the same results, over views named after the tables.

WIKI_LINE_VALIDATION_SQL = """
SELECT file_path, line_no, reason IS NULL AS valid, reason FROM (
  SELECT file_path, line_no,
         CASE WHEN instr(line, '</title><text>') = 0 THEN 'no_delimiter'
              WHEN instr(line, '</title><text>') < 15 THEN 'short_head'
              WHEN length(line) < instr(line, '</title><text>') + 29 THEN 'short_tail' END AS reason
  FROM wiki_dump_lines)
"""

WIKI_DUMP_INGEST_SQL = """
SELECT CAST(id AS BIGINT) AS id, substring(line, 15, p - 15) AS title, substring(line, p + 14, n - p - 29) AS text
FROM (SELECT row_number() OVER (ORDER BY file_path, line_no) AS id, line,
             instr(line, '</title><text>') AS p, length(line) AS n FROM wiki_dump_lines)
WHERE p >= 15 AND n >= p + 29
"""

ARTICLE_TRIGRAM_COUNTS_SQL = f"""
SELECT id, title, CAST(len(regexp_extract_all(text, '{TRIGRAM_PATTERN}')) AS BIGINT) AS span_count
FROM ({WIKI_DUMP_INGEST_SQL})
"""

TRIGRAM_FREQUENCIES_SQL = f"""
SELECT trigram, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT id) AS BIGINT) AS article_count
FROM (SELECT id, unnest(regexp_extract_all(text, '{TRIGRAM_PATTERN}')) AS trigram FROM ({WIKI_DUMP_INGEST_SQL}))
GROUP BY trigram
"""

ARTICLES_MENTIONING_TERM_SQL = f"""
SELECT id, title FROM ({WIKI_DUMP_INGEST_SQL}) WHERE list_contains(string_split(text, ' '), 'Kestrel')
"""

_MENTIONS_SQL = f"""
SELECT DISTINCT t.term_id, a.id FROM watch_terms t JOIN ({WIKI_DUMP_INGEST_SQL}) a
  ON t.term <> '' AND list_contains(string_split(a.text, ' '), t.term)
"""

TERM_MENTION_RANKING_SQL = f"""
WITH m AS (SELECT term_id, count(*) AS n FROM ({_MENTIONS_SQL}) GROUP BY term_id)
SELECT t.term_id, t.term, CAST(coalesce(m.n, 0) AS BIGINT) AS article_count,
       CAST(rank() OVER (ORDER BY coalesce(m.n, 0) DESC) AS INTEGER) AS rank
FROM watch_terms t LEFT JOIN m USING (term_id)
"""

TERM_ARTICLE_INDEX_SQL = f"""
WITH m AS (SELECT term_id, list_sort(list(id)) AS ids FROM ({_MENTIONS_SQL}) GROUP BY term_id)
SELECT t.term_id, t.term, coalesce(m.ids, []::BIGINT[]) AS article_ids FROM watch_terms t LEFT JOIN m USING (term_id)
"""

TERM_COOCCURRENCE_SQL = f"""
WITH m AS ({_MENTIONS_SQL})
SELECT a.term_id AS term_id_a, b.term_id AS term_id_b, CAST(count(*) AS BIGINT) AS articles
FROM m a JOIN m b ON a.id = b.id AND a.term_id < b.term_id GROUP BY 1, 2
"""

DUPLICATE_WIKI_PAGES_SQL = f"""
SELECT CAST(min(id) AS BIGINT) AS first_id, title, CAST(length(text) AS INTEGER) AS text_chars,
       CAST(count(*) AS BIGINT) AS copies
FROM ({WIKI_DUMP_INGEST_SQL}) GROUP BY title, text HAVING count(*) > 1
"""

_SENTENCES_SQL = span_sql(WIKI_DUMP_INGEST_SQL, "id", "text", SENTENCE_PATTERN, trim=True)

SPLIT_CORPUS_SQL = f"""
SELECT id, CAST(match_no AS INTEGER) AS sentence_no, span_begin AS sentence_begin, m AS text FROM ({_SENTENCES_SQL})
"""

_FLAT_TEXTS_SQL = f"""
SELECT id, replace(replace(text, chr(13), ' '), chr(10), ' ') AS text FROM ({WIKI_DUMP_INGEST_SQL})
"""

BENCHMARK_CORPUS_BUILD_SQL = f"""
SELECT 'whole' AS split, id AS article_id, 0 AS sentence_no, id || ',"' || replace(text, '"', '""') || '"' AS line
FROM ({_FLAT_TEXTS_SQL})
UNION ALL
SELECT 'split', id, CAST(match_no AS INTEGER), id || ',' || match_no || ',"' || replace(m, '"', '""') || '"'
FROM ({span_sql(_FLAT_TEXTS_SQL, "id", "text", SENTENCE_PATTERN, trim=True)})
"""

SPLIT_THEN_EXTRACT_SQL = f"""
SELECT id, sentence_no, CAST(span_begin + sentence_begin - 1 AS INTEGER) AS span_begin,
       CAST(span_end + sentence_begin - 1 AS INTEGER) AS span_end
FROM ({span_sql(SPLIT_CORPUS_SQL, "id, sentence_no, sentence_begin", "text", TRIGRAM_PATTERN)})
"""

SENTENCE_TRIGRAM_COUNTS_SQL = f"""
SELECT id, sentence_no, CAST(len(regexp_extract_all(text, '{TRIGRAM_PATTERN}')) AS BIGINT) AS span_count
FROM ({SPLIT_CORPUS_SQL})
"""


def _agreement_sql(pattern: str) -> str:
    whole = span_sql(WIKI_DUMP_INGEST_SQL, "id", "text", pattern)
    parts = span_sql(SPLIT_CORPUS_SQL, "id, sentence_no, sentence_begin", "text", pattern)
    return f"""
WITH w AS (SELECT id, span_begin, span_end FROM ({whole})),
s AS (SELECT id, span_begin + sentence_begin - 1 AS span_begin, span_end + sentence_begin - 1 AS span_end FROM ({parts})),
a AS (SELECT id FROM ({WIKI_DUMP_INGEST_SQL}))
SELECT a.id,
  CAST((SELECT count(*) FROM w WHERE w.id = a.id) AS BIGINT) AS whole_count,
  CAST((SELECT count(*) FROM s WHERE s.id = a.id) AS BIGINT) AS split_count,
  CAST((SELECT count(*) FROM w WHERE w.id = a.id AND NOT EXISTS
        (SELECT 1 FROM s WHERE s.id = w.id AND s.span_begin = w.span_begin AND s.span_end = w.span_end)) AS BIGINT) AS lost,
  CAST((SELECT count(*) FROM s WHERE s.id = a.id AND NOT EXISTS
        (SELECT 1 FROM w WHERE w.id = s.id AND w.span_begin = s.span_begin AND w.span_end = s.span_end)) AS BIGINT) AS gained
FROM a
"""


SPLIT_AGREEMENT_SQL = _agreement_sql(TRIGRAM_PATTERN)

SPLIT_AGREEMENT_WHITESPACE_PATTERN_SQL = f"""
SELECT * FROM ({_agreement_sql(WHITESPACE_TRIGRAM_PATTERN)}) WHERE lost + gained > 0
"""

_WIKI_ENTITIES_SQL = f"""
SELECT id, count(*) AS n FROM (
  SELECT DISTINCT id, category, span_begin, span_end
  FROM ({rule_span_sql(WIKI_DUMP_INGEST_SQL, "id", "text", "SELECT rule_id, category, pattern FROM span_rules WHERE category <> 'TRIGRAM'")}))
GROUP BY id
"""

WIKI_ARTICLE_STATS_SQL = f"""
SELECT a.id, CAST(length(a.text) AS INTEGER) AS chars,
       CAST((SELECT count(*) FROM ({span_sql(WIKI_DUMP_INGEST_SQL, "id", "text", SENTENCE_PATTERN, trim=True)}) s WHERE s.id = a.id) AS BIGINT) AS sentences,
       CAST(len(regexp_extract_all(a.text, '{TRIGRAM_PATTERN}')) AS BIGINT) AS trigrams,
       CAST(coalesce(e.n, 0) AS BIGINT) AS entities
FROM ({WIKI_DUMP_INGEST_SQL}) a LEFT JOIN ({_WIKI_ENTITIES_SQL}) e USING (id)
"""

SPLIT_DISAGREEMENT_SPANS_SQL = f"""
WITH w AS (SELECT id, span_begin, span_end FROM ({span_sql(WIKI_DUMP_INGEST_SQL, "id", "text", WHITESPACE_TRIGRAM_PATTERN)})),
s AS (SELECT id, CAST(span_begin + sentence_begin - 1 AS INTEGER) AS span_begin, CAST(span_end + sentence_begin - 1 AS INTEGER) AS span_end
      FROM ({span_sql(SPLIT_CORPUS_SQL, "id, sentence_no, sentence_begin", "text", WHITESPACE_TRIGRAM_PATTERN)}))
SELECT *, 'whole' AS side FROM (SELECT * FROM w EXCEPT SELECT * FROM s)
UNION ALL
SELECT *, 'split' AS side FROM (SELECT * FROM s EXCEPT SELECT * FROM w)
"""
