"""Jobs over the benchmark corpus table (whole files by dataset and variant).

Each job takes a session and the folder holding ``corpus_files.parquet`` (and,
where needed, ``span_rules.parquet``) and returns a DataFrame.  The SQL
constants beside them state the same results in DuckDB over views named after
the tables, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.functions.patterns import TRIGRAM_PATTERN
from spanlake.operators import extract
from spanlake.sources import corpus
from spanlake.sources.rules import read_rules
from spanlake.plans.duckdb_sql import rule_span_sql


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_corpus_files(spark, f"{data_dir}/corpus_files.parquet")


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every physical line of every corpus file, keyed by file and line number."""
    return corpus.scan_text_lines(_files(spark, data_dir))


def scan_corpus_variant(
    spark: SparkSession, data_dir: str, test: str = "bench_b", split: str = "whole"
) -> DataFrame:
    """The lines of one dataset and variant; other files are never cut into lines."""
    return corpus.scan_corpus_variant(_files(spark, data_dir), test, split)


def number_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with a global, gapless id in file and line order."""
    return corpus.number_corpus_lines(_files(spark, data_dir))


def corpus_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and lines per dataset and variant."""
    return corpus.corpus_line_count(_files(spark, data_dir))


def trigram_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trigram match in any corpus line: file_path, line_no, span_begin, span_end."""
    lines = corpus.scan_text_lines(_files(spark, data_dir))
    return extract.span_rows(lines, "text", ["file_path", "line_no"], TRIGRAM_PATTERN)


def trigram_spans_utf16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram spans with offsets in UTF-16 code units, as JVM strings count them."""
    lines = corpus.scan_text_lines(_files(spark, data_dir))
    return extract.span_rows(lines, "text", ["file_path", "line_no"], TRIGRAM_PATTERN, units="utf16")


def regex_span_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus line with the ordered list of its trigram spans (empty when none)."""
    lines = corpus.scan_text_lines(_files(spark, data_dir))
    return extract.regex_span_arrays(lines, "text", ["file_path", "line_no"], TRIGRAM_PATTERN)


def sql_trigram_spans(
    spark: SparkSession, data_dir: str, test: str = "bench_b", split: str = "whole"
) -> DataFrame:
    """The experiment's SQL: explode a registered span function over a view named ``articles``."""
    lines = corpus.scan_corpus_variant(_files(spark, data_dir), test, split).select("text")
    extract.register_corpus_view(lines, "articles")
    extract.register_span_function(spark, "RGX", TRIGRAM_PATTERN)
    return spark.sql("SELECT explode(RGX(text)) FROM articles")


def span_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` trigram spans in (file_path, line_no, span_begin) order.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its own
    first ``n`` and only those are merged.
    """
    spans = trigram_spans(spark, data_dir)
    return spans.orderBy("file_path", "line_no", "span_begin").limit(n)


def trigram_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram match counts per dataset and variant, every line read as plain text.

    Counting needs no positions, so it runs on the JVM with ``regexp_count``
    and a partial aggregation per task; variants without matches or without lines count 0.
    """
    files = _files(spark, data_dir)
    lines = corpus.cut_lines(files)
    counted = extract.span_counts(lines, "text", ["test", "split"], TRIGRAM_PATTERN, "n")
    variants = files.select("test", "split", F.lit(0).cast("bigint").alias("n"))
    return counted.unionByName(variants).groupBy("test", "split").agg(F.sum("n").cast("bigint").alias("span_count"))


def span_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: trigram matches over every corpus line, repeated matches counted each time."""
    return extract.total_span_count(corpus.cut_lines(_files(spark, data_dir)), "text", TRIGRAM_PATTERN)


def corpus_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of input lines over all corpus files (no line is materialised)."""
    files = _files(spark, data_dir)
    return files.agg(
        F.coalesce(F.sum(F.size(corpus.line_array(F.col("content")))), F.lit(0)).cast("bigint").alias("line_count")
    )


def sentence_model_evaluation(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """One row: held-out precision, recall and F1 of the trained sentence boundary model.

    A fifth of the consistently pre-split articles is held out with all its
    candidates; the model learns from the others.
    """
    from spanlake.operators import segmenter

    examples = segmenter.training_examples(_files(spark, data_dir))
    scores = segmenter.evaluate(examples, seed=seed)
    return spark.createDataFrame(
        [(int(scores["train_candidates"]), int(scores["test_candidates"]), scores["precision"], scores["recall"], scores["f1"])],
        "train_candidates bigint, test_candidates bigint, precision double, recall double, f1 double",
    )


def variant_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole against pre-split trigram counts per dataset, and their difference."""
    counts = trigram_experiment(spark, data_dir)
    per_test = counts.groupBy("test").agg(
        F.coalesce(F.sum(F.when(F.col("split") == "whole", F.col("span_count"))), F.lit(0))
        .cast("bigint")
        .alias("whole_count"),
        F.coalesce(F.sum(F.when(F.col("split") == "split", F.col("span_count"))), F.lit(0))
        .cast("bigint")
        .alias("split_count"),
    )
    return per_test.withColumn("difference", F.col("split_count") - F.col("whole_count"))


def corpus_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-variant lines parsed as ``id,"text"`` records; malformed lines are left out."""
    records, _ = corpus.corpus_csv_parse(_files(spark, data_dir))
    return records


def corpus_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole-variant lines that are not records, with file_path, line_no and line."""
    _, quarantine = corpus.corpus_csv_parse(_files(spark, data_dir))
    return quarantine


def presplit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does each dataset's split variant hold the same article texts as its whole variant?"""
    return corpus.presplit_consistency(_files(spark, data_dir))


def rule_spans_over_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule of the rule table applied to every corpus line, in one pass per line."""
    rules = read_rules(spark, f"{data_dir}/span_rules.parquet")
    lines = corpus.scan_text_lines(_files(spark, data_dir))
    return extract.rule_span_rows(lines, rules, "text", ["file_path", "line_no"]).select(
        "file_path", "line_no", "rule_id", "span_begin", "span_end"
    )


# DuckDB statements of the same results, over views named after the tables.

CORPUS_LINES_SQL = r"""
WITH f AS (
  SELECT file_path, test, split, string_split_regex(content, '\r\n|\r|\n') AS parts FROM corpus_files
), g AS (
  SELECT *, CASE WHEN parts[len(parts)] = '' THEN len(parts) - 1 ELSE len(parts) END AS n FROM f
), i AS (
  SELECT file_path, test, split, parts, unnest(generate_series(1, n)) AS line_no FROM g
)
SELECT file_path, test, split, CAST(line_no AS BIGINT) AS line_no, parts[line_no] AS text FROM i
"""

SCAN_TEXT_LINES_SQL = CORPUS_LINES_SQL

SCAN_CORPUS_VARIANT_SQL = f"""
SELECT file_path, line_no, text FROM ({CORPUS_LINES_SQL}) WHERE test = 'bench_b' AND split = 'whole'
"""

NUMBER_CORPUS_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY file_path, line_no) AS BIGINT) AS id, file_path, line_no, text
FROM ({CORPUS_LINES_SQL})
"""

CORPUS_LINE_COUNT_SQL = f"""
SELECT f.test, f.split, CAST(count(DISTINCT f.file_path) AS BIGINT) AS file_count,
       CAST(count(l.line_no) AS BIGINT) AS line_count
FROM corpus_files f LEFT JOIN ({CORPUS_LINES_SQL}) l USING (file_path)
GROUP BY f.test, f.split
"""


def trigram_span_sql(lines_sql: str, keys: str, text: str = "text", pattern: str = TRIGRAM_PATTERN) -> str:
    """DuckDB spans from matched texts and the gaps between them (non-empty matches only)."""
    return f"""
WITH a AS (
  SELECT {keys}, regexp_extract_all({text}, '{pattern}') AS m, string_split_regex({text}, '{pattern}') AS g
  FROM ({lines_sql}) WHERE {text} IS NOT NULL
), b AS (
  SELECT {keys}, unnest(m) AS m, unnest(g) AS g, unnest(range(len(g))) AS i FROM a
), c AS (
  SELECT {keys}, i, m, 1 + sum(length(g) + coalesce(length(m), 0)) OVER (PARTITION BY {keys} ORDER BY i) AS e
  FROM b
)
SELECT {keys}, CAST(e - length(m) AS INTEGER) AS span_begin, CAST(e AS INTEGER) AS span_end
FROM c WHERE m IS NOT NULL
"""


TRIGRAM_SPANS_SQL = trigram_span_sql(CORPUS_LINES_SQL, "file_path, line_no")

SPAN_PREVIEW_SQL = f"""
SELECT * FROM ({TRIGRAM_SPANS_SQL}) ORDER BY file_path, line_no, span_begin LIMIT 10
"""

TRIGRAM_EXPERIMENT_SQL = f"""
WITH s AS (SELECT test, split, count(*) AS n FROM ({trigram_span_sql(CORPUS_LINES_SQL, "test, split, file_path, line_no")})
           GROUP BY test, split)
SELECT v.test, v.split, CAST(coalesce(s.n, 0) AS BIGINT) AS span_count
FROM (SELECT DISTINCT test, split FROM corpus_files) v LEFT JOIN s USING (test, split)
"""

VARIANT_COUNT_COMPARISON_SQL = f"""
WITH e AS ({TRIGRAM_EXPERIMENT_SQL})
SELECT test,
       CAST(coalesce(sum(CASE WHEN split = 'whole' THEN span_count END), 0) AS BIGINT) AS whole_count,
       CAST(coalesce(sum(CASE WHEN split = 'split' THEN span_count END), 0) AS BIGINT) AS split_count,
       CAST(coalesce(sum(CASE WHEN split = 'split' THEN span_count END), 0)
          - coalesce(sum(CASE WHEN split = 'whole' THEN span_count END), 0) AS BIGINT) AS difference
FROM e GROUP BY test
"""

CORPUS_CSV_PARSE_SQL = f"""
WITH l AS (SELECT * FROM ({CORPUS_LINES_SQL}) WHERE split = 'whole' AND line_no > 1 AND text <> ''),
r AS (SELECT *, regexp_extract(text, '^([0-9]+),"', 1) AS digits FROM l)
SELECT test, file_path, line_no, CAST(digits AS BIGINT) AS article_id,
       replace(substring(text, length(digits) + 3, length(text) - length(digits) - 3), '""', '"') AS text
FROM r
WHERE digits <> '' AND length(text) >= length(digits) + 3 AND right(text, 1) = '"'
  AND position('"' IN replace(substring(text, length(digits) + 3, length(text) - length(digits) - 3), '""', '')) = 0
"""

RULE_SPANS_OVER_CORPUS_SQL = f"""
SELECT file_path, line_no, rule_id, span_begin, span_end
FROM ({rule_span_sql(CORPUS_LINES_SQL, "file_path, line_no", "text", "SELECT rule_id, category, pattern FROM span_rules")})
"""

SPAN_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS span_count FROM ({TRIGRAM_SPANS_SQL})
"""

CORPUS_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS line_count FROM ({CORPUS_LINES_SQL})
"""
