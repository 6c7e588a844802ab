"""Corpus files written to disk and read back as text give the lines cut from the table."""

import os

from pyspark.sql import functions as F

from spanlake.sources import corpus, corpus_files, news
from tests.conftest import rows


def test_text_files_read_back_as_the_table_lines(spark, sf001, scratch):
    files = corpus.read_corpus_files(spark, f"{sf001}/corpus_files.parquet")
    for r in files.collect():
        folder = f"{scratch}/test={r.test}/split={r.split}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{os.path.basename(r.file_path)}", "w", encoding="utf-8", newline="") as f:
            f.write(r.content)
    expected = rows(corpus.scan_text_lines(files).select("test", "split", "text"))
    read_back = []
    for test, split in {(r.test, r.split) for r in files.collect()}:
        read_back += rows(corpus.read_text_variant(spark, scratch, test, split).select("test", "split", "text"))
    assert sorted(read_back, key=repr) == expected


def test_variant_read_prunes_folders(spark, scratch):
    for test, split in [("a", "whole"), ("b", "split")]:
        os.makedirs(f"{scratch}/test={test}/split={split}")
        with open(f"{scratch}/test={test}/split={split}/part.csv", "w") as f:
            f.write("id,text\n1,\"x y z\"\n")
    df = corpus.read_text_variant(spark, scratch, "a", "whole")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(test" in plan
    assert rows(df.select("text")) == [('1,"x y z"',), ("id,text",)]


def test_written_corpus_files_start_with_their_header(spark, scratch):
    texts = [(7, 'Say "a b". Go'), (8, ""), (9, " \r\n"), (10, None), (11, "One.\nTwo, too. ")]
    articles = spark.createDataFrame(texts, "id long, text string").repartition(3)
    corpus_files.write_corpus(articles, f"{scratch}/corpus")
    written = {}
    for variant, header in corpus_files.HEADERS.items():
        folder = f"{scratch}/corpus/split={variant}"
        parts = [open(f"{folder}/{f}", encoding="utf-8").read().split("\n")[:-1] for f in os.listdir(folder) if f.endswith(".txt")]
        assert parts and all(lines[0] == header for lines in parts)
        written[variant] = sorted(line for lines in parts for line in lines[1:])
    assert written["whole"] == sorted(['7,"Say ""a b"". Go"', '8,""', '9,"   "', '10,""', '11,"One. Two, too. "'])
    assert written["split"] == sorted(['7,1,"Say ""a b""."', '7,2,"Go"', '11,1,"One."', '11,2,"Two, too."'])
    found = corpus_files.read_corpus(spark, f"{scratch}/corpus").collect()
    assert sorted(r.line for r in found) == sorted(written["whole"] + written["split"])


def test_corpus_without_articles_has_headers_only(spark, scratch):
    corpus_files.write_corpus(spark.createDataFrame([], "id long, text string"), f"{scratch}/corpus")
    assert corpus_files.read_corpus(spark, f"{scratch}/corpus").count() == 0
    assert {r.text for r in corpus.read_text_lines(spark, f"{scratch}/corpus/*").collect()} == {*corpus_files.HEADERS.values()}


def test_json_lines_written_as_text_ingest_like_the_table(spark, sf001, scratch):
    landed = news.read_news_lines(spark, f"{sf001}/news_lines.parquet")
    distinct = news.distinct_lines(landed).orderBy("file_path", "line_no").collect()
    with open(f"{scratch}/news.jsonl", "w", encoding="utf-8", newline="") as f:
        for r in distinct:
            # Lines holding a line break of their own cannot round-trip through a text file.
            if "\n" not in r.line and "\r" not in r.line:
                f.write(r.line + "\n")
    text = spark.read.text(f"{scratch}/news.jsonl").select(F.col("value").alias("line"))
    got = sorted(r.line_class for r in news.with_line_class(text).collect())
    expected = sorted(r.line_class for r in news.classify_lines(landed).collect() if "\n" not in r.line and "\r" not in r.line)
    assert got == expected
