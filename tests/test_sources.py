"""Readers: line cutting, CSV records, wiki dump lines and news JSON lines."""

import pytest
from pyspark.sql import functions as F

from spanlake.operators.numbering import number_rows
from spanlake.sources import corpus, news, wiki
from tests.conftest import rows


def _files(spark, items):
    return spark.createDataFrame(items, "file_path string, test string, split string, content string")


def test_lines_are_cut_at_lf_crlf_and_lone_cr(spark):
    files = _files(spark, [("f1", "t", "whole", 'id,the text here\n1,"a b c"\r\n\nx y\rz'), ("f2", "t", "whole", "")])
    got = rows(corpus.scan_text_lines(files).select("file_path", "line_no", "text"))
    assert got == [("f1", 1, "id,the text here"), ("f1", 2, '1,"a b c"'), ("f1", 3, ""), ("f1", 4, "x y"), ("f1", 5, "z")]


def test_joined_lines_give_back_the_content(spark):
    content = "a\r\nb\rc\n\nd\n"
    files = _files(spark, [("f", "t", "whole", content)])
    lines = [r.text for r in corpus.scan_text_lines(files).orderBy("line_no").collect()]
    assert "\n".join(lines) == content.replace("\r\n", "\n").replace("\r", "\n")[:-1]


def test_line_counts_include_files_without_lines(spark):
    files = _files(spark, [("f1", "a", "whole", "x\ny\n"), ("f2", "a", "whole", ""), ("f3", "a", "split", "z")])
    assert rows(corpus.corpus_line_count(files)) == [("a", "split", 1, 1), ("a", "whole", 2, 2)]


def test_unknown_variant_gives_no_rows(spark):
    files = _files(spark, [("f1", "a", "whole", "x\ny")])
    assert corpus.scan_corpus_variant(files, "a", "nope").count() == 0


def test_csv_records_and_quarantine(spark):
    content = 'id,text\n1,"a ""b"" c"\n\n2,"broken\rtail"\n3,""\n4,"x"y"\n5,"'
    files = _files(spark, [("f", "t", "whole", content)])
    records, quarantine = corpus.corpus_csv_parse(files)
    assert rows(records.select("article_id", "text")) == [(1, 'a "b" c'), (3, "")]
    assert sorted(r.line for r in quarantine.collect()) == ['2,"broken', '4,"x"y"', '5,"', 'tail"']


def test_presplit_consistency_compares_without_white_space(spark):
    whole = 'id,text\n1,"Ab. Cd!"\n2,"Xy"\n'
    pieces = 'id,sentence_no,text\n1,2,"Cd!"\n1,1,"Ab."\n3,1,"Q"\n'
    files = _files(spark, [("w", "t", "whole", whole), ("s", "t", "split", pieces)])
    got = rows(corpus.presplit_consistency(files))
    assert got == [("t", 1, True, 2, True), ("t", 2, True, 0, False), ("t", 3, False, 1, False)]


def test_numbering_is_gapless_and_ignores_partitioning(spark):
    data = [(f"f{i % 7}", i, f"t{i}") for i in range(500)]
    df = spark.createDataFrame(data, "file_path string, line_no long, text string")
    expected = {(fp, ln): rank + 1 for rank, (fp, ln, _) in enumerate(sorted(data))}
    for shaped in (df, df.repartition(13), df.coalesce(1)):
        got = {(r.file_path, r.line_no): r.id for r in number_rows(shaped, ["file_path", "line_no"]).collect()}
        assert got == expected


WIKI_LINES = [
    ("d", 1, "#<page><title>T</title><text>a b c</text></page>##"),
    ("d", 2, "<page><title>Title</title><text>a b cde</text></page>"),
    ("d", 3, "no delimiter in this line at all, none"),
    ("d", 4, "#<page><title>T</title><text>short"),
    ("d", 5, ""),
    ("d", 6, "<page>\t<title>A</title><text>x </title><text> y</text>\t</page>\t"),
]


def test_wiki_lines_are_cut_by_position(spark):
    lines = spark.createDataFrame(WIKI_LINES, "file_path string, line_no long, line string")
    articles, quarantine = wiki.ingest_dump(lines, mode="flag")
    assert rows(articles) == [(1, "T", "a b c"), (2, "itle", "a b c"), (6, "A", "x </title><text> y")]
    assert rows(quarantine.select("line_no", "reason")) == [(3, "no_delimiter"), (4, "short_tail"), (5, "no_delimiter")]
    flags = rows(wiki.validate_lines(lines).select("line_no", "valid"))
    assert [v for _, v in flags] == [True, True, False, False, False, True]


def test_wiki_fail_mode_stops_on_a_malformed_line(spark):
    lines = spark.createDataFrame(WIKI_LINES, "file_path string, line_no long, line string")
    articles, _ = wiki.ingest_dump(lines)
    with pytest.raises(Exception, match="malformed wiki line"):
        articles.collect()


# Made-up landed news lines covering each class, a byte-order mark, a stray CR and a copy.
NEWS_LINES = [
    ("f", 1, '{"id":"u","content":"a\\nb"}'),
    ("f", 2, '{"content":5}'),
    ("f", 3, '{"content":null}'),
    ("f", 4, '{"x":1}'),
    ("f", 5, '{"content":{"a":1}}'),
    ("f", 6, "{bad"),
    ("f", 7, ""),
    ("f", 8, "﻿{\"content\": true}\r"),
    ("f", 9, "[1]"),
    ("f", 10, '{"content":[1,2]}'),
    ("f", 11, '{"content":"x"} trailing'),
    ("f", 12, " \t "),
    ("f", 13, '{"content":"a"}}'),
    ("f", 14, '{"content":"a"} {"content":"b"}'),
    ("f", 15, '{"content":"a"},{"content":"b"}'),
    ("f", 2, '{"content":5}'),
]


def _news(spark):
    data = [(fp, ln, "s", "2026-01-01 00:00:00", line) for fp, ln, line in NEWS_LINES]
    return spark.createDataFrame(data, "file_path string, line_no long, source string, arrived_at string, line string").withColumn(
        "arrived_at", F.to_timestamp("arrived_at")
    )


def test_news_lines_are_classified(spark):
    got = {r.line_no: r.line_class for r in news.classify_lines(_news(spark)).collect()}
    assert got == {
        1: "string", 2: "number", 3: "null", 4: "missing", 5: "object", 6: "invalid", 7: "blank",
        8: "boolean", 9: "not_object", 10: "array", 11: "invalid", 12: "blank",
        13: "invalid", 14: "invalid", 15: "invalid",
    }


def test_news_ingest_numbers_distinct_lines_and_keeps_null_content(spark):
    articles, quarantine = news.ingest_news(_news(spark))
    assert rows(articles) == [(1, "a\nb"), (2, "5"), (3, None), (8, "true")]
    assert quarantine.count() == 11


def test_variants_without_lines_are_counted_as_zero(spark, scratch):
    from spanlake.plans import corpus_jobs

    files = [("a", "t", "whole", "one two three\n"), ("b", "t", "split", ""), ("c", "u", "whole", "")]
    spark.createDataFrame(files, "file_path string, test string, split string, content string").write.parquet(
        f"{scratch}/corpus_files.parquet"
    )
    assert rows(corpus_jobs.trigram_experiment(spark, scratch)) == [("t", "split", 0), ("t", "whole", 1), ("u", "whole", 0)]


def test_numbers_and_values_after_an_article(spark):
    """Numbers in many notations, and lines with a second value after the object; made up for the test."""
    long_integer = "1234567890" * 5
    written = {"5.0": "5.0", "100.0": "100.0", "1.50": "1.5", "1.5e3": "1500.0", "1e7": "1.0E7", "-7": "-7", long_integer: long_integer}
    lines = [f'{{"id": "a", "content": {number}}}' for number in written]
    lines += ['{"content":"a"}, "end of line"', '{"content":"a"} {"content":"b"}', '{"content":"5.0"}']
    found = news.with_line_class(spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "place int, line string"))
    rows = [(r.line_class, r.content) for r in found.orderBy("place").collect()]
    assert rows == [("number", text) for text in written.values()] + [("invalid", None), ("invalid", None), ("string", "5.0")]
