"""Benchmark corpora written as text files: articles as one line each, or as one line per sentence.

A variant has a folder of its own, and every file in it starts with the variant's header line, as the corpus readers
expect.  Each task writes one file, so a corpus of any size is written without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.operators.split import split_corpus
from spanlake.sources.corpus import read_text_lines

HEADERS = {"whole": "id,text", "split": "id,sentence_no,text"}


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def corpus_variants(articles: DataFrame) -> dict[str, DataFrame]:
    """The lines (one column, ``line``) of both variants of articles ``(id, text)``.

    CR and LF become spaces before sentences are cut, so no line breaks in two.  A null text counts as empty; empty and
    blank texts have a line in the whole variant and none in the split one.
    """
    flat = articles.select("id", F.translate(F.coalesce("text", F.lit("")), "\r\n", "  ").alias("text"))
    return {
        "whole": flat.select(F.concat_ws(",", "id", _quoted(F.col("text"))).alias("line")),
        "split": split_corpus(flat).select(F.concat_ws(",", "id", "sentence_no", _quoted(F.col("text"))).alias("line")),
    }


def write_text_with_header(lines: DataFrame, header: str, folder: str) -> None:
    """Write the column ``line`` as text files in a new folder, each with ``header`` as its first line."""

    def headed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column in chain([pa.array([header])], (batch["line"] for batch in batches)):
            yield pa.RecordBatch.from_arrays([column], names=["line"])

    # A file that Spark cut by its number of rows would lack the header.
    lines.select("line").mapInArrow(headed, "line string").write.option("maxRecordsPerFile", 0).text(folder)


def write_corpus(articles: DataFrame, root: str) -> None:
    """Write both variants of articles ``(id, text)`` as ``split=whole`` and ``split=split`` under ``root``."""
    for variant, lines in corpus_variants(articles).items():
        write_text_with_header(lines, HEADERS[variant], f"{root}/split={variant}")


def read_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The lines of a written corpus without headers: split, article_id, sentence_no (0 for whole articles) and line."""
    variants = []
    for variant, header in HEADERS.items():
        lines = read_text_lines(spark, f"{root}/split={variant}").where(F.col("text") != header)
        number = F.split_part("text", F.lit(","), F.lit(2)) if variant == "split" else F.lit(0)
        variants.append(
            lines.select(
                F.lit(variant).alias("split"),
                F.split_part("text", F.lit(","), F.lit(1)).cast("long").alias("article_id"),
                number.cast("int").alias("sentence_no"),
                F.col("text").alias("line"),
            )
        )
    return variants[0].unionByName(variants[1])
