"""Split-then-extract: cut texts into sentences, extract from each piece, compare with the whole.

Splitting turns one long text into many short rows, which spreads extraction
over more tasks, but it is only safe when no match crosses or depends on a
sentence boundary.  ``split_corpus`` and ``split_then_extract`` produce the split
variant as rows; ``split_agreement`` checks, per document, which spans splitting
loses or gains.  The check runs both extractions inside each document's row and
compares the two span arrays there, so it needs no join or shuffle.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.functions.patterns import SENTENCE_PATTERN, TRIGRAM_PATTERN
from spanlake.functions.spans import (
    SPAN_ARRAY_TYPE,
    match_count,
    piece_function,
    span_array,
    split_span_function,
)
from spanlake.operators.extract import span_rows


def split_corpus(df: DataFrame, key: str = "id", text_col: str = "text") -> DataFrame:
    """One row per sentence: key, sentence_no, sentence_begin and the sentence text."""
    pieces = piece_function(SENTENCE_PATTERN)(F.col(text_col))
    return df.select(key, F.posexplode(pieces).alias("_pos", "_s")).select(
        key,
        (F.col("_pos") + 1).cast("int").alias("sentence_no"),
        F.col("_s.begin").alias("sentence_begin"),
        F.col("_s.text").alias("text"),
    )


def split_then_extract(sentences: DataFrame, key: str = "id", pattern: str = TRIGRAM_PATTERN) -> DataFrame:
    """Matches of ``pattern`` in each sentence row, shifted to offsets in the document.

    Columns: key, sentence_no, span_begin, span_end.
    """
    rows = span_rows(sentences, "text", [key, "sentence_no", "sentence_begin"], pattern)
    shift = F.col("sentence_begin") - 1
    return rows.select(
        key,
        "sentence_no",
        (F.col("span_begin") + shift).cast("int").alias("span_begin"),
        (F.col("span_end") + shift).cast("int").alias("span_end"),
    )


def sentence_match_counts(sentences: DataFrame, key: str = "id", pattern: str = TRIGRAM_PATTERN) -> DataFrame:
    """Matches in every sentence row, 0 when none (JVM only)."""
    return sentences.select(key, "sentence_no", match_count(F.col("text"), pattern).alias("span_count"))


def _whole_and_split(df: DataFrame, key: str, text_col: str, pattern: str) -> DataFrame:
    text = F.col(text_col)
    empty = F.array().cast(SPAN_ARRAY_TYPE)
    return df.select(
        key,
        F.coalesce(span_array(text, pattern), empty).alias("_whole"),
        F.coalesce(split_span_function(pattern, SENTENCE_PATTERN)(text), empty).alias("_split"),
    )


def _packed(spans: Column) -> Column:
    """Spans as ``bigint`` values (begin in the high half), so set operations hash them.

    Array set operations compare struct elements pairwise; on packed longs they
    use a hash set and stay linear in the number of spans.
    """
    return F.transform(
        spans, lambda s: F.shiftleft(s["begin"].cast("bigint"), 32).bitwiseOR(s["end"].cast("bigint"))
    )


def _unpacked(value: Column) -> tuple[Column, Column]:
    return F.shiftright(value, 32).cast("int"), value.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")


def split_agreement(
    df: DataFrame, key: str = "id", text_col: str = "text", pattern: str = TRIGRAM_PATTERN
) -> DataFrame:
    """Per document: whole_count, split_count, lost and gained spans under splitting."""
    both = _whole_and_split(df, key, text_col, pattern)
    whole, split_ = _packed(F.col("_whole")), _packed(F.col("_split"))
    return both.select(
        key,
        F.size("_whole").cast("bigint").alias("whole_count"),
        F.size("_split").cast("bigint").alias("split_count"),
        F.size(F.array_except(whole, split_)).cast("bigint").alias("lost"),
        F.size(F.array_except(split_, whole)).cast("bigint").alias("gained"),
    )


def split_disagreement_spans(
    df: DataFrame, key: str = "id", text_col: str = "text", pattern: str = TRIGRAM_PATTERN
) -> DataFrame:
    """Spans found on one side only: key, span_begin, span_end and side (whole or split)."""
    both = _whole_and_split(df, key, text_col, pattern)
    whole, split_ = _packed(F.col("_whole")), _packed(F.col("_split"))
    sided = both.select(
        key,
        F.concat(
            F.transform(F.array_except(whole, split_), lambda v: F.struct(v.alias("v"), F.lit("whole").alias("side"))),
            F.transform(F.array_except(split_, whole), lambda v: F.struct(v.alias("v"), F.lit("split").alias("side"))),
        ).alias("_d"),
    )
    exploded = sided.select(key, F.explode("_d").alias("_x"))
    begin, end = _unpacked(F.col("_x.v"))
    return exploded.select(key, begin.alias("span_begin"), end.alias("span_end"), F.col("_x.side").alias("side"))
