"""Rule-based annotation: sentences, entities and sentiment, in the annotator's nested types.

Per-document results are computed inside the document's row as arrays, so
annotating a corpus is a map-only job; only reports that combine documents
(counts per outlet, rankings) shuffle, and then only small rows.

* Sentences: leftmost matches of the sentence rule, trailing white space removed.
* Entities: every extraction rule applied independently; one entry per distinct
  (category, begin, end), ordered by begin, end and category.
* Sentiment: per sentence, 2 plus the summed lexicon weights of its lower-case
  ``[a-z]+`` tokens, clamped to 0..4, with a label for each value.  The lexicon
  travels with the sentence function and is looked up by hash in the same pass
  that finds the sentences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlake.functions.patterns import (
    SENTENCE_PATTERN,
    SENTIMENT_LABELS,
)
from spanlake.functions.sentiment import SENTIMENT_ARRAY_TYPE, sentiment_function
from spanlake.functions.spans import (
    SPAN_ARRAY_TYPE,
    covered_texts,
    entity_struct_function,
    span_array,
)

ENTITY_TYPE = T.StructType(
    [T.StructField("location", SPAN_ARRAY_TYPE.elementType), T.StructField("category", T.StringType())]
)
ENTITY_ARRAY_TYPE = T.ArrayType(ENTITY_TYPE)


def sentence_array(text: Column) -> Column:
    """``array<struct<begin,end>>`` of the text's sentences; empty for null text."""
    return F.coalesce(span_array(text, SENTENCE_PATTERN, trim=True), F.array().cast(SPAN_ARRAY_TYPE))


def entity_array(text: Column, rules: Sequence[tuple[int, str, str]]) -> Column:
    """``array<struct<location:struct<begin,end>, category>>``, distinct and ordered; empty for null.

    Distinctness and order are settled where the matches are found, so no
    array set operation over structs (which compares elements pairwise) is needed.
    """
    return F.coalesce(entity_struct_function(rules)(text), F.array().cast(ENTITY_ARRAY_TYPE))


def lexicon_weights(lexicon: DataFrame) -> dict[str, int]:
    """The lexicon as a token-to-weight dict.  A lexicon is configuration: it does not grow with the texts."""
    return {r.token: int(r.weight) for r in lexicon.select("token", "weight").collect()}


def clamp_value(score: Column) -> Column:
    """2 plus the summed weights, clamped to 0..4."""
    return F.least(F.greatest(F.lit(2) + score, F.lit(0)), F.lit(4)).cast("int")


def label_of(value: Column) -> Column:
    """The label of a sentiment value."""
    return F.element_at(F.array(*[F.lit(x) for x in SENTIMENT_LABELS]), value + 1)


def sentiment_array(text: Column, weights: dict[str, int]) -> Column:
    """``array<struct<location, sentiment_label, sentiment_value>>`` of the text's sentences; empty for null."""
    return F.coalesce(sentiment_function(weights)(text), F.array().cast(SENTIMENT_ARRAY_TYPE))


def locations(found: Column) -> Column:
    """The spans of a sentiment or entity array."""
    return F.transform(found, lambda s: s["location"])


def sentence_rows(df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
    """One row per sentence: the keys, span_begin and span_end."""
    return df.select(*keys, F.explode(sentence_array(F.col(text_col))).alias("_s")).select(
        *keys, F.col("_s.begin").alias("span_begin"), F.col("_s.end").alias("span_end")
    )


def entity_rows(
    df: DataFrame, text_col: str, keys: Sequence[str], rules: Sequence[tuple[int, str, str]]
) -> DataFrame:
    """One row per distinct (keys, category, span): keys, span_begin, span_end, category."""
    return df.select(*keys, F.explode(entity_array(F.col(text_col), rules)).alias("_e")).select(
        *keys,
        F.col("_e.location.begin").alias("span_begin"),
        F.col("_e.location.end").alias("span_end"),
        F.col("_e.category").alias("category"),
    )


def entity_text_rows(
    df: DataFrame, text_col: str, keys: Sequence[str], rules: Sequence[tuple[int, str, str]]
) -> DataFrame:
    """The rows of :func:`entity_rows` with the covered text as ``entity``."""
    found = df.select(*keys, F.col(text_col).alias("_text"), entity_array(F.col(text_col), rules).alias("_found"))
    texts = covered_texts("_text", locations(F.col("_found")))
    return found.select(*keys, F.explode(F.arrays_zip(F.col("_found").alias("e"), texts.alias("text"))).alias("_e")).select(
        *keys,
        F.col("_e.e.location.begin").alias("span_begin"),
        F.col("_e.e.location.end").alias("span_end"),
        F.col("_e.e.category").alias("category"),
        F.col("_e.text").alias("entity"),
    )


def sentiment_rows(
    df: DataFrame, text_col: str, keys: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """One row per sentence with its label and value: keys, span_begin, span_end, label, value."""
    weights = lexicon_weights(lexicon)
    scored = sentiment_array(F.col(text_col), weights)
    return df.select(*keys, F.explode(scored).alias("_s")).select(
        *keys,
        F.col("_s.location.begin").alias("span_begin"),
        F.col("_s.location.end").alias("span_end"),
        F.col("_s.sentiment_label").alias("sentiment_label"),
        F.col("_s.sentiment_value").alias("sentiment_value"),
    )


def annotate(
    df: DataFrame,
    text_col: str,
    keys: Sequence[str],
    rules: Sequence[tuple[int, str, str]],
    lexicon: DataFrame,
) -> DataFrame:
    """Keys plus ``sentences``, ``entities`` and ``sentiments`` arrays; never null.

    Rows with null text get empty arrays.  Sentences are the locations of the
    sentiment array, so each text is scanned for sentences once.
    """
    weights = lexicon_weights(lexicon)
    text = F.col(text_col)
    scored = df.select(
        *keys,
        entity_array(text, rules).alias("entities"),
        sentiment_array(text, weights).alias("sentiments"),
    )
    return scored.select(*keys, locations(F.col("sentiments")).alias("sentences"), "entities", "sentiments")
