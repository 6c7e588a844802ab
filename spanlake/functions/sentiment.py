"""Sentence sentiment from a lexicon, as an Arrow-batched column function.

Finding sentences already needs a pass over the text in Python, so the same
pass scores them: each sentence's lower-cased ``[a-z]+`` tokens are looked up
in a hash map of token weights, summed, offset by 2 and clamped to 0..4.
A literal Spark map would be searched key by key for every token; a Python
dict is one hash lookup.  The lexicon travels with the function, so its size
is checked by the caller.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlake.functions.batches import in_slices
from spanlake.functions.patterns import SENTENCE_PATTERN, SENTIMENT_LABELS, SENTIMENT_TOKEN_PATTERN
from spanlake.functions.spans import SPAN_TYPE, find_spans

SENTIMENT_TYPE = T.StructType(
    [
        T.StructField("location", SPAN_TYPE),
        T.StructField("sentiment_label", T.StringType()),
        T.StructField("sentiment_value", T.IntegerType()),
    ]
)
SENTIMENT_ARRAY_TYPE = T.ArrayType(SENTIMENT_TYPE)

_TOKEN = re.compile(SENTIMENT_TOKEN_PATTERN)


def sentence_value(sentence: str, weights: Mapping[str, int]) -> int:
    """2 plus the summed weights of the sentence's lower-case tokens, clamped to 0..4."""
    score = sum(weights.get(t, 0) for t in _TOKEN.findall(sentence.lower()))
    return max(0, min(4, 2 + score))


def scored_sentences(text: str, weights: Mapping[str, int]):
    """(begin, end, value) for every sentence of ``text``."""
    return [(b, e, sentence_value(text[b - 1 : e - 1], weights)) for b, e in find_spans(text, SENTENCE_PATTERN, trim=True)]


def sentiment_function(weights: Mapping[str, int]):
    """Arrow column function: a text's sentences with label and value, ordered by position."""
    weights = dict(weights)

    @F.arrow_udf(SENTIMENT_ARRAY_TYPE)
    @in_slices
    def sentiments_of(col: pa.Array) -> pa.Array:
        begins: list[int] = []
        ends: list[int] = []
        values: list[int] = []
        offsets = [0]
        nulls = []
        for text in col.to_pylist():
            nulls.append(text is None)
            if text is not None:
                for b, e, v in scored_sentences(text, weights):
                    begins.append(b)
                    ends.append(e)
                    values.append(v)
            offsets.append(len(values))
        location = pa.StructArray.from_arrays(
            [pa.array(begins, pa.int32()), pa.array(ends, pa.int32())], names=["begin", "end"]
        )
        labels = pa.array([SENTIMENT_LABELS[v] for v in values], pa.string())
        structs = pa.StructArray.from_arrays(
            [location, labels, pa.array(values, pa.int32())],
            names=["location", "sentiment_label", "sentiment_value"],
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs, mask=pa.array(nulls, pa.bool_()))

    return sentiments_of
