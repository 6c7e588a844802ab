"""Sentiment of sentences on ordered levels, learned from sentences that people judged.

One logistic regression answers for each level whether a sentence lies above it.  Its words count the same for every level
and only the intercept differs, so the answers agree with the order of the levels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.functions.batches import batch_slices
from spanlake.functions.patterns import SENTENCE_PATTERN, SENTIMENT_LABELS
from spanlake.functions.spans import find_spans
from spanlake.operators.word_features import FeatureWeights, fit

LEVELS = len(SENTIMENT_LABELS)
#: Text whose features are held at a time: those of all levels need far more room than the text.
SLICE_BYTES = 1 << 14

_WORD = re.compile(r"[^\W\d_]+")


def sentence_features(sentence: str) -> list[str]:
    """The sentence's lower-case words, and each after the word before it."""
    found = _WORD.findall(sentence.lower())
    return [*set(found), *{f"{a} {b}" for a, b in zip(found, found[1:], strict=False)}]


@dataclass(frozen=True)
class SentimentModel:
    words: FeatureWeights

    def values(self, sentences: list[str]) -> np.ndarray:
        """The level of each sentence: how many levels it more likely lies above than not."""
        steps = self.words.scores([[f"> {k}"] for k in range(LEVELS - 1)])[:, 0] - self.words.intercepts[0]
        return (self.words.scores([sentence_features(s) for s in sentences])[:, :1] + steps > 0).sum(axis=1)


def _judged(labelled: DataFrame) -> DataFrame:
    """Judged sentences: a hash of the text, the sentence and its value."""
    rows = labelled.select("text", F.explode("sentences").alias("s")).where("s is not null and s.value is not null")
    sentence = F.substring("text", F.col("s.begin"), F.col("s.end") - F.col("s.begin"))
    return rows.select(F.xxhash64("text").alias("text"), sentence.alias("sentence"), F.col("s.value").alias("value"))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every judged sentence and level: its features, and whether it lies above the level."""
    for batch in batch_slices(batches, "sentence", SLICE_BYTES):
        pairs = list(zip(batch["sentence"].to_pylist(), batch["value"].to_pylist(), strict=True))
        features = [[*sentence_features(s), f"> {k}"] for s, _ in pairs for k in range(LEVELS - 1)]
        labels = [float(v > k) for _, v in pairs for k in range(LEVELS - 1)]
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.list_(pa.string())), pa.array(labels, pa.float64())], names=["features", "label"])


def train(judged: DataFrame) -> SentimentModel:
    """Learn from ``judged`` sentences: sentence and value, from 0 up."""
    rows = judged.select("sentence", "value").mapInArrow(_examples, "features array<string>, label double").cache()
    model = SentimentModel(fit(rows, family="binomial", penalty=2e-3))
    rows.unpersist()
    return model


def learn(labelled: DataFrame) -> SentimentModel:
    """Learn from texts with their judged sentences (begin, end, value)."""
    return train(_judged(labelled))


def sentiment_rows(texts: DataFrame, text_column: str, key: str, model: SentimentModel) -> DataFrame:
    """One row for each sentence: key, span_begin, span_end, sentiment_label and sentiment_value."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    key_type = texts.schema[key].dataType.simpleString()
    names = ["key", "span_begin", "span_end", "sentiment_label", "sentiment_value"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "text", SLICE_BYTES):
            texts = [text or "" for text in batch["text"].to_pylist()]
            spans = [(i, *span) for i, text in enumerate(texts) for span in find_spans(text, SENTENCE_PATTERN, trim=True)]
            values = shared.value.values([texts[i][begin - 1 : end - 1] for i, begin, end in spans]).tolist()
            owner, begins, ends = (pa.array([span[k] for span in spans], pa.int32()) for k in range(3))
            labels = pa.array([SENTIMENT_LABELS[v] for v in values], pa.string())
            yield pa.RecordBatch.from_arrays([batch["key"].take(owner), begins, ends, labels, pa.array(values, pa.int32())], names=names)

    source = texts.select(F.col(key).alias("key"), F.col(text_column).alias("text"))
    schema = f"key {key_type}, span_begin int, span_end int, sentiment_label string, sentiment_value int"
    return source.mapInArrow(run, schema).withColumnRenamed("key", key)


def evaluate(labelled: DataFrame, folds: int = 5) -> dict[str, float]:
    """Mean distance from the judged value on the sentences of one text in ``folds``, and the share judged exactly right."""
    judged = _judged(labelled)
    held = F.pmod("text", F.lit(folds)) == 0
    model = train(judged.where(~held))

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "sentence", SLICE_BYTES):
            found = model.values(batch["sentence"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(np.abs(found - batch["value"].to_numpy()), pa.int64())], names=["error"])

    tested = judged.where(held).select("sentence", "value").mapInArrow(errors, "error long")
    row = tested.agg(F.count("*").alias("sentences"), F.avg("error").alias("error"), F.avg((F.col("error") == 0).cast("int")).alias("exact")).first()
    return {"sentences": float(row["sentences"]), "mean_error": row["error"], "exact_share": row["exact"]}
