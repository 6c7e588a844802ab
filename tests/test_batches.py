"""Arrow data is worked through in slices: no function sees much text at once, and the results stay the same."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spanlake.functions import batches
from spanlake.operators import network, segmenter, sentiment_model
from spanlake.plans import news_jobs

TEXTS = ["Ann Lee met Bob. It was good!", None, "", "One more line. " * 40, "Last"]


def test_functions_see_one_slice_after_the_other(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 30)
    seen = []

    def lengths(texts: pa.Array, lists: pa.Array) -> pa.Array:
        seen.append(len(texts))
        return pa.array([None if t is None else len(t) for t in texts.to_pylist()], pa.int64())

    lists = pa.array([[1], None, [], [1, 2], [3]], pa.list_(pa.int64()))
    found = batches.in_slices(lengths)(pa.array(TEXTS), lists)
    assert found.to_pylist() == [None if t is None else len(t) for t in TEXTS]
    assert len(seen) > 2 and sum(seen) == len(TEXTS)
    assert len(batches.in_slices(lengths)(pa.array([], pa.string()), lists[:0])) == 0


def test_boundary_candidates_are_found_in_slices(monkeypatch):
    found = []
    monkeypatch.setattr(batches, "SLICE_BYTES", 100)
    monkeypatch.setattr(segmenter, "labelled_candidates", lambda text, pieces: found.append(text) or [])
    pieces = pa.array([["A b."]] * 9, pa.list_(pa.string()))
    assert len(segmenter._examples.func(pa.array(["A b. " * 30] * 9), pieces)) == 9 and len(found) == 9


@pytest.mark.parametrize("size", [40, 1 << 18])
def test_sentiment_does_not_depend_on_slices(spark, monkeypatch, size):
    monkeypatch.setattr(sentiment_model, "SLICE_BYTES", size)
    judged = spark.createDataFrame([("good day", 4), ("bad day", 0), ("good one", 4), ("bad one", 0)] * 5, "sentence string, value int")
    texts = spark.createDataFrame([(i, "A good day. A bad one.") for i in range(9)], "id long, text string")
    found = sentiment_model.sentiment_rows(texts, "text", "id", sentiment_model.train(judged)).collect()
    assert sorted((r.id, r.sentiment_value) for r in found) == sorted((i, v) for i in range(9) for v in (0, 4))


def test_scores_are_not_broadcast(spark):
    members = spark.range(50).select((F.col("id") % 7).alias("group"), F.col("id").alias("member"))
    scores = members.selectExpr("member", "1D as weight", "1L as groups", "0D as previous", "1D as score").distinct()
    plan = network._step(members, scores, 50, 1.0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_judged_sentences_are_learned_in_small_slices():
    batch = pa.RecordBatch.from_pydict({"sentence": ["It was a good day for all of us."] * 2000, "value": pa.array([4] * 2000, pa.int32())})
    parts = list(sentiment_model._examples(iter([batch])))
    assert len(parts) > 3 and sum(p.num_rows for p in parts) == 2000 * (sentiment_model.LEVELS - 1)


def test_only_the_listed_sentences_are_cut_out(spark, data_root):
    plan = news_jobs.most_negative_sentences(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
