"""Pairs of spans from two relations of the same documents, by how they lie to each other.

Spans are grouped by document and region of text.  Regions are joined, not spans, and each pair of regions is then swept in
order of the spans' begins, so the work grows with the pairs that hold and a very long document is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Code points of a document whose spans are swept together.
REGION = 20_000
_ROWS = 100_000


def _regions(spans: DataFrame, side: str) -> DataFrame:
    rows = spans.where("doc_id is not null and span_begin is not null and span_end is not null")
    region = F.expr(f"span_begin div {REGION}")
    return rows.select("doc_id", "span_begin", "span_end").distinct().groupBy("doc_id", region.alias(f"{side}_region")).agg(
        F.array_sort(F.collect_list(F.struct("span_begin", "span_end"))).alias(side),
        F.min("span_end").alias(f"{side}_first_end"),
        F.max("span_end").alias(f"{side}_last_end"),
    )


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "left_begin", "left_end", "right_begin", "right_end", "relation"]

    def rows(parts: list[tuple]) -> pa.RecordBatch:
        documents, *columns = zip(*parts, strict=True)
        sizes = [len(c) for c in columns[0]]
        arrays = [pa.array(np.concatenate(c).astype(np.int32)) for c in columns[:4]]
        relation = pa.array(np.repeat(columns[4], sizes).tolist(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(documents, sizes), pa.int64()), *arrays, relation], names=names)

    waiting, size = [], 0
    for batch in batches:
        for document, left, right in zip(batch["doc_id"].to_pylist(), batch["left"], batch["right"], strict=True):
            begins, ends = (right.values.field(k).to_numpy() for k in range(2))
            for begin, end in zip(*(left.values.field(k).to_numpy().tolist() for k in range(2)), strict=True):
                earlier = int(np.searchsorted(begins, begin, side="right"))
                around = np.flatnonzero(ends[:earlier] >= end)
                after = np.arange(int(np.searchsorted(begins, end)), len(begins))
                for places, relation in ((around, "within"), (after, "before")):
                    if len(places):
                        own = np.full(len(places), begin), np.full(len(places), end)
                        waiting.append((document, *own, begins[places], ends[places], relation))
                        size += len(places)
                if size >= _ROWS:
                    yield rows(waiting)
                    waiting, size = [], 0
    if waiting:
        yield rows(waiting)


def join_spans(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of a left and a right span (doc_id, span_begin, span_end) of one document that is in a relation.

    ``within``: the right span holds all of the left one.  ``before``: the left span ends where the right one begins, or
    earlier.  Ends are exclusive.  Equal spans of a relation count once, and rows with a null field are left out.  An empty span
    can be both within and before another; then it gives a row for each.  Returns doc_id, left_begin, left_end, right_begin,
    right_end and relation.
    """
    pairs = _regions(left, "left").join(_regions(right, "right"), "doc_id")
    before = f"(right_region + 1) * {REGION} > left_first_end"
    within = "right_region <= left_region and right_last_end >= left_first_end"
    pairs = pairs.where(f"({before}) or ({within})").repartition("doc_id", "left_region", "right_region")
    schema = "doc_id long, left_begin int, left_end int, right_begin int, right_end int, relation string"
    return pairs.select("doc_id", "left", "right").mapInArrow(_sweep, schema)
