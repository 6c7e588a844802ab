"""Interval relations between span arrays of one document, without comparing every pair.

Both helpers take arrays that are already sorted by begin.  Overlaps are found
with a sweep that keeps only spans still open, and containment in disjoint
spans (such as trigram matches) with a binary search, so the work grows with
the number of spans and results, not with their product.
"""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlake.functions.batches import in_slices

_ENTITY = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("begin", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
    ]
)
PAIR_TYPE = T.ArrayType(T.StructType([T.StructField("a", _ENTITY), T.StructField("b", _ENTITY)]))
CONTAINED_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("trigram_begin", T.IntegerType()),
            T.StructField("trigram_end", T.IntegerType()),
            T.StructField("entity", _ENTITY),
        ]
    )
)
_ENTITY_ARROW = pa.struct([("category", pa.string()), ("begin", pa.int32()), ("end", pa.int32())])


def overlapping_pairs(entities):
    """Pairs (a, b) of overlapping spans with a.category < b.category; entities sorted by begin."""
    out = []
    active: list[tuple[int, int, str]] = []
    for begin, end, category in entities:
        active = [x for x in active if x[1] > begin]
        for b2, e2, c2 in active:
            if c2 != category:
                first, second = ((c2, b2, e2), (category, begin, end)) if c2 < category else ((category, begin, end), (c2, b2, e2))
                out.append((first, second))
        active.append((begin, end, category))
    return out


def containing(trigrams, entities):
    """(trigram, entity) pairs where the trigram covers the entity; trigrams disjoint and sorted."""
    starts = [b for b, _ in trigrams]
    out = []
    for begin, end, category in entities:
        k = bisect_right(starts, begin) - 1
        if k >= 0 and trigrams[k][1] >= end:
            out.append((trigrams[k], (category, begin, end)))
    return out


def _entity_tuples(value):
    return [(e["location"]["begin"], e["location"]["end"], e["category"]) for e in value or []]


@F.arrow_udf(PAIR_TYPE)
@in_slices
def overlap_pairs_of(entities: pa.Array) -> pa.Array:
    """Per row: the overlapping pairs of its entity array (location, category structs)."""
    rows = []
    for value in entities.to_pylist():
        pairs = overlapping_pairs(sorted(_entity_tuples(value)))
        rows.append([
            {"a": {"category": a[0], "begin": a[1], "end": a[2]}, "b": {"category": b[0], "begin": b[1], "end": b[2]}}
            for a, b in pairs
        ])
    return pa.array(rows, type=pa.list_(pa.struct([("a", _ENTITY_ARROW), ("b", _ENTITY_ARROW)])))


@F.arrow_udf(CONTAINED_TYPE)
@in_slices
def contained_entities_of(trigrams: pa.Array, entities: pa.Array) -> pa.Array:
    """Per row: the entities covered by one of its (disjoint, sorted) trigram spans."""
    rows = []
    for spans, value in zip(trigrams.to_pylist(), entities.to_pylist()):
        tri = [(s["begin"], s["end"]) for s in spans or []]
        found = containing(tri, sorted(_entity_tuples(value)))
        rows.append([
            {"trigram_begin": t[0], "trigram_end": t[1], "entity": {"category": e[0], "begin": e[1], "end": e[2]}}
            for t, e in found
        ])
    return pa.array(
        rows,
        type=pa.list_(pa.struct([("trigram_begin", pa.int32()), ("trigram_end", pa.int32()), ("entity", _ENTITY_ARROW)])),
    )


def containing_numbers(spans, entities):
    """For each entity, the 1-based number of the disjoint sorted span covering it, or None."""
    starts = [b for b, _ in spans]
    out = []
    for begin, end, _ in entities:
        k = bisect_right(starts, begin) - 1
        out.append(k + 1 if k >= 0 and spans[k][1] >= end else None)
    return out


@F.arrow_udf(T.ArrayType(T.IntegerType()))
@in_slices
def sentence_numbers_of(sentences: pa.Array, entities: pa.Array) -> pa.Array:
    """Per row: for each entity of the array, in order, the number of its containing sentence."""
    rows = []
    for spans, value in zip(sentences.to_pylist(), entities.to_pylist()):
        sent = [(s["begin"], s["end"]) for s in spans or []]
        rows.append(containing_numbers(sent, _entity_tuples(value)))
    return pa.array(rows, type=pa.list_(pa.int32()))
