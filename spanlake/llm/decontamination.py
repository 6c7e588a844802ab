"""Benchmark decontamination: find passages of test items in training documents with an index per shard.

The documents are indexed, not the benchmark: each task cuts its rows into shards of bounded size, indexes the
words of a shard and searches all windows of the benchmark at once.  The benchmark is taken in blocks of bounded
size; each block is broadcast and adds its findings to those of the blocks before, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.llm import words
from spanlake.llm.columns import lists, with_computed
from spanlake.llm.fm_index import FMIndex

#: Benchmark text searched at once; a longer item is a block of its own.
BLOCK_BYTES = 2 << 20

_SHARD_BYTES = 4 << 20


class Windows:
    """The distinct word windows of some benchmark items, as rows of vocabulary numbers."""

    def __init__(self, ids: list[int | None], texts: list[str | None], size: int) -> None:
        found = words.text_words(pa.array(texts, pa.string()), words.ALPHANUMERIC)
        self.vocabulary, numbers = np.unique(found.hashes, return_inverse=True)
        counts = np.diff(found.bounds)
        kept = np.where(counts < size, np.minimum(counts, 1), counts - size + 1)
        item = np.repeat(np.arange(len(ids)), kept)
        start = np.repeat(found.bounds[:-1] - np.cumsum(kept) + kept, kept) + np.arange(kept.sum())
        length = np.minimum(counts, size)[item]
        places = np.arange(size)
        inside = places < length[:, None]
        rows = np.where(inside, numbers[np.minimum(start[:, None] + places, max(0, len(numbers) - 1))] + 2, 0)
        self.rows, which = np.unique(rows.astype(np.int32).reshape(-1, size), axis=0, return_inverse=True)
        self.lengths = (self.rows > 0).sum(axis=1)
        known = np.array([i is not None for i in ids], bool)[item]
        values = np.array([i or 0 for i in ids], np.int64)
        pairs = np.unique(np.stack([which.ravel()[known], values[item[known]]], axis=1), axis=0)
        self.items = pairs[:, 1]
        self.item_bounds = np.searchsorted(pairs[:, 0], np.arange(len(self.rows) + 1))


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[tuple[list, list]]:
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(id_column).cast("long"), F.col(text_column)).toLocalIterator():
        if texts and size + len(row[1] or "") > BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
    yield ids, texts


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says, one range after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _shard_hits(found: words.Words, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words of a shard lie in a window, and (text, item) pairs of the items found there."""
    size = len(found.hashes)
    none = np.zeros(0, np.int64)
    if not size or not len(windows.rows):
        return np.zeros(size, bool), none, none
    at = np.minimum(np.searchsorted(windows.vocabulary, found.hashes), len(windows.vocabulary) - 1)
    known = windows.vocabulary[at] == found.hashes
    # Runs of words outside the vocabulary become one separator, and so does each gap between texts.
    place = np.flatnonzero(known)
    text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))[place]
    gap = np.concatenate([[True], (np.diff(place) > 1) | (np.diff(text) > 0)]) if len(place) else np.zeros(0, bool)
    spot = np.arange(len(place)) + np.cumsum(gap)
    sequence = np.ones(len(place) + int(gap.sum()) + 1, np.int32)
    sequence[spot] = at[place] + 2
    sequence[-1] = 0
    word = np.zeros(len(sequence), np.int64)
    word[spot] = place

    index = FMIndex(sequence, len(windows.vocabulary) + 2)
    low, high = index.search(windows.rows, windows.lengths)
    counts = high - low
    which = np.repeat(np.arange(len(counts)), counts)
    first = word[index.locate(expand(low, counts))]
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + windows.lengths[which], -1)
    inside = np.searchsorted(found.bounds, first, side="right") - 1
    pairs = np.unique(inside * len(counts) + which)
    inside, which = pairs // len(counts), pairs % len(counts)
    many = windows.item_bounds[which + 1] - windows.item_bounds[which]
    return np.cumsum(edges[:-1]) > 0, np.repeat(inside, many), windows.items[expand(windows.item_bounds[which], many)]


def _runs(hit: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and end of every run of hit words, counted within its text."""
    edge = np.zeros(len(hit) + 1, bool)
    edge[bounds] = True
    begins = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]])))
    ends = np.flatnonzero(hit & (edge[1:] | ~np.concatenate([hit[1:], [False]]))) + 1
    text = np.searchsorted(bounds, begins, side="right") - 1
    return text, begins - bounds[text], ends - bounds[text]


def _search(windows):
    def make():
        block = windows.value

        def compute(texts: pa.Array, spans: pa.Array, items: pa.Array) -> list[pa.Array]:
            found = words.text_words(texts, words.ALPHANUMERIC)
            hit, text, item = _shard_hits(found, block)
            rows = np.arange(len(texts))
            before = np.asarray(spans.flatten()).reshape(-1, 2)
            if len(before):  # what earlier blocks of the benchmark have found
                owner = np.repeat(rows, spans.value_lengths().to_numpy() // 2)
                begin = found.bounds[owner] + before[:, 0]
                hit[expand(begin, before[:, 1] - before[:, 0])] = True
            text = np.concatenate([text, np.repeat(rows, items.value_lengths().to_numpy())])
            item = np.concatenate([item, np.asarray(items.flatten())]).astype(np.int64)
            pairs = np.unique(np.stack([text, item], axis=1), axis=0)
            owner, begin, end = _runs(hit, found.bounds)
            return [
                pa.array(np.diff(found.bounds)),
                lists(np.bincount(owner, minlength=len(rows)) * 2, pa.array(np.stack([begin, end], 1).ravel(), pa.int32())),
                lists(np.bincount(pairs[:, 0], minlength=len(rows)), pa.array(pairs[:, 1])),
            ]

        return compute

    return make


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    carry: list[str] | None = None,
    window_words: int = 13,
    contaminated_percent: int = 5,
) -> DataFrame:
    """Documents with the benchmark passages they contain; one row for each input row, in place.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.  A window is
    ``window_words`` consecutive words of an item; a shorter item is one window, and an item without words has none.
    Added columns: n_words; hit_spans, the merged word ranges to remove as begin, end, begin, end, … counted from 0
    with exclusive ends; items, the ids of the items found (items without an id mark words but are not listed);
    n_hit, the number of words in the ranges; contaminated, whether those are at least ``contaminated_percent`` of
    the words.  A null text has no words.  An empty benchmark finds nothing.  ``carry`` names the columns to keep,
    all by default; added columns replace columns of the same name.
    """
    carry = documents.columns if carry is None else carry
    spark = documents.sparkSession
    state = "`n_words` bigint, `hit_spans` array<int>, `items` array<bigint>"
    taken = {c.lower() for c in documents.columns}
    working = next(name for name in (f"text_{n}" for n in count()) if name not in taken)
    names = {"text": working, "spans": "hit_spans", "items": "items"}
    found = documents.select(
        *(F.col(f"`{c}`") for c in carry if c not in ("n_words", "hit_spans", "items", "n_hit", "contaminated")),
        F.col(f"`{text_column}`").alias(names["text"]),
        F.expr("cast(array() as array<int>)").alias(names["spans"]),
        F.expr("cast(array() as array<bigint>)").alias(names["items"]),
    )
    for ids, texts in _blocks(benchmark, item_column, item_text_column):
        windows = spark.sparkContext.broadcast(Windows(ids, texts, window_words))
        found = with_computed(found, list(names.values()), _search(windows), state, limit=_SHARD_BYTES)
    hits = F.expr("aggregate(hit_spans, 0L, (n, place) -> place - n)")  # (end - begin) + (end - begin) + …
    return (
        found.drop(names["text"])
        .withColumn("n_hit", hits)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= contaminated_percent * F.col("n_words")))
    )
