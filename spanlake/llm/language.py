"""Language identification: scripts narrow the candidates, a Viterbi path over words labels the spans.

A word's score in a language is the log-probability of its letter trigrams, learned from labelled documents.  The
best path through all words of a text pays a penalty for every switch, so a few borrowed words do not break a
passage while a longer passage in another language gets its own label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.llm import characters, words
from spanlake.llm.columns import TEXT_BYTES, lists, with_computed

UNDETERMINED = "und"
#: Log-probability that a change of language costs.
SWITCH_PENALTY = 12.0
#: A language is a candidate for a word if at least this share of its training words uses the word's script.
SCRIPT_SHARE = 0.001

_BUCKETS = 1 << 16


@dataclass
class LanguageModel:
    languages: list[str]
    trigrams: np.ndarray  # a row of log-probabilities for each bucket
    scripts: np.ndarray  # whether a language uses a script


@dataclass
class _Letters:
    """Trigram bucket of every letter, where words begin among them, and each text's bounds among the words."""

    buckets: np.ndarray
    starts: np.ndarray
    scripts: np.ndarray
    bounds: np.ndarray


def _letters(texts: pa.Array) -> _Letters:
    data, offsets = words.utf8(pc.utf8_lower(texts))
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    if not len(points):
        none = np.zeros(0, np.int64)
        return _Letters(none, none, none, np.zeros(len(offsets), np.int64))
    ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letter = characters.classes()[points] == characters.LETTER
    # Texts are set apart by a gap, so that no word or trigram reaches from one into the next.
    spread = np.arange(len(points)) + np.repeat(np.arange(len(ends) - 1), np.diff(ends)) + 1
    row = np.zeros(len(points) + len(ends) + 1, np.uint32)
    row[spread[letter]] = points[letter] + 1
    at = np.flatnonzero(row)
    key = row[at - 1] * np.uint32(0x9E3779B1) ^ row[at] * np.uint32(0x85EBCA77) ^ row[at + 1] * np.uint32(0xC2B2AE3D)
    key = (key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    starts = np.flatnonzero(row[at - 1] == 0)
    script = np.maximum.reduceat(characters.scripts()[row[at] - 1], starts) if len(starts) else starts
    first = ends + np.arange(len(ends)) + 1
    return _Letters((key >> np.uint32(16)).astype(np.int64), starts, script, np.searchsorted(at[starts], first - 1))


def train(labelled: DataFrame, *, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn trigram and script statistics from all rows of ``labelled`` that have a text and a language.

    Tasks count in arrays of fixed size, Spark adds the counts up, and the driver receives at most 65,536 counts and
    a few scripts for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in words.batch_slices(batches, "text", TEXT_BYTES):
            found = _letters(batch["text"])
            coded = batch["language"].dictionary_encode()
            number = coded.indices.to_numpy()
            of_word = np.repeat(number, np.diff(found.bounds))
            of_letter = np.repeat(of_word, np.diff(np.append(found.starts, len(found.buckets))))
            size = _BUCKETS + len(characters.SCRIPTS)
            sums = np.bincount(of_letter * size + found.buckets, minlength=len(coded.dictionary) * size)
            sums += np.bincount(of_word * size + _BUCKETS + found.scripts, minlength=len(sums))
            for language, own in zip(coded.dictionary.to_pylist(), sums.reshape(-1, size), strict=True):
                totals[language] = totals.get(language, 0) + own
        for language, own in totals.items():
            place = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(place), pa.string()), pa.array(place), pa.array(own[place])],
                names=["language", "place", "n"],
            )

    known = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).dropna()
    counts = (
        known.mapInArrow(count, "language string, place long, n long")
        .groupBy("language", "place")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(set(counts["language"].to_pylist()))
    totals = np.zeros((len(languages), _BUCKETS + len(characters.SCRIPTS)))
    row = np.searchsorted(np.array(languages, object), np.array(counts["language"].to_pylist(), object))
    totals[row.astype(np.int64), counts["place"].to_numpy()] = counts["n"].to_numpy()
    trigrams, scripts = totals[:, :_BUCKETS] + 0.5, totals[:, _BUCKETS:]
    shares = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    logs = np.log(trigrams / trigrams.sum(axis=1, keepdims=True)).T
    return LanguageModel(languages, np.ascontiguousarray(logs, np.float32), shares.T >= SCRIPT_SHARE)


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The language of every word on each text's best path; texts advance together, one word at a time."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = bounds[:-1][order], sizes[order]
    labels = np.zeros(len(scores), np.int64)
    longest = int(sizes.max(initial=0))
    active = np.searchsorted(-sizes, -np.arange(longest), side="left") if longest else []
    total = np.zeros((len(order), scores.shape[1]), np.float64)
    stays = np.zeros(scores.shape, bool)
    switches = np.zeros(len(scores), np.int64)
    for step in range(longest):
        n = active[step]
        at, now = first[:n] + step, total[:n]
        best = now.argmax(axis=1)
        entry = now[np.arange(n), best][:, None] - penalty
        stays[at] = now >= entry
        switches[at] = best
        total[:n] = np.maximum(now, entry) + scores[at]
    last = total.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        at, state = first[:n] + step, last[:n]
        labels[at] = state
        last[:n] = np.where(stays[at, state], state, switches[at])
    return labels


def _labeller(model, penalty: float) -> Callable:
    def make() -> Callable:
        own: LanguageModel = model.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            found = _letters(texts)
            rows, count = len(texts), len(own.languages)
            if not count or not len(found.starts):
                nothing = pa.array([], pa.int32()), pa.array([], pa.int32()), pa.array([], pa.string())
                spans = pa.StructArray.from_arrays(nothing, ["begin", "end", "language"])
                return [pa.array([UNDETERMINED] * rows), pa.array(np.zeros(rows)), lists([0] * rows, spans)]
            scores = np.stack([np.add.reduceat(own.trigrams[:, k][found.buckets], found.starts) for k in range(count)], 1)
            allowed = own.scripts[found.scripts]
            scores[~allowed & allowed.any(axis=1, keepdims=True)] = -1e6
            labels = best_path(scores, found.bounds, penalty)
            text = np.repeat(np.arange(rows), np.diff(found.bounds))
            letters = np.diff(np.append(found.starts, len(found.buckets)))
            shares = np.bincount(text * count + labels, letters, rows * count).reshape(rows, count)
            total, top = shares.sum(axis=1), shares.argmax(axis=1)
            names = np.array([*own.languages, UNDETERMINED], object)
            begin = np.flatnonzero(np.concatenate([[True], (np.diff(labels) != 0) | (np.diff(text) != 0)]))
            end = np.append(begin[1:], len(labels))
            spans = pa.StructArray.from_arrays(
                [
                    pa.array(begin - found.bounds[text[begin]], pa.int32()),
                    pa.array(end - found.bounds[text[begin]], pa.int32()),
                    pa.array(names[labels[begin]], pa.string()),
                ],
                ["begin", "end", "language"],
            )
            return [
                pa.array(names[np.where(total > 0, top, count)], pa.string()),
                pa.array(shares.max(axis=1) / np.maximum(total, 1)),
                lists(np.bincount(text[begin], minlength=rows), spans),
            ]

        return compute

    return make


def identify(
    documents: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    carry: list[str] | None = None,
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Documents with the language of the whole text and of its spans; one row for each input row, in place.

    Words are runs of letters.  Added columns: lang_pred, the language with the most letters (the first by name among
    equals), or ``und`` if the text is null or has no letter or the model knows no language; score, that language's
    share of the letters; lang_spans, the words from begin to end (counted from 0, exclusive) in each language.
    ``carry`` names the columns to keep, all by default; added columns replace columns of the same name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    added = "lang_pred string, score double, lang_spans array<struct<begin: int, end: int, language: string>>"
    return with_computed(documents, [text_column], _labeller(shared, switch_penalty), added, carry)
