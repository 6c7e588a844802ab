"""Licence wording in texts, matched by automata over words.

A template is licence wording with markup (see ``license_texts``).  It compiles into a chain of states, one for each word;
optional and replaceable regions add jumps over states.  A text holds the licence where a path through the automaton
spells consecutive words, so all mandatory wording is there exactly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spanlake.llm import words
from spanlake.llm.columns import lists, with_computed
from spanlake.llm.license_texts import FULL_TEXTS, STATEMENTS

TEMPLATES = [*STATEMENTS, *FULL_TEXTS]

_ANY = -1
_MARKUP = re.compile(r"(\[\[|\]\]|\{\{\d+\}\})")


@dataclass(frozen=True)
class Automaton:
    """State i moves to i + 1 on the word ``steps[i]``; ``reach[i]`` are the states that i can jump to, itself included."""

    steps: list[int]
    reach: list[frozenset[int]]

    def longest(self, hashes: Sequence[int]) -> int:
        """How many of the first words make the longest accepted text, 0 if none is accepted."""
        states, found = self.reach[0], 0
        for count, word in enumerate(hashes, 1):
            moved = [self.reach[s + 1] for s in states if s < len(self.steps) and self.steps[s] in (word, _ANY)]
            if not moved:
                break
            states = frozenset().union(*moved)
            if len(self.steps) in states:
                found = count
        return found


def _word_hashes(text: str) -> list[int]:
    return words.text_words(pa.array([text]), words.ALPHANUMERIC).hashes.tolist()


def compile_template(text: str) -> Automaton:
    """The automaton of a template, which has to begin with two words that are always there."""
    steps, jumps, opened = [], defaultdict(list), []
    for piece in _MARKUP.split(text):
        if piece == "[[":
            opened.append(len(steps))
        elif piece == "]]":
            jumps[opened.pop()].append(len(steps))
        elif piece.startswith("{{"):
            end = len(steps) + int(piece[2:-2])
            for state in range(len(steps), end):
                jumps[state].append(end)
            steps += [_ANY] * int(piece[2:-2])
        else:
            steps += _word_hashes(piece)
    if opened or len(steps) < 2 or _ANY in steps[:2] or min(jumps, default=2) < 2:
        raise ValueError("a template needs closed brackets and must begin with two mandatory words")
    reach: list[frozenset[int]] = [frozenset()] * (len(steps) + 1)
    for state in range(len(steps), -1, -1):  # jumps lead forward only
        reach[state] = frozenset({state}).union(*(reach[to] for to in jumps[state]))
    return Automaton(steps, reach)


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A name for every two neighbouring words."""
    return words.mix(hashes[:-1] + np.uint64(1)) + words.mix(hashes[1:] + np.uint64(2))


def _scanner(templates: Sequence[tuple[str, str]]) -> Callable[[pa.Array], list[pa.Array]]:
    automata = [compile_template(text) for _, text in templates]
    starts = defaultdict(list)
    for number, automaton in enumerate(automata):
        starts[int(_pairs(np.array(automaton.steps[:2], np.uint64))[0])].append(number)
    known = np.array(sorted(starts), np.uint64)
    longest = max(len(a.steps) for a in automata)

    def scan(texts: pa.Array) -> list[pa.Array]:
        found = words.text_words(texts, words.ALPHANUMERIC)
        pairs = _pairs(found.hashes) if len(found.hashes) else found.hashes
        spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for place in np.flatnonzero(np.isin(pairs, known)).tolist():
            text = int(np.searchsorted(found.bounds, place, side="right")) - 1
            ahead = found.hashes[place : min(place + longest, int(found.bounds[text + 1]))].tolist()
            for number in starts[int(pairs[place])]:
                size = automata[number].longest(ahead)
                if size:
                    begin = place - int(found.bounds[text])
                    spans[text].append((begin, begin + size, number))
        rows = [span for own in spans for span in own]
        columns = [pa.array([span[k] for span in rows], pa.int64()) for k in range(2)]
        labels = [pa.array([templates[span[2]][k] for span in rows], pa.string()) for k in range(2)]
        structs = pa.StructArray.from_arrays([*columns, *labels], ["begin", "end", "label", "template"])
        return [pa.array(np.diff(found.bounds), pa.int64()), lists([len(own) for own in spans], structs)]

    return scan


def find_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    text_column: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Documents with ``n_words`` and ``license_spans``: begin, end (words from 0, end exclusive), label and template.

    ``templates`` are pairs of label and wording.  Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, A-Z lower-cased.  Every place where a template matches gives a span, in order of begin, then of the
    templates; spans may overlap.  Of several matches from one place the longest counts.  Null and empty texts have no
    words and no spans, repeated rows are scanned each on their own, and an empty table stays empty.  ``carry`` names the
    columns to keep, all by default; existing columns with the names of the new ones are replaced.
    """
    added = "n_words long, license_spans array<struct<begin: long, end: long, label: string, template: string>>"
    return with_computed(documents, [text_column], lambda: _scanner(list(templates)), added, carry)
