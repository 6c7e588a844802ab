"""Byte-level BPE by speculation: greedy tokens first, exact merging only where they cannot be right.

A sequence of tokens is what merging yields exactly if every token is, and if no merge would ever have crossed
the border between two neighbours.  So the longest vocabulary entries are proposed from left to right, all
neighbouring pairs are tested at once, and only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from spanlake.llm import characters, words
from spanlake.llm.columns import lists, with_computed

_KNOWN_WORDS = 1_000_000
#: Bytes encoded and tokens decoded at once.
_STEP = 1 << 20
_NEVER = np.iinfo(np.int32).max
_LONG_WORD = 64

def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def word_starts(data: np.ndarray, offsets: np.ndarray, special: list[bytes]) -> np.ndarray:
    """Byte positions where the words of byte-level vocabularies begin.

    A word is a run of letters, of numbers or of other characters, with one blank before it if there is one; one of
    the endings 's 't 're 've 'm 'll 'd; or the rest of a run of white space.  Special tokens are words of their own.
    """
    content = data.tobytes()
    places = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(content.decode("utf-8").encode("utf-32-le"), np.uint32)
    points = np.concatenate([points, np.full(3, 0x0A, np.uint32)])
    kind = characters.classes()[points]
    size = len(places)
    edge = np.zeros(size + 3, bool)
    edge[np.searchsorted(places, offsets)] = True
    edge[size:] = True
    inside = []
    for token in special:
        at = content.find(token)
        while at >= 0:
            first, last = np.searchsorted(places, [at, at + len(token)])
            if not edge[first + 1 : last].any():
                edge[[first, last]] = True
                inside.append((first + 1, last))
            at = content.find(token, at + len(token))

    start = edge.copy()
    start[1:] |= kind[1:] != kind[:-1]
    before_word = np.flatnonzero((kind[:-1] == characters.SPACE) & (kind[1:] != characters.SPACE) & ~edge[1:])
    start[before_word] = True
    start[before_word[points[before_word] == 0x20] + 1] = False
    quote = np.flatnonzero(start[:size] & (points[:size] == ord("'")))
    one, two = points[quote + 1], points[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~edge[quote + 1]
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    long = np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs]) & ~edge[quote + 1] & ~edge[quote + 2]
    start[quote[short | long] + 1] = False
    start[quote[short] + 2] = True
    start[quote[long] + 3] = True
    for first, last in inside:
        start[first:last] = False
    return places[start[:size]]


class Vocabulary:
    """Tokens, merge ranks and special tokens of a ``tokenizers`` JSON file with byte-level BPE."""

    def __init__(self, definition: dict) -> None:
        letters = _byte_letters()
        model = definition["model"]
        self.special = {t["content"].encode(): t["id"] for t in definition.get("added_tokens", [])}
        spelled = {t: i for t, i in model["vocab"].items() if t.encode() not in self.special}
        size = max([*spelled.values(), *self.special.values()]) + 1
        self.tokens = [b""] * size
        for token, number in spelled.items():
            self.tokens[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            self.tokens[number] = token
        self.single = np.zeros(256, np.int64)
        for number in spelled.values():
            if len(self.tokens[number]) == 1:
                self.single[self.tokens[number][0]] = number
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.parts, self.made = np.full((size, 2), -1, np.int64), np.full(size, -1, np.int64)
        for rank, merge in enumerate(model["merges"]):
            one, two = merge if isinstance(merge, list) else merge.split(" ")
            whole = spelled[one + two]
            self.merges[spelled[one], spelled[two]] = rank, whole
            if self.made[whole] < 0:
                self.parts[whole], self.made[whole] = (spelled[one], spelled[two]), rank
        pairs = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(pairs)
        self.pairs = pairs[order]
        self.ranks, self.wholes = np.array(list(self.merges.values()), np.int64)[order].T.copy()
        # A token that merging never yields from its own bytes must not be proposed.
        self._plant([i for i in spelled.values() if self.merged(self.tokens[i]) == [i]])

    def _plant(self, numbers: list[int]) -> None:
        """A tree of all tokens, byte by byte: sorted steps (node, byte) and the token that ends at each node."""
        steps: dict[int, int] = {}
        ends = {0: -1}
        for number in numbers:
            node = 0
            for byte in self.tokens[number]:
                node = steps.setdefault(node * 256 + byte, len(steps) + 1)
            ends[node] = number
        self.steps = np.array(sorted(steps), np.int64)
        self.nodes = np.array([steps[s] for s in self.steps.tolist()], np.int64)
        self.ends = np.array([ends.get(n, -1) for n in range(len(steps) + 1)], np.int64)

    def merged(self, word: bytes) -> list[int]:
        """A word's tokens by exact merging: lowest rank first, leftmost among equals."""
        ids = self.single[list(word)].tolist()
        left, right = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        pairs = enumerate(zip(ids, ids[1:], strict=False))
        queue = [(found[0], i, found[1], *pair) for i, pair in pairs if (found := self.merges.get(pair))]
        heapq.heapify(queue)
        while queue:
            _, i, whole, a, b = heapq.heappop(queue)
            j = right[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j] = whole, -1
            right[i] = right[j]
            if right[i] < len(ids):
                left[right[i]] = i
            for first in (left[i], i):
                second = right[first] if first >= 0 else len(ids)
                if second < len(ids) and (found := self.merges.get((ids[first], ids[second]))):
                    heapq.heappush(queue, (found[0], first, found[1], ids[first], ids[second]))
        return [i for i in ids if i >= 0]

    def _merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; pairs that never merge have the rank ``_NEVER``."""
        key = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at], _NEVER), self.wholes[at]

    def proposed(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest token at every place from left to right, for all words at once: (word, token) in order."""
        word, place, node = np.arange(len(starts)), starts.copy(), np.zeros(len(starts), np.int64)
        best, upto = np.full(len(starts), -1, np.int64), starts.copy()
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while len(word):
            key = node * 256 + data[np.minimum(place, len(data) - 1)]
            at = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            on = (self.steps[at] == key) & (place < ends[word])
            node, place = np.where(on, self.nodes[at], 0), np.where(on, place + 1, place)
            whole = self.ends[node]
            better = on & (whole >= 0)
            best, upto = np.where(better, whole, best), np.where(better, place, upto)
            found.append((word[~on], best[~on]))
            place = np.where(on, place, upto)
            left = on | (place < ends[word])
            word, place, node, best, upto = word[left], place[left], node[left], best[left], upto[left]
        owner, tokens = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.argsort(owner, kind="stable")
        return owner[order], tokens[order]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging keeps each pair of neighbouring tokens apart.

        Before both were complete, the border ran between a last part of the left token and a first part of the
        right one.  A merge of two such parts wins if both still existed when its turn came.
        """
        good = np.ones(len(left), bool)
        pair, a, a_gone = np.arange(len(left)), left, np.full(len(left), _NEVER)
        while len(pair):
            which, b, b_gone = np.arange(len(pair)), right[pair], np.full(len(pair), _NEVER)
            while len(which):
                rank, _ = self._merge(a[which], b)
                good[pair[which[(rank < a_gone[which]) & (rank <= b_gone) & (rank < _NEVER)]]] = False
                deeper = (self.parts[b, 0] >= 0) & good[pair[which]]
                which, b_gone, b = which[deeper], self.made[b[deeper]], self.parts[b[deeper], 0]
            deeper = (self.parts[a, 1] >= 0) & good[pair]
            pair, a_gone, a = pair[deeper], self.made[a[deeper]], self.parts[a[deeper], 1]
        return good

    def _merged_rows(self, ids: np.ndarray) -> np.ndarray:
        """Exact merging of many short words, one merge in each word at a time; -1 fills the rows' ends."""
        ids = np.concatenate([ids, np.full((len(ids), 1), -1)], axis=1)
        live, places = np.arange(len(ids)), np.arange(ids.shape[1])
        ranks = np.full(ids.shape, _NEVER)
        ranks[:, :-1] = self._merge(ids[:, :-1].ravel(), ids[:, 1:].ravel())[0].reshape(len(ids), -1)
        while len(live):
            own, rank = ids[live], ranks[live]
            at, row = rank.argmin(axis=1), np.arange(len(live))
            more = rank[row, at] < _NEVER
            live, own, rank, at, row = live[more], own[more], rank[more], at[more], row[: more.sum()]
            if not len(live):
                break
            whole = self._merge(own[row, at], own[row, at + 1])[1]
            shifted = np.minimum(places + (places > at[:, None]), len(places) - 1)
            own, rank = np.take_along_axis(own, shifted, 1), np.take_along_axis(rank, shifted, 1)
            own[row, at] = whole
            rank[row, at] = self._merge(whole, own[row, np.minimum(at + 1, len(places) - 1)])[0]
            before = np.maximum(at - 1, 0)
            rank[row, before] = np.where(at > 0, self._merge(own[row, before], whole)[0], rank[row, before])
            ids[live], ranks[live] = own, rank
        return ids

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words at some byte ranges: all tokens in a row, and where each word's tokens begin."""
        owner, tokens = self.proposed(data, starts, ends)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(tokens[inner] * len(self.tokens) + tokens[inner + 1], return_inverse=True)
        good = self.compatible(pairs // len(self.tokens), pairs % len(self.tokens))
        failed = np.zeros(len(starts), bool)
        failed[owner[inner[~good[which]]]] = True
        parts = [(owner[~failed[owner]], tokens[~failed[owner]])]
        sizes, low = ends - starts, 0
        for high in (8, 12, 16, 24, 32, _LONG_WORD):
            some = np.flatnonzero(failed & (sizes > low) & (sizes <= high))
            low = high
            if len(some):
                places = np.arange(high)
                inside = places < sizes[some, None]
                spelled = data[np.minimum(starts[some, None] + places, len(data) - 1)]
                ids = self._merged_rows(np.where(inside, self.single[spelled], -1))
                row, column = np.nonzero(ids >= 0)
                parts.append((some[row], ids[row, column]))
        for word in np.flatnonzero(failed & (sizes > _LONG_WORD)):
            ids = np.array(self.merged(data[starts[word] : ends[word]].tobytes()), np.int64)
            parts.append((np.full(len(ids), word), ids))
        owner, tokens = (np.concatenate(part) for part in zip(*parts, strict=True))
        order = np.argsort(owner, kind="stable")
        return tokens[order], np.searchsorted(owner[order], np.arange(len(starts) + 1))


def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file on the driver; tasks get the vocabulary by broadcast."""
    with open(path, encoding="utf-8") as file:
        return Vocabulary(json.load(file))


class _Encoder:
    """Encodes batches of texts and remembers the words it has met, by a 64-bit hash of their bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        special = b"".join(self.vocabulary.special)
        ends = np.cumsum([0, *map(len, self.vocabulary.special)])
        hashes = words.hash_ranges(np.frombuffer(special, np.uint8), ends[:-1], ends[1:])
        self.rows = np.argsort(hashes)
        self.hashes = hashes[self.rows]
        self.tokens = np.array(list(self.vocabulary.special.values()), np.int32)
        self.bounds = np.arange(len(self.tokens) + 1)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Which remembered word each hash belongs to, -1 for new ones."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.rows[at], -1)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        data, offsets = words.utf8(texts)
        if not len(data):
            return [lists(np.zeros(len(texts), np.int64), pa.array([], pa.int32()))]
        starts = word_starts(data, offsets, list(self.vocabulary.special))
        ends = np.append(starts[1:], len(data))
        which, distinct = pd.factorize(words.hash_ranges(data, starts, ends))
        known = self._find(distinct)
        if (missing := np.flatnonzero(known < 0)).size:
            if len(self.hashes) > _KNOWN_WORDS:
                self._forget()
                known = self._find(distinct)
                missing = np.flatnonzero(known < 0)
            missing = missing[np.argsort(distinct[missing])]
            example = np.empty(len(distinct), np.int64)
            example[which] = np.arange(len(which))
            fresh = example[missing]
            tokens, bounds = self.vocabulary.encode_words(data, starts[fresh], ends[fresh])
            known[missing] = len(self.bounds) - 1 + np.arange(len(missing))
            at = np.searchsorted(self.hashes, distinct[missing])
            self.hashes = np.insert(self.hashes, at, distinct[missing])
            self.rows = np.insert(self.rows, at, known[missing])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + bounds[1:]])
            self.tokens = np.concatenate([self.tokens, tokens.astype(np.int32)])
        row = known[which]
        first, sizes = self.bounds[row], self.bounds[row + 1] - self.bounds[row]
        upto = np.cumsum(sizes)
        ids = self.tokens[np.repeat(first - upto + sizes, sizes) + np.arange(upto[-1])]
        bounds = np.concatenate([[0], upto])[np.searchsorted(starts, offsets)]
        return [lists(np.diff(bounds), pa.array(ids))]


def encode(
    documents: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Documents with ``token_ids``, the text's tokens as an array<int>, for any text and length.

    Special tokens written out in a text become their ids.  A null or empty text has no tokens.  ``carry`` names the
    columns to keep, all by default; an existing ``token_ids`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed(documents, [text_column], lambda: _Encoder(shared.value), "token_ids array<int>", carry, _STEP)


def decode(
    documents: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids", carry: list[str] | None = None
) -> DataFrame:
    """Documents with ``decoded_text``, the text that the tokens spell, special tokens included.

    Bytes that are not UTF-8 become U+FFFD; a null array gives an empty text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def make() -> Callable:
        tokens = shared.value

        def compute(ids: pa.Array) -> list[pa.Array]:
            flat, bounds = ids.flatten().to_pylist(), np.cumsum([0, *(n or 0 for n in ids.value_lengths().to_pylist())])
            spelled = [tokens[i] for i in flat]
            texts = [b"".join(spelled[i:j]).decode("utf-8", "replace") for i, j in zip(bounds, bounds[1:], strict=False)]
            return [pa.array(texts, pa.string())]

        return compute

    return with_computed(documents, [ids_column], make, "decoded_text string", carry, _STEP // 4)
