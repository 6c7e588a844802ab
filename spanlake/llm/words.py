"""Words of Arrow text columns as numpy arrays: byte ranges and 64-bit hashes, without a Python loop over words.

All functions work on the UTF-8 bytes of a column.  Every byte of a non-ASCII character is 0x80 or
above, so a word class that keeps or drops all non-ASCII characters can be decided byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanlake.functions import batches

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: ASCII letters and digits and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

#: Everything but the six ASCII white-space characters.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[32, *range(9, 14)]] = False

batch_slices = batches.batch_slices

_PIECE = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


@dataclass
class Words:
    """Words of consecutive texts; text i has the words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (splitmix64's finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each text begins and ends; nulls count as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(_PIECE, 1 << int(size).bit_length())
    if size not in _POWERS:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _POWERS[size] = tuple(
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, step, np.uint64)]))
            for step in (_BASE, inverse)
        )
    return _POWERS[size]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are in order and do not overlap."""
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + _PIECE, side="right")))
        piece = data[low : ends[upto - 1]]
        power, inverse = _powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * power[: len(piece)], out=sums[1:])
        at, to = starts[done:upto] - low, ends[done:upto] - low
        hashes[done:upto] = mix((sums[to] - sums[at]) * inverse[at] + (to - at).astype(np.uint64))
        done = upto
    return hashes


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Maximal runs of word bytes in every text, A-Z lower-cased, each with a 64-bit hash of its bytes."""
    size = len(data)
    if size == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = word_bytes[LOWER][data]
    first = np.zeros(size + 1, dtype=bool)
    first[offsets] = True
    begins = inside & (first[:-1] | ~np.concatenate([[False], inside[:-1]]))
    closes = inside & (first[1:] | ~np.concatenate([inside[1:], [False]]))
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    hashes = hash_ranges(data, starts, ends, _CODES[LOWER])
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def text_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    return hash_words(*utf8(column), word_bytes)


def shingles(words: Words, size: int, short_as_one: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each text's bounds among them.

    With ``short_as_one`` a text of fewer words, but not none, gives its whole sequence as one shingle;
    otherwise it gives none.
    """
    total, counts = len(words.hashes), np.diff(words.bounds)
    rolled = np.zeros(total, np.uint64)
    for k in range(min(size, total)):
        rolled[: total - k] += mix(words.hashes[k:] + np.uint64(k * 2 + 1))
    kept = np.maximum(counts - size + 1, 0)
    short = (counts > 0) & (counts < size)
    if short_as_one and short.any():
        for text in np.flatnonzero(short):
            own = words.hashes[words.bounds[text] : words.bounds[text + 1]]
            steps = np.arange(len(own), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            rolled[words.bounds[text]] = mix(own + steps).sum(dtype=np.uint64) + np.uint64(len(own))
        kept[short] = 1
    bounds = np.concatenate([[0], np.cumsum(kept)])
    at = np.repeat(words.bounds[:-1] - bounds[:-1], kept) + np.arange(bounds[-1])
    return mix(rolled[at]), bounds
