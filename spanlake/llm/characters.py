"""Classes and scripts of Unicode characters as lookup tables."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

LETTER, NUMBER, SPACE, OTHER = range(4)
_WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: First code points of the main script ranges, and the script each range belongs to.
SCRIPT_RANGES = [
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0900, "Devanagari"),
    (0x0980, "Indic"),
    (0x0E00, "Thai"),
    (0x0E80, "Other"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "Other"),
    (0x3040, "Kana"),
    (0x3100, "Other"),
    (0x3400, "Han"),
    (0xA000, "Other"),
    (0xAC00, "Hangul"),
    (0xD7B0, "Other"),
    (0x20000, "Han"),
    (0x323B0, "Other"),
]
SCRIPTS = list(dict.fromkeys(script for _, script in SCRIPT_RANGES))


@cache
def classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    found = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    found[_WHITE_SPACE] = SPACE
    return found


@cache
def scripts() -> np.ndarray:
    """The number in ``SCRIPTS`` of every code point's script."""
    starts = np.array([start for start, _ in SCRIPT_RANGES])
    owners = np.array([SCRIPTS.index(script) for _, script in SCRIPT_RANGES], np.uint8)
    return owners[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]
