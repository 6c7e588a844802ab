"""Regular-expression spans as column functions.

Spark has built-ins that count matches (``regexp_count``) and return matched
texts (``regexp_extract_all``) but none that returns where every match lies.
Positions therefore come from Arrow-batched Python functions: each task hands a
batch of texts to one Python worker, which runs ``re.finditer`` and returns an
Arrow list array.  The work is map-only, so no shuffle is needed to turn texts
into spans, and counting-only jobs stay on the JVM.

Spans are 1-based with an exclusive end: the match is
``substring(text, begin, end - begin)``.  Offsets count code points, as Spark's
``substring`` does, unless ``units="utf16"`` asks for UTF-16 code units.

Patterns are written in the Java dialect with ASCII ``\\w``, ``\\d`` and
``\\s``.  They run under Python's ``re`` with ``re.ASCII``, which agrees with
Java for the constructs used by rule tables (classes, groups, counted and lazy
repetition, look-around, possessive and atomic forms); ``\\z`` is translated.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlake.functions.batches import in_slices
from spanlake.functions.patterns import TRAILING_SPACE, fast_form

SPAN_TYPE = T.StructType(
    [T.StructField("begin", T.IntegerType()), T.StructField("end", T.IntegerType())]
)
SPAN_ARRAY_TYPE = T.ArrayType(SPAN_TYPE)

RULE_SPAN_TYPE = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("begin", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
    ]
)
RULE_SPAN_ARRAY_TYPE = T.ArrayType(RULE_SPAN_TYPE)

class EmptyMatchError(ValueError):
    """Raised when a pattern matches the empty string, which has no useful span."""


# One piece of a pattern: an escape, the opening of a set or of a group with flags or a name, or a single character.
_PATTERN_PIECE = re.compile(r"\\.|\[\^?|\(\?[a-zA-Z-]+[:)]|\(\?<[A-Za-z][A-Za-z0-9]*>|.", re.DOTALL)
# Escapes of letters and digits that mean the same in both dialects.
_SHARED_ESCAPES = frozenset("dDwWsSbBAtnrfaxu123456789")
_LINE_ENDS = r"\n\r\u0085\u2028\u2029"
_LAST_LINE_END = r"(?=(?:\r\n|(?<!\r)\n|[\r\u0085\u2028\u2029])?\Z)"


def python_pattern(pattern: str) -> str:
    r"""Write a Java pattern for Python's ``re``, or raise ``ValueError`` where the two would differ.

    Translated: ``.`` and ``$`` (Java knows more line ends), ``\z``, ``\Z`` and named groups.  ``\b`` goes by ASCII
    words, as in Java 19 and later.  Refused: Java's other escapes, set operations and nested sets inside ``[]``,
    and all inline flags but ``i`` and ``s`` at the start.
    """
    found, in_set, any_character, previous = [], False, False, ""
    for match in _PATTERN_PIECE.finditer(pattern):
        piece = match.group()
        if piece[0] == "\\" and len(piece) == 2 and piece[1].isascii() and piece[1].isalnum():
            if piece in (r"\z", r"\Z") and not in_set:
                piece = r"\Z" if piece == r"\z" else _LAST_LINE_END
            elif piece[1] not in _SHARED_ESCAPES or pattern.startswith(r"\x{", match.start()):
                raise ValueError(f"pattern {pattern!r} uses {piece}, which is not supported")
        elif in_set:
            if piece[0] == "[" or piece == previous == "&":
                raise ValueError(f"pattern {pattern!r} nests or intersects character sets, which is not supported")
            in_set = piece != "]" or previous[0] == "["
        elif piece[0] == "[":
            in_set = True
        elif piece == ".":
            piece = piece if any_character else f"[^{_LINE_ENDS}]"
        elif piece == "$":
            piece = _LAST_LINE_END
        elif piece.startswith("(?<"):
            piece = "(?P" + piece[2:]
        elif piece.startswith("(?"):
            if match.start() or not set(piece[2:-1]) <= {"i", "s"} or piece[-1] != ")":
                raise ValueError(f"pattern {pattern!r} uses {piece}, which is not supported")
            any_character = "s" in piece
        found.append(piece)
        previous = match.group()
    return "".join(found)


@functools.lru_cache(maxsize=512)
def compile_pattern(pattern: str) -> re.Pattern:
    """Compile a Java-dialect pattern once per Python worker."""
    return re.compile(python_pattern(fast_form(pattern)), re.ASCII)


def check_pattern(pattern: str) -> str:
    """Reject patterns that do not compile or that match the empty string."""
    try:
        compiled = compile_pattern(pattern)
    except re.error as exc:
        raise ValueError(f"invalid pattern {pattern!r}: {exc}") from exc
    if compiled.fullmatch("") is not None:
        raise EmptyMatchError(f"pattern {pattern!r} matches the empty string")
    return pattern


def jvm_pattern(pattern: str) -> str:
    """The pattern as handed to Spark's own regular-expression functions."""
    return fast_form(pattern)


def _utf16_shift(text: str):
    """Per code-point prefix counts of supplementary characters, or None if there are none."""
    if text.isascii():
        return None
    marks = [1 if ord(c) > 0xFFFF else 0 for c in text]
    if not any(marks):
        return None
    prefix = [0] * (len(text) + 1)
    running = 0
    for i, m in enumerate(marks):
        prefix[i] = running
        running += m
    prefix[len(text)] = running
    return prefix


@functools.lru_cache(maxsize=512)
def required_characters(pattern: str) -> tuple[str, ...]:
    """Characters that every match must contain: literals at the top level of the pattern.

    A text lacking one of them cannot match, so the search can be skipped.
    Anything the standard parser does not describe plainly gives no requirement.
    """
    try:
        from re import _parser

        parsed = _parser.parse(python_pattern(pattern), re.ASCII)
    except Exception:
        return ()
    if parsed.state.flags & re.IGNORECASE:
        return ()
    literal = getattr(_parser, "LITERAL", None)
    found = []
    for op, arg in parsed:
        if op is literal and isinstance(arg, int):
            found.append(chr(arg))
    return tuple(dict.fromkeys(found))


def find_spans(text: str, pattern: str, units: str = "codepoints", trim: bool = False):
    """All leftmost non-overlapping matches of ``pattern`` as (begin, end) pairs.

    ``trim`` removes trailing white space from each match (sentence rules).
    A zero-length match raises :class:`EmptyMatchError`.
    """
    for ch in required_characters(pattern):
        if ch not in text:
            return []
    rx = compile_pattern(pattern)
    out = []
    for m in rx.finditer(text):
        start, stop = m.span()
        if stop == start:
            raise EmptyMatchError(f"pattern {pattern!r} matched the empty string")
        if trim:
            stop = start + len(m.group(0).rstrip(TRAILING_SPACE))
        out.append((start, stop))
    if units == "utf16":
        shift = _utf16_shift(text)
        if shift is not None:
            out = [(b + shift[b], e + shift[e]) for b, e in out]
    return [(b + 1, e + 1) for b, e in out]


def _span_list_array(texts, per_text) -> pa.Array:
    """Build ``list<struct<begin,end>>`` from texts and a function text -> pairs."""
    begins: list[int] = []
    ends: list[int] = []
    offsets = [0]
    nulls = []
    for text in texts:
        if text is None:
            nulls.append(True)
        else:
            nulls.append(False)
            for b, e in per_text(text):
                begins.append(b)
                ends.append(e)
        offsets.append(len(begins))
    values = pa.StructArray.from_arrays(
        [pa.array(begins, pa.int32()), pa.array(ends, pa.int32())], names=["begin", "end"]
    )
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=pa.array(nulls, pa.bool_())
    )


def span_function(pattern: str, units: str = "codepoints", trim: bool = False):
    """The Arrow column function behind :func:`span_array`, for SQL registration."""
    check_pattern(pattern)
    if units not in ("codepoints", "utf16"):
        raise ValueError(f"unknown offset units {units!r}")

    @F.arrow_udf(SPAN_ARRAY_TYPE)
    @in_slices
    def spans_of(col: pa.Array) -> pa.Array:
        return _span_list_array(col.to_pylist(), lambda s: find_spans(s, pattern, units, trim))

    return spans_of


def span_array(text: Column | str, pattern: str, units: str = "codepoints", trim: bool = False) -> Column:
    """``array<struct<begin:int,end:int>>`` of every match of ``pattern`` in ``text``.

    Null text gives a null array; a text without matches gives an empty array.
    """
    return span_function(pattern, units, trim)(F.col(text) if isinstance(text, str) else text)


def rule_span_array(text: Column | str, rules: Sequence[tuple[int, str, str]]) -> Column:
    """Matches of several rules in one pass over each text.

    ``rules`` holds (rule_id, category, pattern) triples.  The result is
    ``array<struct<rule_id, category, begin, end>>`` ordered by begin, end and
    rule_id.  Each rule scans the text independently, so spans of different
    rules may overlap or coincide.
    """
    return rule_span_function(rules)(F.col(text) if isinstance(text, str) else text)


def rule_span_function(rules: Sequence[tuple[int, str, str]]):
    """The Arrow column function behind :func:`rule_span_array`."""
    rules = tuple((int(r), c, check_pattern(p)) for r, c, p in rules)

    @F.arrow_udf(RULE_SPAN_ARRAY_TYPE)
    @in_slices
    def rule_spans_of(col: pa.Array) -> pa.Array:
        ids: list[int] = []
        cats: list[str] = []
        begins: list[int] = []
        ends: list[int] = []
        offsets = [0]
        nulls = []
        for text in col.to_pylist():
            if text is None:
                nulls.append(True)
                offsets.append(len(ids))
                continue
            nulls.append(False)
            found = []
            for rule_id, category, pattern in rules:
                for b, e in find_spans(text, pattern):
                    found.append((b, e, rule_id, category))
            found.sort(key=lambda x: (x[0], x[1], x[2]))
            for b, e, rule_id, category in found:
                ids.append(rule_id)
                cats.append(category)
                begins.append(b)
                ends.append(e)
            offsets.append(len(ids))
        values = pa.StructArray.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(cats, pa.string()),
                pa.array(begins, pa.int32()),
                pa.array(ends, pa.int32()),
            ],
            names=["rule_id", "category", "begin", "end"],
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), values, mask=pa.array(nulls, pa.bool_())
        )

    return rule_spans_of


def match_count(text: Column | str, pattern: str) -> Column:
    """Number of leftmost non-overlapping matches, computed on the JVM; 0 for null text."""
    check_pattern(pattern)
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(col, F.lit(jvm_pattern(pattern))), F.lit(0)).cast("bigint")


def match_texts(text: Column | str, pattern: str) -> Column:
    """``array<string>`` of the matched texts, computed on the JVM."""
    check_pattern(pattern)
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(jvm_pattern(pattern)), F.lit(0))


@F.arrow_udf(T.ArrayType(T.StringType()))
@in_slices
def _cut(texts: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), begins.to_pylist(), ends.to_pylist(), strict=True)
    cut = [None if t is None or b is None else [t[i - 1 : j - 1] for i, j in zip(b, e, strict=True)] for t, b, e in rows]
    return pa.array(cut, pa.list_(pa.string()))


def covered_texts(text: Column | str, spans: Column) -> Column:
    """The characters of ``text`` that each code-point span of an array covers.

    All spans of a text are cut at once, before it is exploded: cutting row by row by offset would carry the text in
    every row and read it from its start each time.
    """
    return _cut(text, spans["begin"], spans["end"])


PIECE_ARRAY_TYPE = T.ArrayType(
    T.StructType([T.StructField("begin", T.IntegerType()), T.StructField("text", T.StringType())])
)


def piece_function(pattern: str):
    """Arrow column function: where each trimmed match begins, and its text.

    The text is cut where the match is found.  Cutting it later by offset would read the document from its start
    again for every match.
    """
    check_pattern(pattern)

    @F.arrow_udf(PIECE_ARRAY_TYPE)
    @in_slices
    def pieces_of(col: pa.Array) -> pa.Array:
        found = [
            None if text is None else [{"begin": b, "text": text[b - 1 : e - 1]} for b, e in find_spans(text, pattern, trim=True)]
            for text in col.to_pylist()
        ]
        return pa.array(found, pa.list_(pa.struct([("begin", pa.int32()), ("text", pa.string())])))

    return pieces_of


ENTITY_STRUCT_TYPE = T.StructType(
    [T.StructField("location", SPAN_TYPE), T.StructField("category", T.StringType())]
)
ENTITY_STRUCT_ARRAY_TYPE = T.ArrayType(ENTITY_STRUCT_TYPE)


def entity_struct_function(rules: Sequence[tuple[int, str, str]]):
    """Arrow column function: a text's distinct (location, category) matches of all rules.

    Ordered by begin, end and category; this is the form registered for SQL,
    where the result can be exploded directly.
    """
    rules = tuple((int(r), c, check_pattern(p)) for r, c, p in rules)

    @F.arrow_udf(ENTITY_STRUCT_ARRAY_TYPE)
    @in_slices
    def entities_of(col: pa.Array) -> pa.Array:
        cats: list[str] = []
        begins: list[int] = []
        ends: list[int] = []
        offsets = [0]
        nulls = []
        for text in col.to_pylist():
            if text is None:
                nulls.append(True)
                offsets.append(len(cats))
                continue
            nulls.append(False)
            found = set()
            for _, category, pattern in rules:
                for b, e in find_spans(text, pattern):
                    found.add((b, e, category))
            for b, e, category in sorted(found):
                begins.append(b)
                ends.append(e)
                cats.append(category)
            offsets.append(len(cats))
        location = pa.StructArray.from_arrays(
            [pa.array(begins, pa.int32()), pa.array(ends, pa.int32())], names=["begin", "end"]
        )
        values = pa.StructArray.from_arrays(
            [location, pa.array(cats, pa.string())], names=["location", "category"]
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), values, mask=pa.array(nulls, pa.bool_())
        )

    return entities_of


def split_spans(text: str, pattern: str, sentence_pattern: str):
    """Matches found in each sentence on its own, shifted to offsets in the whole text."""
    out = []
    for b, e in find_spans(text, sentence_pattern, trim=True):
        for sb, se in find_spans(text[b - 1 : e - 1], pattern):
            out.append((sb + b - 1, se + b - 1))
    return out


def split_span_function(pattern: str, sentence_pattern: str):
    """Arrow column function: :func:`split_spans` of every text as ``array<struct<begin,end>>``."""
    check_pattern(pattern)
    check_pattern(sentence_pattern)

    @F.arrow_udf(SPAN_ARRAY_TYPE)
    @in_slices
    def split_spans_of(col: pa.Array) -> pa.Array:
        return _span_list_array(col.to_pylist(), lambda s: split_spans(s, pattern, sentence_pattern))

    return split_spans_of


GROUP_SPAN_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("match_no", T.IntegerType()),
            T.StructField("group", T.StringType()),
            T.StructField("begin", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
        ]
    )
)
def group_spans(text: str, pattern: str):
    """(match_no, group, begin, end) for every capture group of every match.

    Named groups keep their names; unnamed ones are numbered.  Groups that take
    no part in a match give no row, and a group matching empty text gives an
    empty span.
    """
    rx = compile_pattern(pattern)
    names = {index: name for name, index in rx.groupindex.items()}
    out = []
    for no, m in enumerate(rx.finditer(text), start=1):
        if m.end() == m.start():
            raise EmptyMatchError(f"pattern {pattern!r} matched the empty string")
        for g in range(1, rx.groups + 1):
            b, e = m.span(g)
            if b >= 0:
                out.append((no, names.get(g, str(g)), b + 1, e + 1))
    return out


def group_span_function(pattern: str):
    """Arrow column function: :func:`group_spans` of every text."""
    check_pattern(pattern)

    @F.arrow_udf(GROUP_SPAN_TYPE)
    @in_slices
    def group_spans_of(col: pa.Array) -> pa.Array:
        rows = []
        for text in col.to_pylist():
            rows.append(None if text is None else [
                {"match_no": n, "group": g, "begin": b, "end": e} for n, g, b, e in group_spans(text, pattern)
            ])
        return pa.array(rows, type=pa.list_(pa.struct([
            ("match_no", pa.int32()), ("group", pa.string()), ("begin", pa.int32()), ("end", pa.int32())
        ])))

    return group_spans_of
