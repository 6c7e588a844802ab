"""Span extraction: offsets, ordering, dialect details and the empty-match guard."""

import pytest
from pyspark.sql import functions as F

from spanlake.functions.patterns import SENTENCE_PATTERN, TRIGRAM_PATTERN, fast_form
from spanlake.functions.spans import EmptyMatchError, check_pattern, find_spans, match_count
from spanlake.operators import extract

# (text, expected trigram spans) — 1-based, end-exclusive, code points.
TRIGRAM_CASES = [
    ("a b c", [(1, 6)]),
    ("a b c d e f g", [(1, 6), (7, 12)]),
    ("a b", []),
    ("abc", []),
    ("a  b c", []),
    ("a\tb c d", [(3, 8)]),
    ("a b\nc d e", [(5, 10)]),
    ("one two. three four five", [(10, 25)]),
    ("it's a b_1 22", [(4, 11)]),
    ("xa b c a b c", [(1, 7), (8, 13)]),
    ("café au lait chaud", [(6, 19)]),
    ("😀 a b c", [(3, 8)]),
    ("", []),
]


@pytest.mark.parametrize("text,expected", TRIGRAM_CASES)
def test_trigram_spans_in_python(text, expected):
    assert find_spans(text, TRIGRAM_PATTERN) == expected


def test_utf16_offsets_count_supplementary_characters_twice():
    assert find_spans("😀 a b c", TRIGRAM_PATTERN, units="utf16") == [(4, 9)]
    assert find_spans("a b c 😀😀 d e f", TRIGRAM_PATTERN, units="utf16") == [(1, 6), (12, 17)]


def test_fast_form_finds_the_same_matches_on_long_words():
    word = "x" * 3000
    text = f"{word} a b {word}c d e"
    assert fast_form(TRIGRAM_PATTERN) != TRIGRAM_PATTERN
    import re

    plain = [(m.start() + 1, m.end() + 1) for m in re.finditer(TRIGRAM_PATTERN, text, re.ASCII)]
    assert find_spans(text, TRIGRAM_PATTERN) == plain


def test_empty_matching_pattern_is_rejected():
    with pytest.raises(EmptyMatchError):
        check_pattern("a*")


def test_sentence_rule_trims_trailing_space():
    text = "One two three. Mail a@b.com now!\nLast line"
    assert find_spans(text, SENTENCE_PATTERN, trim=True) == [(1, 15), (16, 33), (34, 43)]


def test_span_arrays_match_exploded_rows_and_counts(spark):
    texts = [(i, t) for i, (t, _) in enumerate(TRIGRAM_CASES)] + [(99, None)]
    df = spark.createDataFrame(texts, "id long, text string")
    arrays = {r.id: [(s.begin, s.end) for s in r.spans] for r in extract.regex_span_arrays(df, "text", ["id"]).collect()}
    for i, (_, expected) in enumerate(TRIGRAM_CASES):
        assert arrays[i] == expected
    assert arrays[99] == []
    exploded = sorted((r.id, r.span_begin, r.span_end) for r in extract.span_rows(df, "text", ["id"]).collect())
    assert exploded == sorted((i, b, e) for i, spans in arrays.items() for b, e in spans)
    counts = {r.id: r.span_count for r in extract.span_counts(df, "text", ["id"]).collect()}
    assert counts == {i: len(s) for i, s in arrays.items()}


def test_spans_slice_back_to_their_matches(spark):
    df = spark.createDataFrame([("one two three four five six seven 😀 eight nine ten",)], "text string")
    rows = extract.span_rows(df, "text", ["text"]).select(
        F.substring("text", F.col("span_begin"), F.col("span_end") - F.col("span_begin")).alias("m")
    )
    assert [r.m for r in rows.collect()] == ["one two three", "four five six", "eight nine ten"]


def test_jvm_count_agrees_with_python_on_tricky_text(spark):
    text = "it's a b c​d e f g\r\nh i j k " + "y" * 2000 + " l m n"
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(match_count(F.col("text"), TRIGRAM_PATTERN)).first()[0] == len(find_spans(text, TRIGRAM_PATTERN))


def test_sql_function_explodes_over_a_view(spark):
    df = spark.createDataFrame([("a b c d e f",), ("x y z",), (None,)], "text string")
    extract.register_corpus_view(df, "tiny_articles")
    extract.register_span_function(spark, "TRI_SPANS")
    got = sorted(tuple(r.col) for r in spark.sql("SELECT explode(TRI_SPANS(text)) FROM tiny_articles").collect())
    assert got == [(1, 6), (1, 6), (7, 12)]


def test_required_characters_only_skip_texts_that_cannot_match():
    from spanlake.functions.spans import required_characters

    assert required_characters(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+") == ("@",)
    assert required_characters(r"a|b@") == ()
    assert required_characters(r"(?i)abc") == ()
    assert find_spans("write to ADA@X.ORG", r"(?i)ada@x\.org") == [(10, 19)]
    assert find_spans("no at sign " + "x" * 5000, r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+") == []


def test_interval_helpers_match_all_pairs():
    import random

    from spanlake.functions.intervals import containing, overlapping_pairs

    rng = random.Random(5)
    for _ in range(200):
        ents = sorted({(b, b + rng.randint(1, 6), rng.choice("ABC")) for b in (rng.randint(1, 30) for _ in range(8))})
        brute = sorted(
            ((c1, b1, e1), (c2, b2, e2)) for b1, e1, c1 in ents for b2, e2, c2 in ents if c1 < c2 and b1 < e2 and b2 < e1
        )
        assert sorted(overlapping_pairs(ents)) == brute
        tri, pos = [], 1
        while pos < 40:
            length = rng.randint(1, 8)
            tri.append((pos, pos + length))
            pos += length + rng.randint(0, 3)
        expected = sorted((t, (c, b, e)) for t in tri for b, e, c in ents if t[0] <= b and e <= t[1])
        assert sorted(containing(tri, ents)) == expected


def test_entity_and_sentiment_examples(spark):
    from spanlake.functions.sentiment import scored_sentences
    from spanlake.operators import annotate

    rules = [(1, "EMAIL", r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"), (2, "IP", r"\d{1,3}(?:\.\d{1,3}){3}"), (4, "NAME", r"[A-Z][a-z]+ [A-Z][a-z]+")]
    df = spark.createDataFrame([(1, "Ada Lovelace wrote to a@b.com from 10.0.0.1")], "id long, text string")
    got = sorted((r.category, r.span_begin, r.span_end) for r in annotate.entity_rows(df, "text", ["id"], rules).collect())
    assert got == [("EMAIL", 23, 30), ("IP", 36, 44), ("NAME", 1, 13)]
    weights = {"best": 1, "trash": -1, "stupid": -1}
    assert scored_sentences("The best. Stupid trash! A box.", weights) == [(1, 10, 3), (11, 24, 0), (25, 31, 2)]
    assert scored_sentences("THE BEST. STUPID TRASH! A BOX.", weights) == [(1, 10, 3), (11, 24, 0), (25, 31, 2)]


def test_group_spans_name_and_number_groups():
    from spanlake.functions.spans import group_spans, python_pattern

    assert group_spans("a1 b22", r"([a-z])(\d+)") == [(1, "1", 1, 2), (1, "2", 2, 3), (2, "1", 4, 5), (2, "2", 5, 7)]
    assert group_spans("ab", r"a(x)?b") == []
    assert group_spans("k=v", r"(?<key>\w+)=(?<value>\w+)") == [(1, "key", 1, 2), (1, "value", 3, 4)]
    assert python_pattern(r"(?<!\w)\w+(?<=x)") == r"(?<!\w)\w+(?<=x)"


@pytest.mark.parametrize(
    "pattern",
    [r"a.", r"(?s)a.", r"(?i)AB+", r"b$", r"b\z", r"b\Z", r"(?<one>a)b", r"[a-c&]+", r"[^\]a]+", r"\.", r"(?:a|b)+?c", r"(?<=a)b", r"\u0061b"],
)
def test_spans_agree_with_the_sql_functions(spark, pattern):
    texts = ["ab", "a\rb", "a\u0085", "a\u2028b\n", "xb\r\n", "b\r", "ABB abc & a.c]", "aab\n\n", "b\u2029"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.selectExpr("t", f"regexp_extract_all(t, r'{pattern}', 0) m").collect():
        assert [row.t[b - 1 : e - 1] for b, e in find_spans(row.t, pattern)] == row.m


@pytest.mark.parametrize(
    "pattern", [r"[a-z&&[^b]]+", r"[a[bc]]", r"\p{Lu}", r"\h+", r"\Qa.b\E", r"a(?i)b", r"(?m)^a$", r"\x{41}", r"\R", r"a\vb"]
)
def test_unsupported_patterns_are_refused(pattern):
    with pytest.raises(ValueError):
        check_pattern(pattern)
