"""Licence wording, on texts made up for the test and against a search written as regular expressions."""

import random
import re

import pytest

from spanlake.llm import jobs, licenses
from spanlake.llm.license_texts import FULL_TEXTS


def scanned(spark, texts, templates=licenses.TEMPLATES):
    documents = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = licenses.find_licenses(documents, templates).collect()
    return {r.doc_id: (r.n_words, [(s.begin, s.end, s.label) for s in r.license_spans]) for r in rows}


def test_full_texts_with_names_and_without_optional_parts(spark):
    filled = [re.sub(r"\[\[.*?\]\]", "", re.sub(r"\{\{\d+\}\}", "Jane Doe & Co", text)).upper() for _, text in FULL_TEXTS]
    broken = filled[0].replace("FREE OF CHARGE", "FREE OF ANY CHARGE")
    found = scanned(spark, [f"see here: {t} the end" for t in filled] + [broken, None, "", "licensed"])
    for i, (label, _) in enumerate(FULL_TEXTS):
        n_words, spans = found[i]
        assert spans == [(2, n_words - 2, label)]
    assert [found[len(filled) + i][1] for i in range(4)] == [[], [], [], []]
    assert found[len(filled) + 1][0] == 0


def test_statements_with_optional_words(spark):
    texts = [
        "Released under the MIT License.",
        "licensed under the Apache License, Version 2.0 and licensed under the apache license 2.0",
        "under the GNU General Public License, version 3; GNU General Public License either version 2",
        "Licensed under a Creative Commons CC BY-NC 4.0.",
        "licensed under the mit licenses",
    ]
    found = scanned(spark, texts)
    labels = [[label for _, _, label in found[i][1]] for i in range(len(texts))]
    assert labels == [["mit"], ["apache-2.0"] * 2, ["gpl-3.0", "gpl-2.0"], ["cc-by-nc-4.0"], []]


def test_templates_equal_regular_expressions(spark):
    """Random words over a small alphabet, with nested optional and replaceable regions."""
    templates = [("x", "a b [[c [[a]]]] b"), ("y", "a a {{3}} b"), ("z", "b a")]
    patterns = [r"a b (?:c (?:a )?)?b\b", r"a a (?:\S+ ){0,3}b\b", r"b a\b"]
    source = random.Random(3)
    texts = [" ".join(source.choices("abc", k=source.randint(0, 40))) for _ in range(60)]
    for i, (_, spans) in scanned(spark, texts, templates).items():
        expected = []
        for begin in range(len(texts[i].split())):
            rest = " ".join(texts[i].split()[begin:])
            for (label, _), pattern in zip(templates, patterns, strict=True):
                ends = [n for n in range(1, 9) if re.fullmatch(pattern, " ".join(rest.split()[:n])) and n <= len(rest.split())]
                expected += [(begin, begin + max(ends), label)] if ends else []
        assert spans == expected


@pytest.mark.parametrize("template", ["one", "[[a]] b c", "{{2}} a b", "a b [[c"])
def test_templates_without_a_fixed_beginning_are_refused(template):
    with pytest.raises(ValueError):
        licenses.compile_template(template)


def test_job_columns(spark, scratch):
    texts = ["An MIT license, the Mit License and a general public license", "nothing", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.document_licenses(spark, scratch).collect()}
    one = rows[0]
    assert (one.n_words, one.n_base, one.first_word, one.last_word, one.base_labels) == (11, 3, 1, 8, "gpl,mit")
    assert one.score == pytest.approx(7 / 11)
    assert (rows[1].n_base, rows[1].first_word, rows[1].base_labels, rows[1].labels, rows[1].score) == (0, None, "", "", 0.0)
    assert rows[2].n_words == 0


def test_empty_table(spark):
    assert scanned(spark, []) == {}
