"""Watch-term mentions: single-space pieces, case-sensitive, nothing stripped."""

import pytest
from pyspark.sql import functions as F

from spanlake.operators import terms
from tests.conftest import rows

# Made-up texts covering punctuation, case, tabs, newlines and doubled spaces.
TEXTS = [
    (1, "I like Kestrel"),
    (2, "I like Kestrel."),
    (3, "kestrel here"),
    (4, "a\tKestrel b"),
    (5, "x\nKestrel y"),
    (6, "two  Kestrel spaces and C# and Go"),
    (7, None),
]
TERMS = [(1, "Kestrel"), (2, "kestrel"), (3, "C#"), (4, "Go"), (5, "")]


def test_single_term_mentions(spark):
    df = spark.createDataFrame(TEXTS, "id long, text string")
    assert [r.id for r in df.where(terms.mentions(F.col("text"), "Kestrel")).orderBy("id").collect()] == [1, 6]
    with pytest.raises(ValueError):
        terms.mentions(F.col("text"), "")


def test_term_list_mentions_skip_empty_terms(spark):
    df = spark.createDataFrame(TEXTS, "id long, text string")
    watch = spark.createDataFrame(TERMS, "term_id long, term string")
    got = rows(terms.term_mentions(df, "text", ["id"], watch))
    assert got == [(1, 1), (3, 2), (6, 1), (6, 3), (6, 4)]
