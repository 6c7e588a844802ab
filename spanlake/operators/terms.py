"""Watch-term mentions: which texts contain a term as a space-separated piece.

A text mentions a term when splitting it on the single space character gives a
piece exactly equal to the term: case-sensitive, with no trimming, so ``Kestrel.``
and ``kestrel`` do not mention ``Kestrel`` and tabs or newlines do not separate
pieces.  The distinct pieces of each text are joined to the term list, and Spark
chooses the join by the list's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pieces(text: Column) -> Column:
    """The text split on single spaces, empty pieces included."""
    return F.split(text, " ", -1)


def mentions(text: Column, term: str) -> Column:
    """True when the text mentions ``term``; an empty term is an error."""
    if term == "":
        raise ValueError("an empty token cannot be searched for")
    return F.coalesce(F.array_contains(pieces(text), F.lit(term)), F.lit(False))


def term_mentions(df: DataFrame, text_col: str, keys: Sequence[str], terms: DataFrame) -> DataFrame:
    """One row per (row, mentioned term): the keys and term_id.  Empty terms never match.

    Each input row gives each term at most once, so counting rows per term
    counts mentioning rows.
    """
    usable = terms.where(F.col("term") != "").select("term_id", "term")
    found = df.select(*keys, F.explode(F.array_distinct(pieces(F.col(text_col)))).alias("term"))
    return found.join(usable, "term").select(*keys, "term_id")
