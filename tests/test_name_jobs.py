"""Jobs over names against plain Python, and the trained models on texts they have not seen."""

from collections import Counter, defaultdict

import pytest

from spanlake.operators import network, sentiment_model, span_join
from tests import brute
from tests.conftest import rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def articles(folder):
    rules = brute.rules(folder)
    return [dict(a, entities=brute.entities(rules, a["content"])) for a in brute.news_articles(folder)]


def names(article):
    return {article["content"][b - 1 : e - 1] for b, e, category in article["entities"] if category == "NAME"}


@pytest.mark.parametrize("region", [3, 20_000])
def test_spans_are_joined_across_regions(spark, monkeypatch, region):
    """Every pair of short spans, repeated ones and empty ones among them, in regions smaller than a span."""
    monkeypatch.setattr(span_join, "REGION", region)
    spans = [(1, b, b + n) for b in range(1, 14, 2) for n in (0, 1, 5)] * 2 + [(2, 3, 4), (3, None, 2)]
    other = [(1, b, b + n) for b in range(1, 15, 3) for n in (0, 2, 9)] + [(2, 9, 9), (4, 1, 2)]
    schema = "doc_id long, span_begin int, span_end int"
    expected = [
        (d, b, e, x, y, relation)
        for d, b, e in set(spans[:-1])
        for c, x, y in other
        for relation, holds in (("within", x <= b and e <= y), ("before", e <= x))
        if c == d and holds
    ]
    found = span_join.join_spans(spark.createDataFrame(spans, schema), spark.createDataFrame(other, schema))
    assert rows(found) == sorted(expected, key=repr)


def plain_scores(groups):
    """Partners and score of each member, by many steps over the listed links."""
    weights = Counter((u, v) for group in groups for u in group for v in group if u != v)
    totals, partners = Counter(), defaultdict(set)
    for (u, v), weight in weights.items():
        totals[u] += weight
        partners[u].add(v)
    scores = dict.fromkeys(totals, 1 / max(len(totals), 1))
    for _ in range(150):
        fresh = dict.fromkeys(totals, 0.15 / max(len(totals), 1))
        for (u, v), weight in weights.items():
            fresh[v] += 0.85 * scores[u] * weight / totals[u]
        scores = fresh
    return {v: (len(partners[v]), scores[v]) for v in totals}


def same_scores(found, expected):
    found = {r[0]: (r[1], r[2]) for r in found.collect()}
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in expected.items()}
    assert all(abs(found[k][1] - v[1]) <= 1e-3 * v[1] for k, v in expected.items())


def test_scores_of_parts_pairs_and_chains(spark):
    """A chain, a pair, a star in one large group, a member alone and repeated rows."""
    groups = [{i, i + 1} for i in range(12)] + [{100, 101}, {100, 101}, {200, *range(210, 240)}, {300}]
    data = [(i, str(m)) for i, group in enumerate(groups) for m in group] * 2
    found = network.centrality(spark.createDataFrame(data, "group long, member string"))
    same_scores(found, plain_scores([{str(m) for m in group} for group in groups]))
    assert network.centrality(spark.createDataFrame([(1, "a")], "group long, member string")).count() == 0


def test_sentiment_model_beats_the_lexicon(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labelled = spark.read.parquet(f"{folder}/labelled_texts.parquet")
    lexicon = brute.lexicon(folder)
    judged = [(r.text[s.begin - 1 : s.end - 1], s.value) for r in labelled.collect() for s in r.sentences]
    by_lexicon = sum(abs(brute.sentence_value(text, lexicon) - value) for text, value in judged) / len(judged)
    assert sentiment_model.evaluate(labelled)["mean_error"] < 0.8 * by_lexicon
