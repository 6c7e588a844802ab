"""Jobs without a SQL statement, checked against the plain-Python versions in ``brute``."""

import math
from collections import Counter, defaultdict

import pytest

from spanlake.plans import corpus_jobs, news_jobs, wiki_jobs
from tests import brute
from tests.conftest import rows


def srt(items):
    return sorted(items, key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def articles(folder):
    return brute.news_articles(folder)


def test_regex_span_arrays(spark, folder):
    expected = srt((fp, ln, tuple(brute.spans(brute.TRIGRAM, t))) for fp, _, _, ln, t in brute.corpus_lines(folder))
    assert rows(corpus_jobs.regex_span_arrays(spark, folder)) == expected


def test_trigram_spans_utf16(spark, folder):
    expected = []
    for fp, _, _, ln, t in brute.corpus_lines(folder):
        for m in brute.TRIGRAM.finditer(t):
            b = len(t[: m.start()].encode("utf-16-le")) // 2 + 1
            e = len(t[: m.end()].encode("utf-16-le")) // 2 + 1
            expected.append((fp, ln, b, e))
    assert rows(corpus_jobs.trigram_spans_utf16(spark, folder)) == srt(expected)


def test_rule_spans_over_corpus(spark, folder):
    rules = brute.rules(folder, exclude_trigram=False)
    expected = [
        (fp, ln, rid, b, e) for fp, _, _, ln, t in brute.corpus_lines(folder) for rid, _, rx in rules for b, e in brute.spans(rx, t)
    ]
    got = rows(corpus_jobs.rule_spans_over_corpus(spark, folder))
    assert got == srt(expected)
    trigram_id = [rid for rid, cat, _ in rules if cat == "TRIGRAM"][0]
    assert srt((a, b, c, d) for a, b, r, c, d in got if r == trigram_id) == rows(corpus_jobs.trigram_spans(spark, folder))


def test_sql_trigram_spans_is_the_variant_bag(spark, folder):
    expected = Counter(
        s for fp, test, split, _, t in brute.corpus_lines(folder) if (test, split) == ("bench_b", "whole") for s in brute.spans(brute.TRIGRAM, t)
    )
    got = Counter(tuple(r.col) for r in corpus_jobs.sql_trigram_spans(spark, folder).collect())
    assert got == expected


def test_presplit_consistency(spark, folder):
    import re

    whole = defaultdict(list)
    pieces = defaultdict(list)
    rec = re.compile(r'^([0-9]+),"((?:[^"]|"")*)"$')
    piece = re.compile(r'^([0-9]+),([0-9]+),"((?:[^"]|"")*)"$')
    for fp, test, split, ln, t in brute.corpus_lines(folder):
        if ln == 1 or t == "":
            continue
        if split == "whole" and (m := rec.match(t)):
            whole[(test, int(m.group(1)))].append(m.group(2).replace('""', '"'))
        if split == "split" and (m := piece.match(t)):
            pieces[(test, int(m.group(1)))].append((int(m.group(2)), fp, ln, m.group(3).replace('""', '"')))

    def squash(s):
        return re.sub(r"[ \t\r\n]", "", s)

    expected = []
    for key in set(whole) | set(pieces):
        joined = squash("".join(p[3] for p in sorted(pieces.get(key, [])))) if key in pieces else None
        same = joined is not None and any(squash(w) == joined for w in whole.get(key, []))
        expected.append((key[0], key[1], key in whole, len(pieces.get(key, [])), same))
    assert rows(corpus_jobs.presplit_consistency(spark, folder)) == srt(expected)


def _entities_by_doc(folder, articles):
    rules = brute.rules(folder)
    return {a["doc_id"]: brute.entities(rules, a["content"]) for a in articles}


def test_entity_sentences_and_sentiment(spark, folder, articles):
    ents = _entities_by_doc(folder, articles)
    lex = brute.lexicon(folder)
    placed, per_name = [], defaultdict(list)
    for a in articles:
        sents = brute.sentences(a["content"])
        for b, e, cat in ents[a["doc_id"]]:
            no = next((i + 1 for i, (sb, se) in enumerate(sents) if sb <= b and e <= se), None)
            placed.append((a["doc_id"], cat, b, e, no))
            if cat == "NAME" and no is not None:
                sb, se = sents[no - 1]
                per_name[a["content"][b - 1 : e - 1]].append(brute.sentence_value(a["content"][sb - 1 : se - 1], lex))
    assert rows(news_jobs.entity_sentences(spark, folder)) == srt(placed)
    expected = srt((k, len(v), round(sum(v) / len(v), 9)) for k, v in per_name.items())
    assert rows(news_jobs.entity_sentiment(spark, folder)) == expected


def test_overlaps_and_containment(spark, folder, articles):
    ents = _entities_by_doc(folder, articles)
    overlaps, contained = [], []
    for a in articles:
        es = ents[a["doc_id"]]
        for b1, e1, c1 in es:
            for b2, e2, c2 in es:
                if c1 < c2 and b1 < e2 and b2 < e1:
                    overlaps.append((a["doc_id"], c1, b1, e1, c2, b2, e2))
        for tb, te in brute.spans(brute.TRIGRAM, a["content"]):
            for b, e, c in es:
                if tb <= b and e <= te:
                    contained.append((a["doc_id"], tb, te, c, b, e))
    assert rows(news_jobs.overlapping_entity_spans(spark, folder)) == srt(overlaps)
    assert rows(news_jobs.trigram_entity_containment(spark, folder)) == srt(contained)


def test_entity_counts_and_top_entities(spark, folder, articles):
    ents = _entities_by_doc(folder, articles)
    mentions, docs, texts = Counter(), defaultdict(set), Counter()
    for a in articles:
        for b, e, c in ents[a["doc_id"]]:
            mentions[(a["source"], c)] += 1
            docs[(a["source"], c)].add(a["doc_id"])
            texts[(c, a["content"][b - 1 : e - 1])] += 1
    expected = srt((s, c, n, len(docs[(s, c)])) for (s, c), n in mentions.items())
    assert rows(news_jobs.entity_counts_by_source(spark, folder)) == expected
    top = []
    for cat in {c for c, _ in texts}:
        ranked = sorted(((-n, t) for (c, t), n in texts.items() if c == cat))[:20]
        top += [(cat, i + 1, t, -n) for i, (n, t) in enumerate(ranked)]
    assert rows(news_jobs.top_entities(spark, folder)) == srt(top)
    flat = sorted((a["doc_id"], b, e, c) for a in articles for b, e, c in ents[a["doc_id"]])
    structs = sorted((r.doc_id, r.col.location.begin, r.col.location.end, r.col.category) for r in news_jobs.sql_entity_structs(spark, folder).collect())
    assert structs == flat


def test_sentence_sentiment_reports(spark, folder, articles):
    lex = brute.lexicon(folder)
    scored = []
    for a in articles:
        for b, e in brute.sentences(a["content"]):
            scored.append((brute.sentence_value(a["content"][b - 1 : e - 1], lex), a["doc_id"], b, e, a["content"][b - 1 : e - 1], a))
    scored.sort(key=lambda x: (x[0], x[1], x[2]))
    expected = [(i + 1, d, b, e, v, s) for i, (v, d, b, e, s, _) in enumerate(scored[:20])]
    assert rows(news_jobs.most_negative_sentences(spark, folder)) == srt(expected)
    per_day = defaultdict(list)
    for v, d, _, _, _, a in scored:
        if a["published"] is not None:
            per_day[(a["source"], a["published"].date())].append((d, v))
    days = srt(
        (s, day, len({d for d, _ in xs}), len(xs), round(sum(v for _, v in xs) / len(xs), 9)) for (s, day), xs in per_day.items()
    )
    assert rows(news_jobs.sentiment_by_source_day(spark, folder)) == days


def test_arrival_lag(spark, folder):
    per = defaultdict(list)
    for r in brute.news_lines(folder):
        p = brute.published(r["value"])
        if p is not None:
            lag = r["arrived_at"] - p
            per[r["source"]].append(lag.days * 86_400_000_000 + lag.seconds * 1_000_000 + lag.microseconds)
    expected = srt(
        (s, len(xs), sum(x > 86_400_000_000 for x in xs), max(x // 1_000_000 for x in xs), sum(x < 0 for x in xs)) for s, xs in per.items()
    )
    assert rows(news_jobs.arrival_lag_by_source(spark, folder)) == expected


def test_article_upsert(spark, folder, scratch):
    versions = defaultdict(list)
    for r in brute.news_lines(folder):
        if r["cls"] in ("string", "number", "boolean", "null"):
            jid = r["value"].get("id")
            if isinstance(jid, str) and jid != "":
                versions[jid].append(r)
    expected = []
    for jid, vs in versions.items():
        cur = max(vs, key=lambda r: (r["arrived_at"], r["file_path"], r["line_no"]))
        expected.append((jid, cur["source"], cur["arrived_at"], brute.content_text(cur["value"]), len(vs)))
    assert rows(news_jobs.news_article_upsert(spark, folder, new_path=f"{scratch}/first")) == srt(expected)
    # Merging the same lines into the stored table again changes nothing.
    again = news_jobs.news_article_upsert(spark, folder, f"{scratch}/first", f"{scratch}/second")
    assert rows(again) == srt(expected)


def test_ingests_store_articles_and_quarantine(spark, folder, scratch):
    ingests = (
        (news_jobs.news_jsonl_ingest, news_jobs.news_jsonl_quarantine),
        (wiki_jobs.wiki_dump_ingest, wiki_jobs.wiki_dump_quarantine),
    )
    for number, (ingest, quarantine) in enumerate(ingests):
        root = f"{scratch}/{number}"
        articles = rows(ingest(spark, folder, root))
        assert articles and articles == rows(spark.read.parquet(f"{root}/articles"))
        assert rows(spark.read.parquet(f"{root}/quarantine")) == rows(quarantine(spark, folder))


def test_annotated_articles(spark, folder, scratch):
    lex = brute.lexicon(folder)
    rules = brute.rules(folder)
    got = {r.doc_id: r for r in news_jobs.annotate_news_articles(spark, folder, f"{scratch}/annotated").collect()}
    lines = [r for r in brute.news_lines(folder) if r["cls"] in ("string", "number", "boolean", "null")]
    assert sorted(got) == [r["id"] for r in lines]
    for r in lines:
        text = brute.content_text(r["value"]) or ""
        row = got[r["id"]]
        sents = brute.sentences(text)
        assert [tuple(s) for s in row.sentences] == sents
        assert [(e.location.begin, e.location.end, e.category) for e in row.entities] == brute.entities(rules, text)
        assert [(s.location.begin, s.location.end, s.sentiment_label, s.sentiment_value) for s in row.sentiments] == [
            (b, e, brute.LABELS[v], v) for b, e in sents for v in [brute.sentence_value(text[b - 1 : e - 1], lex)]
        ]


def test_wiki_article_stats_and_disagreement(spark, folder):
    import re

    rules = brute.rules(folder)
    ws = re.compile(r"\S+ \S+ \S+", re.ASCII)
    stats, diffs = [], []
    for i, _, text in brute.wiki_articles(folder):
        stats.append((i, len(text), len(brute.sentences(text)), len(brute.spans(brute.TRIGRAM, text)), len(brute.entities(rules, text))))
        whole = set(brute.spans(ws, text))
        split = set()
        for b, e in brute.sentences(text):
            split |= {(sb + b - 1, se + b - 1) for sb, se in brute.spans(ws, text[b - 1 : e - 1])}
        diffs += [(i, b, e, "whole") for b, e in whole - split] + [(i, b, e, "split") for b, e in split - whole]
    assert rows(wiki_jobs.wiki_article_stats(spark, folder)) == srt(stats)
    assert rows(wiki_jobs.split_disagreement_spans(spark, folder)) == srt(diffs)


def test_approximate_answers_stay_within_their_bounds(spark, folder, articles):
    per_source = defaultdict(set)
    occurrences = Counter()
    for a in articles:
        per_source[a["source"]]
        for m in brute.TRIGRAM.findall(a["content"]):
            per_source[a["source"]].add(m)
            occurrences[m] += 1
    approx = {r.source: r.approx_distinct for r in news_jobs.approx_distinct_trigrams(spark, folder).collect()}
    assert set(approx) == set(per_source)
    for s, seen in per_source.items():
        assert (approx[s] == 0) == (len(seen) == 0)
        assert abs(approx[s] - len(seen)) <= 0.05 * len(seen)
    n = sum(occurrences.values())
    reported = {r.trigram: r.approx_occurrences for r in news_jobs.approx_top_trigrams(spark, folder).collect()}
    for t, c in occurrences.items():
        if c > 0.001 * n:
            assert t in reported
        if c < 0.0005 * n:
            assert t not in reported
    for t, c in reported.items():
        assert abs(c - occurrences[t]) <= 0.0005 * n
    counts = [len(brute.spans(brute.TRIGRAM, a["content"])) for a in articles]
    total = sum(counts)
    mean = total / len(counts)
    sd = math.sqrt(sum((c - mean) ** 2 for c in counts) / len(counts))
    est = news_jobs.sampled_span_count_estimate(spark, folder, fraction=0.3, seed=7).first()
    assert est.articles == len(counts)
    assert est.sampled > 0
    assert abs(est.estimate - total) <= 5 * sd * len(counts) / math.sqrt(est.sampled) + 1


def test_quantiles_have_bounded_rank_error(spark, folder):
    counts = sorted(len(brute.spans(brute.TRIGRAM, t)) for _, _, t in brute.wiki_articles(folder))
    n = len(counts)
    for r in wiki_jobs.spans_per_article_quantiles(spark, folder).collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_email_parts(spark, folder, articles):
    import re

    rx = re.compile(r"(?P<local>[\w.+-]+)@(?P<domain>[\w-]+(?:\.[\w-]+)+)", re.ASCII)
    expected = []
    for a in articles:
        for no, m in enumerate(rx.finditer(a["content"]), start=1):
            for g in ("local", "domain"):
                expected.append((a["doc_id"], no, g, m.start(g) + 1, m.end(g) + 1))
    got = rows(news_jobs.email_parts(spark, folder))
    assert got == srt(expected)
    # The JVM's own regex with the same named groups finds the same texts.
    from pyspark.sql import functions as F
    from spanlake.functions.patterns import EMAIL_PARTS_PATTERN
    from spanlake.sources import news

    arts = news.news_articles(news.read_news_lines(spark, f"{folder}/news_lines.parquet"))
    jvm = arts.select(F.explode(F.regexp_extract_all("content", F.lit(EMAIL_PARTS_PATTERN), 1)).alias("local"))
    assert sorted(r.local for r in jvm.collect()) == sorted(
        a["content"][b - 1 : e - 1] for a in articles for d, _, g, b, e in expected if g == "local" and d == a["doc_id"]
    )
