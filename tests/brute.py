"""Straightforward single-process versions of the jobs, used only to check them.

Everything here reads the Parquet tables with pandas and loops over rows in
plain Python: slow, but simple enough to trust.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime, timezone

import pandas as pd

TRIGRAM = re.compile(r"\w+ \w+ \w+", re.ASCII)
SENTENCE = re.compile(r"\S[^\n]*?(?:[.!?] |\n|\Z)", re.ASCII)
TOKEN = re.compile(r"[a-z]+")
LABELS = ["very negative", "negative", "neutral", "positive", "very positive"]
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$")


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def spans(pattern, text):
    return [(m.start() + 1, m.end() + 1) for m in pattern.finditer(text)]


def sentences(text):
    out = []
    for m in SENTENCE.finditer(text):
        kept = m.group(0).rstrip(" \t\n\r\f\v")
        out.append((m.start() + 1, m.start() + 1 + len(kept)))
    return out


def corpus_lines(folder):
    out = []
    for r in table(folder, "corpus_files").itertuples():
        parts = re.split(r"\r\n|\r|\n", r.content)
        if parts[-1] == "":
            parts = parts[:-1]
        out += [(r.file_path, r.test, r.split, i + 1, t) for i, t in enumerate(parts)]
    return out


def rules(folder, exclude_trigram=True):
    out = []
    for r in table(folder, "span_rules").itertuples():
        if exclude_trigram and r.category == "TRIGRAM":
            continue
        out.append((int(r.rule_id), r.category, re.compile(r.pattern.replace(r"\z", r"\Z"), re.ASCII)))
    return out


def entities(rule_list, text):
    """Sorted distinct (begin, end, category)."""
    found = set()
    for _, cat, rx in rule_list:
        for b, e in spans(rx, text):
            found.add((b, e, cat))
    return sorted(found)


def lexicon(folder):
    pairs = set()
    for r in table(folder, "sentiment_lexicon").itertuples():
        pairs.add((r.token.strip(" \t\r\n\f\v").lower(), int(r.weight)))
    weights = defaultdict(int)
    for t, w in pairs:
        weights[t] += w
    return dict(weights)


def sentence_value(text, lex):
    score = sum(lex.get(t, 0) for t in TOKEN.findall(text.lower()))
    return max(0, min(4, 2 + score))


def _reject(_):
    raise ValueError("not JSON")


def classify(line):
    t = line[1:] if line.startswith("﻿") else line
    if t.strip(" \t\r\n") == "":
        return "blank", None
    try:
        value = json.loads(t, parse_constant=_reject)
    except ValueError:
        return "invalid", None
    if not isinstance(value, dict):
        return "not_object", value
    if "content" not in value:
        return "missing", value
    c = value["content"]
    if isinstance(c, bool):
        return "boolean", value
    if c is None:
        return "null", value
    if isinstance(c, str):
        return "string", value
    if isinstance(c, (int, float)):
        return "number", value
    return ("object" if isinstance(c, dict) else "array"), value


def content_text(value):
    c = value["content"]
    if isinstance(c, bool):
        return "true" if c else "false"
    if c is None or isinstance(c, str):
        return c
    return str(c)


def utc(ts):
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts.to_pydatetime()


def news_lines(folder):
    """Distinct lines in (file_path, line_no) order with id, class and parsed value."""
    df = table(folder, "news_lines").drop_duplicates(["file_path", "line_no"])
    df = df.sort_values(["file_path", "line_no"], key=lambda s: s.map(lambda v: v.encode() if isinstance(v, str) else v))
    out = []
    for i, r in enumerate(df.itertuples(), start=1):
        cls, value = classify(r.line)
        out.append(dict(id=i, file_path=r.file_path, line_no=int(r.line_no), source=r.source,
                        arrived_at=utc(r.arrived_at), line=r.line, cls=cls, value=value))
    return out


def published(value):
    if not isinstance(value, dict):
        return None
    p = value.get("published")
    if isinstance(p, str) and ISO.match(p):
        return datetime.strptime(p, "%Y-%m-%dT%H:%M:%SZ")
    return None


def news_articles(folder):
    out = []
    for r in news_lines(folder):
        if r["cls"] in ("string", "number", "boolean", "null"):
            c = content_text(r["value"])
            if c is not None:
                out.append(dict(r, doc_id=r["id"], content=c, published=published(r["value"])))
    return out


def wiki_articles(folder):
    df = table(folder, "wiki_dump_lines")
    df = df.sort_values(["file_path", "line_no"], key=lambda s: s.map(lambda v: v.encode() if isinstance(v, str) else v))
    out = []
    for i, r in enumerate(df.itertuples(), start=1):
        line = r.line
        p = line.find("</title><text>") + 1
        n = len(line)
        if p >= 15 and n >= p + 29:
            out.append((i, line[14 : p - 1], line[p + 13 : n - 16]))
    return out


def now_utc():
    return datetime.now(timezone.utc)
