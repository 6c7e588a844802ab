"""Builders for the DuckDB statements that state the jobs' results independently.

DuckDB has no function that returns match positions either, so spans are
derived from the matched texts and the gaps between them: the end of match i is
1 plus the summed lengths of all gaps and matches up to it.  This holds for
patterns that never match the empty string.
"""

from __future__ import annotations

# JSON white space and the characters trimmed from the end of a sentence, spelled for DuckDB.
JSON_SPACE = "' ' || chr(9) || chr(13) || chr(10)"
TRAILING_SPACE = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def span_sql(source_sql: str, keys: str, text: str, pattern: str, trim: bool = False) -> str:
    """Rows (keys, match_no, m, span_begin, span_end) of every match of ``pattern`` in ``text``.

    ``trim`` removes trailing white space from each match, as the sentence rule does.
    """
    matched = f"rtrim(m, {TRAILING_SPACE})" if trim else "m"
    return f"""
SELECT {keys}, i + 1 AS match_no, {matched} AS m,
       CAST(e - length(m) AS INTEGER) AS span_begin,
       CAST(e - length(m) + length({matched}) AS INTEGER) AS span_end
FROM (
  SELECT {keys}, i, m, 1 + sum(length(g) + coalesce(length(m), 0)) OVER (PARTITION BY {keys} ORDER BY i) AS e
  FROM (
    SELECT {keys}, unnest(ms) AS m, unnest(gs) AS g, unnest(range(len(gs))) AS i
    FROM (
      SELECT {keys}, regexp_extract_all({text}, '{pattern}') AS ms, string_split_regex({text}, '{pattern}') AS gs
      FROM ({source_sql}) WHERE {text} IS NOT NULL
    )
  )
)
WHERE m IS NOT NULL
"""


def rule_span_sql(source_sql: str, key: str, text: str, rules_sql: str) -> str:
    """Rows (keys, rule_id, category, span_begin, span_end): every rule's matches in every text.

    ``rules_sql`` yields rule_id, category and pattern; each rule scans each
    text on its own, and offsets are summed per (text, rule).
    """
    return f"""
SELECT a.{key.replace(', ', ', a.')}, s.rule_id, s.category, s.span_begin, s.span_end
FROM ({source_sql}) a,
LATERAL (
  SELECT rule_id, category, CAST(e - length(m) AS INTEGER) AS span_begin, CAST(e AS INTEGER) AS span_end FROM (
    SELECT rule_id, category, i, m,
           1 + sum(length(g) + coalesce(length(m), 0)) OVER (PARTITION BY rule_id ORDER BY i) AS e
    FROM (
      SELECT rule_id, category, unnest(regexp_extract_all(a.{text}, pattern)) AS m,
             unnest(string_split_regex(a.{text}, pattern)) AS g,
             unnest(range(len(string_split_regex(a.{text}, pattern)))) AS i
      FROM ({rules_sql})
    )
  ) WHERE m IS NOT NULL
) s
WHERE a.{text} IS NOT NULL
"""
