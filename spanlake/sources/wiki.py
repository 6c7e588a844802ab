"""One-page-per-line wiki dumps: validation, numbering and parsing into articles.

A page line is a 14-character head, the title, the delimiter ``</title><text>``,
the article text and a 16-character tail.  Parsing cuts by position only: it
drops exactly 14 leading and 16 trailing characters, whatever they are, splits
at the first delimiter and does not unescape XML.  With ``p`` the 1-based
position of the first delimiter and ``n`` the line length, a line is valid when
``p >= 15`` and ``n >= p + 29``.  Both widths are parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.operators.numbering import number_rows

DELIMITER = "</title><text>"
HEAD_WIDTH = 14
TAIL_WIDTH = 16


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """The landed dump lines: file_path, line_no, line."""
    return spark.read.parquet(path).select("file_path", "line_no", "line")


def invalid_reason(line: Column, head: int = HEAD_WIDTH, tail: int = TAIL_WIDTH) -> Column:
    """Why a line is not a page (``no_delimiter``, ``short_head``, ``short_tail``), or null."""
    p = F.instr(line, DELIMITER)
    n = F.length(line)
    return (
        F.when(p == 0, F.lit("no_delimiter"))
        .when(p < head + 1, F.lit("short_head"))
        .when(n < p + len(DELIMITER) + tail - 1, F.lit("short_tail"))
    )


def validate_lines(lines: DataFrame, head: int = HEAD_WIDTH, tail: int = TAIL_WIDTH) -> DataFrame:
    """Every line flagged valid or malformed: file_path, line_no, valid, reason."""
    reason = invalid_reason(F.col("line"), head, tail)
    return lines.select("file_path", "line_no", reason.isNull().alias("valid"), reason.alias("reason"))


def _title(line: Column, head: int) -> Column:
    p = F.instr(line, DELIMITER)
    return F.substring(line, F.lit(head + 1), p - (head + 1))


def _text(line: Column, tail: int) -> Column:
    p = F.instr(line, DELIMITER)
    n = F.length(line)
    return F.substring(line, p + len(DELIMITER), n - p - len(DELIMITER) - tail + 1)


def ingest_dump(
    lines: DataFrame,
    mode: str = "fail",
    head: int = HEAD_WIDTH,
    tail: int = TAIL_WIDTH,
) -> tuple[DataFrame, DataFrame]:
    """Number every line in file and line order, then parse the valid ones.

    Returns (articles, quarantine).  Articles are ``id, title, text``; repeated
    pages on other lines stay separate articles.  In ``fail`` mode the job
    stops at the first malformed line it meets; in ``flag`` mode malformed lines
    go to the quarantine table with file_path, line_no, line and reason.
    """
    if mode not in ("fail", "flag"):
        raise ValueError(f"unknown mode {mode!r}; use 'fail' or 'flag'")
    numbered = number_rows(lines.select("file_path", "line_no", "line"), ["file_path", "line_no"], "id")
    reason = invalid_reason(F.col("line"), head, tail)
    checked = numbered.withColumn("reason", reason)
    if mode == "fail":
        checked = checked.withColumn(
            "reason",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(
                    F.concat(
                        F.lit("malformed wiki line "),
                        F.col("file_path"),
                        F.lit(":"),
                        F.col("line_no").cast("string"),
                        F.lit(" ("),
                        F.col("reason"),
                        F.lit(")"),
                    )
                ),
            ).otherwise(F.col("reason")),
        )
    articles = checked.where(F.col("reason").isNull()).select(
        "id", _title(F.col("line"), head).alias("title"), _text(F.col("line"), tail).alias("text")
    )
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "line", "reason"
    )
    return articles, quarantine


def malformed_lines(lines: DataFrame, head: int = HEAD_WIDTH, tail: int = TAIL_WIDTH) -> DataFrame:
    """Lines that are no page, with file_path, line_no, line and reason; nothing is numbered or shuffled."""
    return lines.select("file_path", "line_no", "line", invalid_reason(F.col("line"), head, tail).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def pages(lines: DataFrame, head: int = HEAD_WIDTH, tail: int = TAIL_WIDTH) -> DataFrame:
    """Title and text of the valid lines, parsed where they are, for jobs that return no article ids.

    ``page`` tells the rows apart within one job; it follows from the partition and the place in it.
    """
    valid = lines.where(invalid_reason(F.col("line"), head, tail).isNull())
    return valid.select(
        F.monotonically_increasing_id().alias("page"),
        _title(F.col("line"), head).alias("title"),
        _text(F.col("line"), tail).alias("text"),
    )


def wiki_articles(lines: DataFrame) -> DataFrame:
    """Articles of the valid lines (malformed lines skipped): id, title, text."""
    articles, _ = ingest_dump(lines, mode="flag")
    return articles
