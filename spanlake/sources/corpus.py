"""Benchmark corpus stored as whole files, one row per file, and as plain text files.

A corpus table has ``file_path``, ``test`` (dataset), ``split`` (variant) and
``content`` (the whole file text).  Lines are cut at LF, CRLF or a lone CR; a
terminator at the very end of a file adds no line and an empty file has none.
Cutting is a generator (``posexplode``) over each file, so it runs where the
file is read; the lines are then hash-partitioned on their key so that one big
file does not leave all of its lines, and all later regex work, in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.operators.numbering import number_rows
from spanlake.session import shuffle_partitions

LINE_TERMINATOR = r"\r\n|\r|\n"
CORPUS_COLUMNS = ("file_path", "test", "split", "content")


def read_corpus_files(spark: SparkSession, path: str) -> DataFrame:
    """The corpus table of whole files."""
    return spark.read.parquet(path).select(*CORPUS_COLUMNS)


def line_array(content: Column) -> Column:
    """The lines of a file's text, without terminators; a final terminator adds no line.

    One final terminator is cut off first, so the text is split only once.
    """
    n = F.length(content)
    body = (
        F.when(content.endswith("\r\n"), F.substring(content, F.lit(1), n - 2))
        .when(content.endswith("\n") | content.endswith("\r"), F.substring(content, F.lit(1), n - 1))
        .otherwise(content)
    )
    return F.when(content == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, LINE_TERMINATOR, -1))


def cut_lines(files: DataFrame, spread: bool = True) -> DataFrame:
    """One row per physical line: file_path, test, split, line_no (1-based) and text."""
    exploded = files.select(
        "file_path", "test", "split", F.posexplode(line_array(F.col("content"))).alias("pos", "text")
    ).select(
        "file_path",
        "test",
        "split",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "text",
    )
    if spread:
        n = shuffle_partitions(files.sparkSession)
        exploded = exploded.repartition(n, "file_path", "line_no")
    return exploded


def scan_text_lines(files: DataFrame) -> DataFrame:
    """Every line of every corpus file, cut where the file is read."""
    return cut_lines(files, spread=False)


def scan_corpus_variant(files: DataFrame, test: str = "bench_b", split: str = "whole") -> DataFrame:
    """Lines of one dataset and variant only; the filter reaches the file scan.

    An unknown dataset or variant gives no rows.
    """
    chosen = files.where((F.col("test") == F.lit(test)) & (F.col("split") == F.lit(split)))
    return cut_lines(chosen, spread=False).select("file_path", "line_no", "text")


def number_corpus_lines(files: DataFrame) -> DataFrame:
    """Lines with a global, gapless id in (file_path, line_no) order."""
    lines = cut_lines(files, spread=False).select("file_path", "line_no", "text")
    return number_rows(lines, ["file_path", "line_no"], "id").select(
        "id", "file_path", "line_no", "text"
    )


def corpus_line_count(files: DataFrame) -> DataFrame:
    """Files and lines per dataset and variant, counting files without lines.

    Only the number of lines of each file is needed, so nothing is exploded.
    """
    per_file = files.select("test", "split", F.size(line_array(F.col("content"))).alias("lines"))
    return per_file.groupBy("test", "split").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("lines").cast("bigint").alias("line_count")
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one declared, nullable string column ``text``, one row per line.

    Header lines are data; quotes and commas are ordinary characters.
    """
    return spark.read.schema("text string").text(path)


def read_text_variant(spark: SparkSession, root: str, test: str, split: str) -> DataFrame:
    """Lines of one dataset and variant from plain text files laid out as ``test=<t>/split=<s>/``.

    The folder names become partition columns, so the filter prunes whole
    folders before any file is opened.  Columns: text, test, split.
    """
    lines = spark.read.text(root)
    return lines.where((F.col("test") == F.lit(test)) & (F.col("split") == F.lit(split))).select(
        F.col("value").alias("text"), "test", "split"
    )


# A whole-variant record: digits, a comma, then one double-quoted field to the end of the line.
_RECORD_HEAD = r"^([0-9]+),\""
# A split-variant piece: article digits, piece digits, then the quoted field.
_PIECE_HEAD = r"^([0-9]+),([0-9]+),\""


def _quoted_field(line: Column, head_pattern: str) -> tuple[Column, Column]:
    """(is_well_formed, unescaped field) for a line made of a head and one quoted field."""
    head_len = F.length(F.regexp_extract(line, head_pattern, 0))
    inner = F.substring(line, head_len + 1, F.length(line) - head_len - 1)
    ok = (
        F.regexp_like(line, F.lit(head_pattern))
        & (F.length(line) >= head_len + 1)
        & line.endswith('"')
        & (F.instr(F.replace(inner, F.lit('""'), F.lit("")), '"') == 0)
    )
    return ok, F.replace(inner, F.lit('""'), F.lit('"'))


def parse_whole_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split whole-variant lines into (records, quarantine).

    The first line of each file is a header and empty lines are skipped.  A
    record is ``digits,"text"`` where inner quotes are doubled; anything else
    (for example the pieces of a text broken by a lone CR) is quarantined with
    its file_path, line_no and line.
    """
    body = lines.where((F.col("line_no") > 1) & (F.col("text") != ""))
    ok, field = _quoted_field(F.col("text"), _RECORD_HEAD)
    article_id = F.expr(f"try_cast(regexp_extract(text, '{_RECORD_HEAD}', 1) AS BIGINT)")
    checked = body.select("*", ok.alias("_ok"), article_id.alias("article_id"), field.alias("_field"))
    good = checked.where(F.col("_ok") & F.col("article_id").isNotNull())
    records = good.select(
        "test", "file_path", "line_no", "article_id", F.col("_field").alias("text")
    )
    quarantine = checked.where(~(F.col("_ok") & F.col("article_id").isNotNull())).select(
        "file_path", "line_no", F.col("text").alias("line")
    )
    return records, quarantine


def parse_split_pieces(lines: DataFrame) -> DataFrame:
    """Split-variant pieces: test, file_path, line_no, article_id, piece_no, text.

    Header and empty lines are skipped; lines of another form are ignored.
    """
    body = lines.where((F.col("line_no") > 1) & (F.col("text") != ""))
    ok, field = _quoted_field(F.col("text"), _PIECE_HEAD)
    article_id = F.expr(f"try_cast(regexp_extract(text, '{_PIECE_HEAD}', 1) AS BIGINT)")
    piece_no = F.expr(f"try_cast(regexp_extract(text, '{_PIECE_HEAD}', 2) AS BIGINT)")
    return (
        body.select(
            "test",
            "file_path",
            "line_no",
            article_id.alias("article_id"),
            piece_no.alias("piece_no"),
            field.alias("text"),
            ok.alias("_ok"),
        )
        .where(F.col("_ok") & F.col("article_id").isNotNull() & F.col("piece_no").isNotNull())
        .drop("_ok")
    )


def corpus_csv_parse(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole-variant files parsed into article records, with malformed lines set aside."""
    lines = cut_lines(files.where(F.col("split") == F.lit("whole")), spread=False)
    return parse_whole_records(lines)


def presplit_consistency(files: DataFrame) -> DataFrame:
    """Per dataset and article id: does the split variant hold the whole variant's text?

    Texts are compared after removing all white space (space, tab, CR, LF);
    pieces are joined in piece order.  An id with several whole records is
    consistent if any of them matches.  Whole texts are reduced to SHA-256
    digests where they are read, so only 32 bytes per record cross the
    shuffle; only the pieces, which must be put in order, move as text.
    """
    whitespace = r"[ \t\r\n]"
    lines = cut_lines(files.where(F.col("split").isin("whole", "split")))
    whole, _ = parse_whole_records(lines.where(F.col("split") == "whole"))
    pieces = parse_split_pieces(lines.where(F.col("split") == "split"))

    joined_pieces = pieces.groupBy("test", "article_id").agg(
        F.count(F.lit(1)).alias("pieces"),
        F.array_sort(F.collect_list(F.struct("piece_no", "file_path", "line_no", "text"))).alias("_parts"),
    ).select(
        "test",
        "article_id",
        "pieces",
        F.sha2(
            F.regexp_replace(F.array_join(F.transform("_parts", lambda p: p["text"]), ""), whitespace, ""), 256
        ).alias("_split_digest"),
    )
    whole_digests = whole.select(
        "test", "article_id", F.sha2(F.regexp_replace("text", whitespace, ""), 256).alias("_whole_digest")
    )
    both = whole_digests.join(joined_pieces, ["test", "article_id"], "full_outer")
    return both.groupBy("test", "article_id").agg(
        F.max(F.col("_whole_digest").isNotNull()).alias("in_whole"),
        F.coalesce(F.max("pieces"), F.lit(0)).cast("bigint").alias("pieces"),
        F.coalesce(
            F.max(
                F.col("_whole_digest").isNotNull()
                & F.col("_split_digest").isNotNull()
                & (F.col("_whole_digest") == F.col("_split_digest"))
            ),
            F.lit(False),
        ).alias("same"),
    )
