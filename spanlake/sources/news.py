"""News JSON lines as landed by a collector: re-delivery removal, classification and parsing.

A landed row is ``file_path, line_no, source, arrived_at, line``.  Rows equal in
``(file_path, line_no)`` are copies of one delivery, so one copy is kept.  Lines
are parsed on the JVM with ``try_parse_json`` into a variant; the top-level
``content`` field then decides the line's class:

``blank``       empty or only JSON white space
``invalid``     not exactly one JSON value
``not_object``  a JSON value that is not an object
``missing``     an object without top-level ``content``
``string``, ``number``, ``boolean``, ``null``, ``object``, ``array``
                the JSON type of ``content``

A line is an article when content is a string, number, boolean or null; the
content value is the unescaped string, the number or boolean as text, or null: an
integer keeps all its digits, any other number is written as a 64-bit float.
A line in which an object repeats a key is invalid.
One leading U+FEFF is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.operators.numbering import number_rows

NEWS_COLUMNS = ("file_path", "line_no", "source", "arrived_at", "line")
ARTICLE_CLASSES = ("string", "number", "boolean", "null")
_JSON_SPACE = " \t\r\n"
# Publication times are ISO text in UTC with second precision.
_ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def read_news_lines(spark: SparkSession, path: str) -> DataFrame:
    """The landed news lines."""
    return spark.read.parquet(path).select(*NEWS_COLUMNS)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per delivered line; copies share (file_path, line_no) and all other columns."""
    return lines.dropDuplicates(["file_path", "line_no"])


def without_bom(line: Column) -> Column:
    """The line with one leading byte-order mark removed."""
    return F.regexp_replace(line, r"^\x{FEFF}", "")


def _json_type(variant: Column) -> Column:
    """Coarse JSON type of a variant value: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(variant)
    return (
        F.when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def _published_text(json_value: Column) -> Column:
    raw = F.try_variant_get(json_value, "$.published", "string")
    is_string = F.schema_of_variant(F.try_variant_get(json_value, "$.published", "variant")) == "STRING"
    return F.when(is_string & F.regexp_like(raw, F.lit(_ISO_UTC)), raw)


def published_at(json_value: Column) -> Column:
    """The top-level ``published`` instant, when it is ISO text in UTC (``Z`` read as the offset)."""
    return F.try_to_timestamp(_published_text(json_value), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def published_day(json_value: Column) -> Column:
    """The UTC calendar day of ``published``, whatever the session time zone."""
    return F.to_date(F.substring(_published_text(json_value), 1, 10))


def json_id(json_value: Column) -> Column:
    """The top-level ``id`` when it is a non-empty JSON string."""
    raw = F.try_variant_get(json_value, "$.id", "string")
    is_string = F.schema_of_variant(F.try_variant_get(json_value, "$.id", "variant")) == "STRING"
    return F.when(is_string & (raw != ""), raw)


def with_line_class(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``line_class``, ``content``, ``published``, ``published_day``, ``json_id`` and ``is_object``.

    The line is parsed once into a variant; every field is read from that
    variant in a second projection, and the variant itself is not kept.
    """
    text = without_bom(F.col(line_col))
    # Follows the line's value when the line is parsed as the first item of an array; no line holds its own hash.
    end_mark = F.xxhash64(text).cast("string")
    framed = F.concat(F.lit("["), text, F.lit(', "'), end_mark, F.lit('"]'))
    parsed = (
        lines.withColumn("_trimmed", F.trim(text, F.lit(_JSON_SPACE)))
        .withColumn("_framed", F.try_parse_json(framed))
        .withColumn("_json", F.try_variant_get("_framed", "$[0]", "variant"))
    )
    variant = F.col("_json")
    trimmed = F.col("_trimmed")
    top = _json_type(variant)
    # The line was parsed inside an array, before a mark: the mark comes second only after exactly one value.
    single = F.coalesce(F.try_variant_get("_framed", "$[1]", "string") == end_mark, F.lit(False))
    content = F.try_variant_get(variant, "$.content", "variant")
    line_class = (
        F.when(trimmed == "", F.lit("blank"))
        .when(variant.isNull() | ~single, F.lit("invalid"))
        .when(top != "object", F.lit("not_object"))
        .when(content.isNull(), F.lit("missing"))
        .otherwise(_json_type(content))
    )
    # A variant drops the zeros of 5.0 and the last digits of very long integers; this function keeps them.
    number = F.trim(F.get_json_object(text, "$.content"), F.lit('"'))
    value = F.when(line_class == "number", number).otherwise(F.try_variant_get(variant, "$.content", "string"))
    is_object = (trimmed != "") & variant.isNotNull() & single & (top == "object")
    classified = parsed.select(
        *[c for c in lines.columns],
        line_class.alias("line_class"),
        F.when(line_class.isin(*ARTICLE_CLASSES), value).alias("content"),
        F.when(is_object, published_at(variant)).alias("published"),
        F.when(is_object, published_day(variant)).alias("published_day"),
        F.when(is_object, json_id(variant)).alias("json_id"),
        F.coalesce(is_object, F.lit(False)).alias("is_object"),
    )
    return classified


def classify_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with their class and parsed fields (see :func:`with_line_class`)."""
    return with_line_class(distinct_lines(lines))


def line_class_counts(lines: DataFrame) -> DataFrame:
    """Lines per outlet and class, to audit what the collector landed."""
    return (
        with_line_class(distinct_lines(lines))
        .groupBy("source", "line_class")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with a gapless id in (file_path, line_no) order, classified.

    Columns: id, file_path, line_no, source, arrived_at, line, line_class,
    content, published, json_id and is_object.  Lines are parsed once, before
    the numbered table is materialised, so later jobs read stored fields.
    """
    return number_rows(lines, ["file_path", "line_no"], "id", dedupe=True, prepare=with_line_class)


def ingest_news(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Articles ``(id, content)`` and the quarantine of malformed lines with their reason."""
    numbered = numbered_lines(lines)
    valid = F.col("line_class").isin(*ARTICLE_CLASSES)
    malformed = numbered.where(~valid).select("file_path", "line_no", "line", F.col("line_class").alias("reason"))
    return numbered.where(valid).select("id", "content"), malformed


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines that are no article, with file_path, line_no, line and reason; nothing is numbered."""
    return classify_lines(lines).where(~F.col("line_class").isin(*ARTICLE_CLASSES)).select(
        "file_path", "line_no", "line", F.col("line_class").alias("reason")
    )


def articles_by_line(lines: DataFrame) -> DataFrame:
    """Articles with non-null content, known by file_path and line_no.

    For jobs that return no article ids: the texts are neither sorted into id order nor written.
    """
    return classify_lines(lines).where(
        F.col("line_class").isin(*ARTICLE_CLASSES) & F.col("content").isNotNull()
    ).select("file_path", "line_no", "source", "arrived_at", "content", "published", "published_day")


def news_articles(lines: DataFrame) -> DataFrame:
    """Articles with non-null content, for text jobs.

    Columns: doc_id, file_path, line_no, source, arrived_at, content, published
    (an instant) and published_day (its UTC date).
    Versions that share a JSON id are separate articles.
    """
    numbered = numbered_lines(lines)
    return numbered.where(
        F.col("line_class").isin(*ARTICLE_CLASSES) & F.col("content").isNotNull()
    ).select(
        F.col("id").alias("doc_id"),
        "file_path",
        "line_no",
        "source",
        "arrived_at",
        "content",
        "published",
        "published_day",
    )


def redelivery_report(lines: DataFrame) -> DataFrame:
    """Per landed file: all rows, distinct lines and exact re-deliveries."""
    return lines.groupBy("file_path").agg(
        F.first("source").alias("source"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("lines"),
    ).withColumn("redelivered", F.col("rows") - F.col("lines"))
