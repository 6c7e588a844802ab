"""Ready-made jobs ``(spark, data_dir) -> DataFrame`` that apply the operators to whole stored tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.llm import (
    article_text,
    bpe,
    chat,
    decontamination,
    language,
    licenses,
    near_duplicates,
    personal_data,
    repeated_passages,
    vector_groups,
    web_archives,
)
from spanlake.llm.storage import new_folder

VOCABULARY_FILE = "byte_bpe_50k.json"

#: Labels of licences that are told by name alone, and the names.
LICENSE_NAMES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def held_out(id_column: str = "doc_id") -> Column:
    """A third of the documents, chosen by id, that language models are judged on and never learn from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by two-word shingles."""
    found = near_duplicates.near_duplicate_groups(
        table(spark, data_dir, "documents"), id_column="doc_id", text_column="text", shingle_words=2
    )
    return found.withColumnRenamed("id", "doc_id")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    marked = decontamination.mark_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), carry=["doc_id"]
    )
    named = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(named, 256).alias("items_sha256"),
        "contaminated",
        "hit_spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = table(spark, data_dir, "documents").withColumn("held_out", held_out())
    model = language.train(documents.where("not held_out"))
    found = language.identify(documents, model, carry=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score", "lang_spans")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = table(spark, data_dir, "documents")
    redactor = personal_data.train(documents)
    found = personal_data.find_personal_data(documents, redactor, carry=["doc_id"])

    def listed(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.begin, s.end)), ',')")

    plain = "filter(pii_spans, s -> s.plain)"
    counts = [
        F.expr(f"cast(size(filter(pii_spans, s -> s.plain and s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed("pii_spans").alias("spans"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its tokens and of the text decoded from them."""
    vocabulary = bpe.load_vocabulary(vocabulary_path())
    encoded = bpe.encode(table(spark, data_dir, "documents"), vocabulary, carry=["doc_id"])
    decoded = bpe.decode(encoded, vocabulary)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text"), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages as web archives with each repeated payload once, and read the archives back."""
    pages = table(spark, data_dir, "pages")
    records = pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    folder = new_folder(pages, "archives")
    web_archives.write_archives(web_archives.mark_revisits(records), folder)
    resolved = web_archives.resolve_revisits(web_archives.read_archives(spark, folder, payloads=False))
    return resolved.select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = article_text.extract_articles(table(spark, data_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all labelled embeddings."""
    found = vector_groups.near_duplicate_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumnRenamed("id", "vec_id")


def documents_with_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share a passage of 50 words or more with another one, and where."""
    found = repeated_passages.repeated_passages(table(spark, data_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations with legal turns, rendered for training."""
    found = chat.format_conversations(table(spark, data_dir, "conversations"))
    return found.withColumnRenamed("conversation", "conv_id")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes, and the share of its words that belongs to such wording."""
    templates = [*LICENSE_NAMES, *licenses.TEMPLATES]
    found = licenses.find_licenses(table(spark, data_dir, "documents"), templates, carry=["doc_id"])
    names = ", ".join(f"'{name}'" for _, name in LICENSE_NAMES)
    named = found.withColumn("named", F.expr(f"filter(license_spans, s -> s.template in ({names}))"))

    def labels(spans: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{spans}.label")), ",")

    # Spans are in order of begin: each adds the words beyond the furthest end before it.
    covered = F.expr(
        "aggregate(license_spans, struct(0L as words, 0L as upto), (a, s) -> struct("
        "a.words + greatest(s.end - greatest(s.begin, a.upto), 0L) as words, greatest(a.upto, s.end) as upto), a -> a.words)"
    )
    return named.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.begin").alias("first_word"),
        F.array_max("named.begin").alias("last_word"),
        labels("named").alias("base_labels"),
        labels("license_spans").alias("labels"),
        F.when(F.col("n_words") > 0, covered / F.col("n_words")).otherwise(0.0).alias("score"),
        "license_spans",
    )
