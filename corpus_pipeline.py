"""From raw documents to tokens: five stages, each written to shared storage before the next one reads it.

Every stage works on all documents that the stage before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.llm import bpe, decontamination, jobs, language, near_duplicates, personal_data
from spanlake.llm.storage import stored


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and label the others by their text."""
    model = language.train(docs.where(~jobs.held_out()))
    found = language.identify(docs, model)
    kept = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return kept.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates, by five-word shingles."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("number"), row, F.col("text")), "documents")
    groups = near_duplicates.near_duplicate_groups(numbered, id_column="number", text_column="text")
    kept = groups.where("kept").select(F.col("id").alias("number"))
    return numbered.join(kept, "number", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    marked = decontamination.mark_contamination(docs, jobs.table(spark, sf_dir, "benchmark"))
    return marked.where("not contaminated").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    redacted = personal_data.redact(docs, personal_data.train(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every document that is left, ready for training."""
    encoded = bpe.encode(docs, bpe.load_vocabulary(jobs.vocabulary_path()), carry=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
