"""The corpus pipeline from documents to tokens, on rows made up for the test."""

import random

import corpus_pipeline
from spanlake.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, __text string, row_number int, id int, n_words int"
WORDS = {"en": "the of and house with from water this that people".split(), "de": "der die und haus mit von wasser dieser nicht leute".split()}


def stored_tables(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    items = [(1, " ".join(WORDS["en"][::-1] * 3))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_all_stages_take_effect(spark, scratch):
    """Copies, a document without letters, one from the benchmark, personal data, nulls, and columns with clashing names."""
    source = random.Random(4)
    texts = [(lang, " ".join(source.choices(words, k=60))) for lang, words in WORDS.items() for _ in range(40)]
    texts += [texts[0], ("en", "12 34 56"), ("en", " ".join(WORDS["en"][::-1] * 3)), ("en", None)]
    texts.append((None, texts[1][1] + " write to a.b@example.org"))
    rows = [(i, text, lang, None, len(text or ""), "own", i, 7, None) for i, (lang, text) in enumerate(texts)]
    docs, kept = stored_tables(spark, scratch, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch), name)
        found = docs.collect()
        assert docs.columns == [column.split()[0] for column in SCHEMA.split(", ")]
        assert all(r["__text"] == "own" and r.row_number == r.doc_id for r in found)
        kept[name] = {r.doc_id: r.text for r in found}
    assert not {81, 83} & set(kept["language_id"])
    assert len({0, 80} & set(kept["near_dedup"])) == 1
    assert 82 in kept["near_dedup"] and 82 not in kept["decontamination"]
    assert not any("@" in text for text in kept["pii"].values())
    tokens = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in tokens.collect()} == set(kept["pii"])


def test_empty_table(spark, scratch):
    stored_tables(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
