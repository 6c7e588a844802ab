"""The trained sentence segmenter: alignment labels, held-out accuracy and span shape."""

from spanlake.operators import segmenter
from spanlake.sources import corpus


def test_pieces_label_the_candidates_they_end_at():
    text = "It works. Dr. No came!\nNext line here"
    labels = [y for _, y in segmenter.labelled_candidates(text, ["It works.", "Dr. No came!", "Next line here"])]
    # Candidates: "works." "Dr." "came!" and the newline after it; the newline sits at the same
    # place once white space is removed, so it is labelled an end too.
    assert labels == [1.0, 0.0, 1.0, 1.0]


def test_segments_are_trimmed_and_cover_the_text():
    model = segmenter.SentenceModel(weights=(0.0,) * len(segmenter.FEATURE_NAMES), intercept=1.0)
    text = "  One two.  Three!\n\nFour"
    spans = segmenter.segment(text, model)
    assert [text[b - 1 : e - 1] for b, e in spans] == ["One two.", "Three!", "Four"]


def test_held_out_boundaries_are_found(spark, sf001):
    files = corpus.read_corpus_files(spark, f"{sf001}/corpus_files.parquet")
    examples = segmenter.training_examples(files).cache()
    train, test = examples.randomSplit([0.8, 0.2], seed=11)
    model = segmenter.train(train)
    scores = segmenter.boundary_scores(test, model)
    assert scores["f1"] >= 0.95
    examples.unpersist()


def test_evaluation_holds_out_whole_articles(spark, monkeypatch):
    rows = [(article, float(k % 2)) for article in range(200) for k in range(3)]
    examples = spark.createDataFrame(rows, "article long, label double")
    sides = []
    monkeypatch.setattr(segmenter, "train", lambda part: sides.append({r.article for r in part.collect()}))
    monkeypatch.setattr(segmenter, "boundary_scores", lambda part, _: sides.append({r.article for r in part.collect()}) or {})
    scores = segmenter.evaluate(examples)
    trained, tested = sides
    assert trained and tested and not trained & tested
    assert len(trained | tested) == 200
    assert scores["train_candidates"] + scores["test_candidates"] == 600
