"""A trained sentence segmenter: logistic regression over boundary candidates.

The benchmark corpus holds each article twice: whole, and cut into sentences
by an outside tool.  Aligning the two (after removing white space, the pieces
joined in order equal the whole text) marks which candidate positions in the
whole text are real sentence ends.  Candidates are runs of ``.``, ``!`` or ``?``
followed by white space or the end of the text, and newlines.

Training is a Spark ML job over all candidates of all articles.  The learned
model is a handful of coefficients, so applying it needs no model server: the
coefficients travel with an Arrow column function that scores each text's
candidates and cuts the text there, map-only.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlake.functions.batches import in_slices
from spanlake.functions.spans import SPAN_ARRAY_TYPE, _span_list_array
from spanlake.sources import corpus

FEATURE_NAMES = (
    "period", "exclamation", "question", "newline", "at_end", "next_upper", "next_lower", "next_digit",
    "next_newline", "word_length", "word_capitalised", "word_short", "word_has_digit",
)
_CANDIDATE = re.compile(r"[.!?]+(?=\s|\Z)|\n")
_PIECE_SPACE = " \t\r\n"
_INLINE_SPACE = " \t\r\f\v"

EXAMPLE_TYPE = T.ArrayType(
    T.StructType([T.StructField("features", T.ArrayType(T.DoubleType())), T.StructField("label", T.DoubleType())])
)


def candidates(text: str):
    """(index of the last character before the candidate end, feature vector) for each candidate."""
    out = []
    n = len(text)
    for m in _CANDIDATE.finditer(text):
        i = m.end() - 1
        ch = text[i]
        j = i + 1
        while j < n and text[j] in _INLINE_SPACE:
            j += 1
        nxt = text[j] if j < n else ""
        k = m.start() - 1
        while k >= 0 and not text[k].isspace():
            k -= 1
        word = text[k + 1 : m.start()]
        features = (
            ch == ".", ch == "!", ch == "?", ch == "\n", nxt == "", nxt.isupper(), nxt.islower(), nxt.isdigit(),
            nxt == "\n", min(len(word), 12) / 12.0, word[:1].isupper(), len(word) <= 2,
            any(c.isdigit() for c in word),
        )
        out.append((i, [float(x) for x in features]))
    return out


def labelled_candidates(text: str, pieces: list[str]):
    """Candidates of a whole text labelled 1.0 where a piece of the split variant ends."""
    solid = [0, *accumulate(0 if c in _PIECE_SPACE else 1 for c in text)]
    lengths = [sum(0 if c in _PIECE_SPACE else 1 for c in p) for p in pieces]
    ends = set(accumulate(lengths[:-1]))
    return [(f, 1.0 if solid[i + 1] in ends else 0.0) for i, f in candidates(text)]


_EXAMPLE_ARROW = pa.list_(pa.struct([("features", pa.list_(pa.float64())), ("label", pa.float64())]))


@F.arrow_udf(EXAMPLE_TYPE)
@in_slices
def _examples(texts: pa.Array, pieces: pa.Array) -> pa.Array:
    out = []
    for text, parts in zip(texts.to_pylist(), pieces.to_pylist()):
        if text is None or parts is None:
            out.append([])
        else:
            out.append([{"features": f, "label": y} for f, y in labelled_candidates(text, parts)])
    return pa.array(out, type=_EXAMPLE_ARROW)


def training_examples(files: DataFrame) -> DataFrame:
    """One row per candidate of every consistently pre-split article: article (a hash of its text), features (vector), label.

    Articles whose pieces do not add up to their whole text are left out.
    """
    whitespace = r"[ \t\r\n]"
    lines = corpus.cut_lines(files.where(F.col("split").isin("whole", "split")))
    whole, _ = corpus.parse_whole_records(lines.where(F.col("split") == "whole"))
    pieces = corpus.parse_split_pieces(lines.where(F.col("split") == "split"))
    grouped = pieces.groupBy("test", "article_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("piece_no", "file_path", "line_no", "text"))), lambda p: p["text"]
        ).alias("pieces")
    )
    joined = whole.join(grouped, ["test", "article_id"]).where(
        F.regexp_replace("text", whitespace, "") == F.regexp_replace(F.array_join("pieces", ""), whitespace, "")
    )
    # Candidates are few per article; this per-row helper only aligns the two variants.
    examples = joined.select(F.xxhash64("text").alias("article"), F.explode(_examples("text", "pieces")).alias("e"))
    return examples.select("article", array_to_vector("e.features").alias("features"), F.col("e.label").alias("label"))


@dataclass(frozen=True)
class SentenceModel:
    """Logistic-regression weights over :data:`FEATURE_NAMES`."""

    weights: tuple[float, ...]
    intercept: float
    threshold: float = 0.5

    def is_boundary(self, features) -> bool:
        """Probability above the threshold, decided on the linear score (no overflow)."""
        z = self.intercept + sum(w * x for w, x in zip(self.weights, features))
        return z > math.log(self.threshold / (1.0 - self.threshold))


def train(examples: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> SentenceModel:
    """Fit the boundary classifier on labelled candidates (a distributed Spark ML job).

    The candidates are nearly separable; a small L2 penalty keeps the weights
    finite and lets the optimiser stop after a few dozen iterations.
    """
    fitted = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter
    ).fit(examples)
    return SentenceModel(tuple(float(w) for w in fitted.coefficients.toArray()), float(fitted.intercept))


def segment(text: str, model: SentenceModel):
    """Sentence spans (1-based, end-exclusive) with leading and trailing white space trimmed."""
    cuts = [i + 1 for i, f in candidates(text) if model.is_boundary(f)]
    spans = []
    start = 0
    for end in [*cuts, len(text)]:
        piece = text[start:end]
        lead = len(piece) - len(piece.lstrip())
        kept = piece.strip()
        if kept:
            spans.append((start + lead + 1, start + lead + len(kept) + 1))
        start = end
    return spans


def sentence_function(model: SentenceModel):
    """Arrow column function: the model's sentence spans of each text."""

    @F.arrow_udf(SPAN_ARRAY_TYPE)
    @in_slices
    def model_sentences(col: pa.Array) -> pa.Array:
        return _span_list_array(col.to_pylist(), lambda s: segment(s, model))

    return model_sentences


def model_sentence_rows(df: DataFrame, text_col: str, keys, model: SentenceModel) -> DataFrame:
    """One row per predicted sentence: the keys, span_begin and span_end."""
    spans = F.coalesce(sentence_function(model)(F.col(text_col)), F.array().cast(SPAN_ARRAY_TYPE))
    return df.select(*keys, F.explode(spans).alias("_s")).select(
        *keys, F.col("_s.begin").alias("span_begin"), F.col("_s.end").alias("span_end")
    )


def boundary_scores(examples: DataFrame, model: SentenceModel) -> dict[str, float]:
    """Precision, recall and F1 of the model's boundary decisions on labelled candidates."""
    features = vector_to_array("features")
    z = F.lit(model.intercept)
    for k, weight in enumerate(model.weights):
        z = z + F.lit(weight) * F.element_at(features, k + 1)
    cut = math.log(model.threshold / (1.0 - model.threshold))
    scored = examples.select("label", (z > F.lit(cut)).alias("predicted"))
    counts = scored.agg(
        F.count_if(F.col("predicted") & (F.col("label") == 1.0)).alias("tp"),
        F.count_if(F.col("predicted") & (F.col("label") == 0.0)).alias("fp"),
        F.count_if(~F.col("predicted") & (F.col("label") == 1.0)).alias("fn"),
    ).first()
    precision = counts.tp / max(counts.tp + counts.fp, 1)
    recall = counts.tp / max(counts.tp + counts.fn, 1)
    f1 = 2 * precision * recall / max(precision + recall, 1e-12)
    return {"precision": precision, "recall": recall, "f1": f1}


def evaluate(examples: DataFrame, test_fraction: float = 0.2, seed: int = 17) -> dict[str, float]:
    """Train on the candidates of most articles and score boundary decisions on the other articles.

    Articles with the same text always fall on the same side.
    """
    held_out = F.pmod(F.xxhash64("article", F.lit(seed)), F.lit(10_000)) < F.lit(round(10_000 * test_fraction))
    train_part, test_part = examples.where(~held_out), examples.where(held_out)
    train_part, test_part = train_part.cache(), test_part.cache()
    model = train(train_part)
    scores = boundary_scores(test_part, model)
    scores.update(train_candidates=float(train_part.count()), test_candidates=float(test_part.count()))
    train_part.unpersist()
    test_part.unpersist()
    return scores
