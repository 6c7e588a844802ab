"""Personal data: generous candidate patterns, boosted trees over format and context, calibrated thresholds.

The plain patterns of each kind miss data that stands next to other data: a card number right after a phone number
reads as one long number that fits neither.  They also miss other ways to write a value, such as ``name (at) host (dot) org``.
So looser patterns propose candidates, which may overlap, and a small gradient-boosted model decides which of them to redact.
It learns from the corpus itself.  A candidate is a positive example if its value, written plainly, is valid and what stands
around it does not speak against it; a phone number without a country code also needs a word such as "call" before it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.llm import words
from spanlake.llm.columns import TEXT_BYTES, lists, with_computed
from spanlake.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

#: Candidates of each kind and label that the model is fitted on, at most; all of them set the thresholds.
TRAINING_CANDIDATES = 3_000
#: Share of true personal data among the candidates above a kind's threshold.
PRECISION = 0.99
_SCORE_STEPS = 1_000

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_PLAIN = {
    # A match can only begin where a number begins; saying so keeps long numbers from being read again and again.
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOOSE = {
    "email": [re.compile(r"(?<![\w.%+-])[\w.%+-]+ ?(?:@|\(at\)|\[at\]) ?[\w-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]+)+", re.ASCII)],
    "ip": [re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}")],
    # Looking ahead leaves the text unread, so that candidates of one pattern can overlap.
    "card": [re.compile(r"(?<![0-9])(?=([0-9]{12,19}))"), re.compile(r"(?<![0-9])(?=([0-9]{4}(?:[ .-][0-9]{4}){2}[ .-][0-9]{3,4}))")],
    "phone": [re.compile(r"(?<![0-9+])(?=((?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}))")],
}
_AT, _DOT = re.compile(r" ?(?:@|\(at\)|\[at\]) ?"), re.compile(r" ?(?:\.|\(dot\)|\[dot\]) ?")
_CALLING = re.compile(r"\b(?:phone|call|tel|telephone|mobile|cell|fax|dial|contact)\b", re.IGNORECASE)
_WORTH_READING = np.zeros(256, np.int64)
_WORTH_READING[[*b"0123456789@"]] = 1
_WORTH_READING[[*b"(["]] = 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    digits = _digits(text)
    if kind == "ip":
        values = [part.lstrip("0") or "0" for part in text.split(".")]
        return all(len(value) <= 3 and int(value) <= 255 for value in values)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and domain, found from each @ so that long words are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
            free = match.end()
        at = text.find("@", max(at + 1, free))


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """Personal data by the plain patterns: leftmost matches of each kind that hold valid values."""
    found = [(start, end, "email") for start, end in _emails(text)]
    for kind, pattern in _PLAIN.items():
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _candidates(text: str) -> list[tuple[int, int, str]]:
    """Everything that looks remotely like personal data; candidates may overlap."""
    found = [(*m.span(p.groups), k) for k, patterns in _LOOSE.items() for p in patterns for m in p.finditer(text)]
    return sorted(set(found))


def _features(text: str, start: int, end: int, kind: str) -> list[float]:
    """Format of the candidate and what stands around it."""
    inside, digits = text[start:end], _digits(text[start:end])
    before, after = text[max(0, start - 12) : start], text[end : end + 2]
    parts = re.split(r"[^0-9A-Za-z]+", inside)
    octets = [int(p) for p in parts if p.isascii() and p.isdigit() and len(p) < 10]
    return [
        float(KINDS.index(kind)),
        float(len(digits)),
        float(len(parts)),
        float(max(octets, default=0) > 255),
        float(bool(digits) and passes_luhn(digits)),
        float(before[-1:].isalnum() or before[-1:] in ("_", "\\")),
        float(after[:1].isalnum() or after[:1] == "_"),
        float(before[-1:] in (".", "-", "+") or (after[:1] in (".", "-") and after[1:].isalnum())),
        float(any(c in before for c in "=\"'#/")),
        float(sum(not c.isalnum() for c in inside)),
        float(len(parts[-1])),
        float(bool(_CALLING.search(text, max(0, start - 24), start))),
    ]


def _example(text: str, start: int, end: int, kind: str) -> bool:
    """Whether the candidate's value is valid personal data, however it is written, and stands alone."""
    value = text[start:end]
    if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum():
        return False
    if kind == "email":
        value = _DOT.sub(".", _AT.sub("@", value))
        return next(_emails(value), None) == (0, len(value))
    named = kind != "phone" or "+" in value or bool(_CALLING.search(text, max(0, start - 24), start))
    return named and _valid(kind, value)


@dataclass
class Tree:
    """A regression tree: a leaf's value, or a feature, its threshold and the trees on both sides."""

    value: float = 0.0
    feature: int = -1
    threshold: float = 0.0
    sides: list[Tree] = field(default_factory=list)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(rows), self.value)
        low = rows[:, self.feature] <= self.threshold
        found = np.empty(len(rows))
        found[low], found[~low] = self.sides[0].predict(rows[low]), self.sides[1].predict(rows[~low])
        return found


@dataclass
class Redactor:
    """Boosted trees with their weights, and the score from which each kind is redacted."""

    trees: list[tuple[float, Tree]]
    thresholds: dict[str, float]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-2 * sum(weight * tree.predict(rows) for weight, tree in self.trees)))


def _read_tree(description: Iterator[str]) -> Tree:
    """A tree from the lines in which Spark describes it."""
    line = next(description).strip()
    if line.startswith("Predict:"):
        return Tree(value=float(line.split(":")[1]))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _read_tree(description)
    next(description)  # the matching Else
    return Tree(feature=int(feature), threshold=float(threshold), sides=[low, _read_tree(description)])


def _trees(model: GBTClassificationModel) -> list[tuple[float, Tree]]:
    return [
        (weight, _read_tree(iter(tree.toDebugString.strip().splitlines()[1:])))
        for weight, tree in zip(model.treeWeights, model.trees, strict=True)
    ]


def _all_candidates(documents: DataFrame, text_column: str) -> DataFrame:
    """Features (values) and label of every candidate, and a hash to draw samples by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.batch_slices(batches, "text", TEXT_BYTES // 16):
            rows = [(t, *c) for t in batch["text"].to_pylist() if t for c in _candidates(t)]
            features = pa.array([_features(*r) for r in rows], pa.list_(pa.float64()))
            labels = pa.array([float(_example(*r)) for r in rows], pa.float64())
            marks = pa.array([zlib.crc32(f"{start} {text[max(0, start - 50) : end + 50]}".encode()) for text, start, end, _ in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([features, labels, marks], names=["values", "label", "mark"])

    found = documents.select(F.col(f"`{text_column}`").alias("text")).mapInArrow(run, "values array<double>, label double, mark long")
    return stored(found, "candidates")


def _thresholds(candidates: DataFrame, redactor: Redactor) -> dict[str, float]:
    """For each kind the lowest score above which enough of all candidates are positive examples."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.stack(batch["values"].to_numpy(zero_copy_only=False))
                steps = np.floor(redactor.scores(values) * _SCORE_STEPS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(values[:, 0].astype(np.int64)), pa.array(steps), batch["label"]], names=["kind", "step", "label"])

    scored = candidates.select("values", "label").mapInArrow(run, "kind long, step long, label double")
    counts = scored.groupBy("kind", "step").agg(F.count("*").alias("all"), F.sum("label").alias("true"))
    found, sums = {}, {}
    for row in sorted(counts.collect(), key=lambda r: -r["step"]):  # at most a row for each kind and step
        seen, true = sums.get(row["kind"], (0, 0.0))
        sums[row["kind"]] = seen, true = seen + row["all"], true + row["true"]
        if true >= PRECISION * seen:
            found[KINDS[row["kind"]]] = max(0.5, row["step"] / _SCORE_STEPS)
    return found


def train(documents: DataFrame, *, text_column: str = "text", candidates: int = TRAINING_CANDIDATES) -> Redactor:
    """Fit the model on at most ``candidates`` examples of each kind and label, and set its thresholds by all of them.

    The examples are drawn by a hash of the candidate and its surroundings.  Without examples of both labels, as in an empty
    table, there is no model, and only plain personal data is found.
    """
    found = _all_candidates(documents, text_column)
    classes = found.select(F.col("values")[0].alias("kind"), "label").distinct().collect()  # at most two for each kind
    if len({row["label"] for row in classes}) < 2:
        return Redactor([], {})
    samples = [
        found.where((F.col("values")[0] == row["kind"]) & (F.col("label") == row["label"])).orderBy("mark", "values").limit(candidates)
        for row in classes
    ]
    learned = reduce(DataFrame.unionByName, samples).select(array_to_vector("values").alias("features"), "label")
    model = GBTClassifier(maxIter=8, maxDepth=4, seed=1).fit(learned.coalesce(1).cache())
    redactor = Redactor(_trees(model), {})
    redactor.thresholds.update(_thresholds(found, redactor))
    return redactor


def _spans(texts: pa.Array, redactor: Redactor) -> list[list[tuple[int, int, str, bool]]]:
    """Personal data of every text: all plain spans, and candidates above their threshold that overlap none of them."""
    data, offsets = words.utf8(texts)
    sums = np.concatenate([[0], np.cumsum(_WORTH_READING[data])])[offsets]
    found: list[list[tuple[int, int, str, bool]]] = [[] for _ in range(len(texts))]
    proposals = []
    for row in np.flatnonzero(np.diff(sums)):
        text = texts[int(row)].as_py()
        found[row] = [(*span, True) for span in plain_spans(text)]
        if redactor.trees:
            known = {span[:3] for span in found[row]}
            proposals += [(row, c, _features(text, *c)) for c in _candidates(text) if c not in known]
    if proposals:
        scores = redactor.scores(np.array([p[2] for p in proposals]))
        chosen = [i for i, p in enumerate(proposals) if scores[i] >= redactor.thresholds.get(p[1][2], 2)]
        # Of candidates that overlap, the first in this order stays: valid values, then high scores, then long spans.
        texts_of = {i: texts[int(proposals[i][0])].as_py()[slice(*proposals[i][1][:2])] for i in chosen}
        for i in sorted(chosen, key=lambda i: (not _valid(proposals[i][1][2], texts_of[i]), -scores[i], -len(texts_of[i]))):
            row, (start, end, kind), _ = proposals[i]
            if all(end <= s or start >= e for s, e, _, _ in found[row]):
                found[row].append((start, end, kind, False))
    return [sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))) for spans in found]


def _span_array(found: list[list[tuple[int, int, str, bool]]]) -> pa.Array:
    columns = list(zip(*(s for spans in found for s in spans), strict=True)) or [[], [], [], []]
    types = pa.int32(), pa.int32(), pa.string(), pa.bool_()
    arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
    return lists([len(spans) for spans in found], pa.StructArray.from_arrays(arrays, ["begin", "end", "kind", "plain"]))


def find_personal_data(
    documents: DataFrame, redactor: Redactor, *, text_column: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Documents with pii_spans: begin, end (code points from 0, end exclusive), kind and whether a plain pattern found it.

    Spans are in order of begin, then of kind as in ``KINDS``.  A null text has none.  ``carry`` names the columns to
    keep, all by default; an existing ``pii_spans`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(redactor)

    def make() -> Callable:
        return lambda texts: [_span_array(_spans(texts, shared.value))]

    added = "pii_spans array<struct<begin: int, end: int, kind: string, plain: boolean>>"
    return with_computed(documents, [text_column], make, added, carry)


def _redacted(text: str, spans: list[tuple[int, int, str, bool]]) -> str:
    parts, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact(documents: DataFrame, redactor: Redactor, *, text_column: str = "text") -> DataFrame:
    """The documents with every span of personal data replaced by its kind in brackets; overlapping spans become one.

    All other columns, null texts and texts without personal data stay as they are.
    """
    shared = documents.sparkSession.sparkContext.broadcast(redactor)

    def make() -> Callable:
        def compute(texts: pa.Array) -> list[pa.Array]:
            rows = _spans(texts, shared.value)
            if not any(rows):
                return [texts]
            changed = [_redacted(t, s) if s else t for t, s in zip(texts.to_pylist(), rows, strict=True)]
            return [pa.array(changed, pa.string())]

        return compute

    return with_computed(documents, [text_column], make, f"`{text_column}` string").select(*documents.columns)
