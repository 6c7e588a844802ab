"""Near-duplicate documents: circulant MinHash, banding, and exact Jaccard verification.

Two permutations give the whole signature.  The first scrambles the space of shingles, the second
orders its cells, and coordinate k of a signature is the smallest rank after shifting the cells k
places round the circle.  Documents that agree on one band of coordinates become candidates, linked
in a star to one member of the band's group, so that a large group costs as many rows as it has
members.  Candidate groups are then cut into blocks, arranged as a tree, and each block is compared
with its parent on the full shingle sets.  That joins most copies of a text at a cost that grows with
their number.  Only documents still apart from the largest part of their group are compared with all
of it, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.llm import words
from spanlake.llm.components import connected_components
from spanlake.llm.storage import stored

#: Documents at the threshold of 0.8 share a band with probability 1 - (1 - 0.8 ** 7) ** 45 > 0.99997.
BAND_ROWS, BANDS = 7, 45

_CELLS = 1 << 20
_CHUNK = 4096
_TEXT_BYTES = 8 << 20
_BLOCK_DOCS, _BLOCK_SHINGLES = 256, 250_000
#: Blocks that are compared with the same parent block.
_CHILDREN = 8


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a text without words has none."""
    hashes, bounds = words.shingles(words.text_words(texts, words.NON_SPACE), size, short_as_one=True)
    return [np.unique(hashes[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]


def _digest(found: np.ndarray) -> int:
    """A 64-bit name for a set, the same wherever the same set occurs."""
    places = np.arange(1, len(found) + 1, dtype=np.uint64)
    return int(words.mix(words.mix(found) + places).sum(dtype=np.uint64).astype(np.int64))


def circular_ranks(coordinates: int) -> np.ndarray:
    """The cells' ranks, a row for each cell with its ranks under all shifts (a view, not a copy)."""
    ranks = np.random.default_rng(7919).permutation(_CELLS).astype(np.uint32)
    ring = np.concatenate([ranks, ranks[:coordinates]])
    return np.lib.stride_tricks.sliding_window_view(ring, coordinates)


def signature(found: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    cells = (words.mix(found + np.uint64(0xA5A5)) >> np.uint64(44)).astype(np.int64)
    parts = [ranks[cells[i : i + _CHUNK]].min(axis=0) for i in range(0, len(cells), _CHUNK)]
    return np.minimum.reduce(parts)


def _band_keys(signed: np.ndarray) -> np.ndarray:
    rows = signed.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    places = np.arange(BANDS * BAND_ROWS, dtype=np.uint64).reshape(BANDS, BAND_ROWS) << np.uint64(32)
    return words.mix(words.mix(rows + places).sum(axis=2, dtype=np.uint64)).astype(np.int64)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = circular_ranks(BANDS * BAND_ROWS)
        for batch in words.batch_slices(batches, "text", _TEXT_BYTES):
            sets = shingle_sets(batch["text"], size)
            full = [s for s in sets if len(s)]
            keys = _band_keys(np.stack([signature(s, ranks) for s in full])) if full else np.zeros((0, BANDS), np.int64)
            counts = np.array([len(s) for s in sets], np.int64)
            offsets = np.concatenate([[0], np.cumsum((counts > 0) * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    batch["mark"],
                    pa.array(counts),
                    pa.array([_digest(s) if len(s) else None for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel())),
                ],
                names=["id", "mark", "n_shingles", "digest", "bands"],
            )

    return run


def _packed_sets(size: int):
    """The shingle set of every text, once for rows of a batch that repeat a whole document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fresh = np.sort(np.unique(batch["digest"].to_numpy(), return_index=True)[1])
            for part in words.batch_slices(iter([batch.take(pa.array(fresh))]), "text", _TEXT_BYTES):
                sets = [s.tobytes() for s in shingle_sets(part["text"], size)]
                yield pa.RecordBatch.from_arrays(
                    [part["candidates"], part["digest"], part["blocks"], pa.array(sets, pa.binary())],
                    names=["candidates", "digest", "blocks", "shingles"],
                )

    return run


def _shared(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of a set of ``one`` with a set of ``two``."""
    columns, inverse = np.unique(np.concatenate(one + two), return_inverse=True)
    split = sum(map(len, one))
    rows = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (one, two)]
    sides = [inverse[:split], inverse[split:]]
    common = np.zeros(len(columns), bool)
    common[np.intersect1d(sides[0], sides[1])] = True
    place = np.cumsum(common) - 1
    counts = np.zeros((len(one), len(two)), np.float32)
    kept = [(r[common[c]], place[c[common[c]]]) for r, c in zip(rows, sides, strict=True)]
    kept = [(r[order], c[order]) for r, c in kept for order in [np.argsort(c, kind="stable")]]
    for low in range(0, int(common.sum()), _CHUNK):
        dense = []
        for (r, c), side in zip(kept, (one, two), strict=True):
            i, j = np.searchsorted(c, [low, low + _CHUNK])
            block = np.zeros((len(side), _CHUNK), np.float32)
            block[r[i:j], c[i:j] - low] = 1
            dense.append(block)
        counts += dense[0] @ dense[1].T
    return counts


def _linked(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Links of all documents with those marked ``against``, reduced to a star for each connected group."""
        digests = table["digest"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        against = np.flatnonzero(table["against"].to_numpy())
        if not len(against):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        shared = _shared(sets, [sets[i] for i in against]).astype(np.int64)
        sizes = np.array([len(s) for s in sets], np.int64)
        links = 100 * shared >= percent * (sizes[:, None] + sizes[against] - shared)
        least, top = digests, np.iinfo(np.int64).max
        while True:  # the smallest digest spreads along the links until nothing changes
            reached = np.where(links, least[:, None], top).min(axis=0)
            fresh = np.minimum(least, np.where(links, reached, top).min(axis=1))
            if (fresh == least).all():
                break
            least = fresh
        return pa.table({"a": digests[digests != least], "b": least[digests != least]})

    return run


def _blocks(docs: Column, shingles: Column) -> Column:
    """How many blocks so many documents with so many shingles make."""
    return F.ceil(F.greatest(docs / _BLOCK_DOCS, shingles / _BLOCK_SHINGLES)).cast("int")


def _compare(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found within every task of every candidate group."""
    rows = sets.select("candidates", "task", "against", "digest", "shingles")
    return rows.groupBy("candidates", "task").applyInArrow(_linked(percent), "a long, b long")


def _apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of groups that are not yet one component: ``rest`` is true outside the group's largest component."""
    parts = members.where("blocks > 2").join(components.withColumnRenamed("node", "digest"), "digest", "left")
    parts = parts.withColumn("component", F.coalesce("component", "digest"))
    sizes = parts.groupBy("candidates", "component").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    groups = (
        sizes.groupBy("candidates")
        .agg(F.max(F.struct("docs", "component", "shingles")).alias("main"), F.sum("docs").alias("docs"), F.sum("shingles").alias("shingles"))
        .where("docs > main.docs")
        .select(
            "candidates",
            F.col("main.component").alias("main"),
            _blocks(F.col("docs") - F.col("main.docs"), F.col("shingles") - F.col("main.shingles")).alias("rest_blocks"),
        )
    )
    return parts.join(groups, "candidates").select("digest", "rest_blocks", (F.col("component") != F.col("main")).alias("rest"))


def _verified(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the documents whose full sets are similar enough."""
    children = f"sequence(block * {_CHILDREN}, least(block * {_CHILDREN} + {_CHILDREN - 1}, blocks - 1))"
    tasks = f"array_distinct(concat(array(block), if(block * {_CHILDREN} < blocks, {children}, array())))"
    tree = sets.select("*", F.explode(F.expr(tasks)).alias("task"), F.lit(True).alias("against"))
    components = stored(connected_components(_compare(tree, percent), "a", "b"), "components")

    apart = stored(_apart(members, components), "apart")
    if apart.isEmpty():
        return components
    # Task (block, own) compares a block of the whole group with a block of the rest.
    placed = sets.join(apart, "digest").withColumn("own", F.pmod(F.xxhash64("digest", F.lit(1)), "rest_blocks").cast("int"))
    whole = placed.select(
        "*", F.expr("explode(transform(sequence(0, rest_blocks - 1), r -> bigint(block) * rest_blocks + r))").alias("task"), F.lit(False).alias("against")
    )
    rest = placed.where("rest").select(
        "*", F.expr("explode(transform(sequence(0, blocks - 1), b -> bigint(b) * rest_blocks + own))").alias("task"), F.lit(True).alias("against")
    )
    links = _compare(whole.unionByName(rest), percent)
    joined = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(joined.unionByName(links), "a", "b")


def near_duplicate_groups(
    documents: DataFrame, *, id_column: str, text_column: str, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Which documents are near-duplicates of each other, directly or through others.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.  Two documents are
    linked when their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100, counted on the full sets.  A document of fewer words has its whole sequence as
    its only shingle; one without words, or with a null text, has an empty set and is linked with
    nothing.

    Returns a row for every row of ``documents``: id, n_shingles, component_id (the smallest id among
    the linked documents, itself included) and kept (id = component_id).  Rows that repeat an id get
    the same answer if their texts are alike.  Rows with a null id take part in links; a group without any id
    has a null component_id, and its rows are kept.
    """
    source = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(id_column, text_column).alias("mark")
    )
    sketch = stored(
        source.mapInArrow(
            _sketch(shingle_words), "id long, mark long, n_shingles long, digest long, bands array<long>"
        ),
        "signatures",
    )
    keys = sketch.where("digest is not null").dropDuplicates(["digest"]).select("digest", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("digest").alias("hub"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(keys.join(hubs, "key").select("digest", "hub"), "digest", "hub")

    named = candidates.select(F.col("node").alias("digest"), F.col("component").alias("candidates"))
    # One row stands for all that have the same set; copies are reduced where they are read.
    texts = sketch.where("digest is not null").groupBy("digest", "n_shingles").agg(F.min("mark").alias("mark"))
    members = stored(texts.join(named, "digest").select("candidates", "digest", "n_shingles", "mark"), "candidates")
    blocks = members.groupBy("candidates").agg(_blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    members = members.join(blocks, "candidates")
    wanted = members.select("candidates", "digest", "blocks", "mark")
    # Only the small side is held in memory, so the texts are neither sorted nor spilled.
    sets = (
        source.select("mark", "text")
        .join(wanted.hint("shuffle_hash"), "mark")
        .select("candidates", "digest", "blocks", "text")
        .mapInArrow(_packed_sets(shingle_words), "candidates long, digest long, blocks int, shingles binary")
        .withColumn("block", F.pmod(F.xxhash64("digest"), "blocks").cast("int"))
    )
    verified = _verified(members, stored(sets, "shingles"), percent)

    own = sketch.where("digest is not null").groupBy("digest").agg(F.min("id").alias("least"))
    rooted = own.join(verified.withColumnRenamed("node", "digest"), "digest", "left").select(
        "digest", "least", F.coalesce("component", "digest").alias("component")
    )
    least = rooted.groupBy("component").agg(F.min("least").alias("component_id"))
    answers = rooted.join(least, "component").select("digest", "component_id")
    return (
        sketch.select("id", "n_shingles", "digest")
        .join(answers, "digest", "left")
        .select(
            "id",
            "n_shingles",
            F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
    )
