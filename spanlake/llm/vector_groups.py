"""Near-duplicate vectors by hierarchical navigable small-world graphs, one for each shard.

Vectors are compared within their label.  A label's distinct vectors are cut into shards of bounded size; each shard
gets a layered neighbour graph, and the vectors of every shard search the graphs of all others.  Searches run for many
vectors at once: a beam of the best nodes so far is widened until its worst member is no link any more and until the
links of a sample, found by full comparison, are all but completely among those found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.llm.components import connected_components
from spanlake.llm.storage import stored

SHARD_VECTORS = 16_384
NEIGHBOURS = 12
BEAM = 16
#: Share of a sample's true links that a search must find; otherwise it is repeated with twice the beam.
RECALL = 0.99

_SAMPLE = 128
_QUERIES = 512
_FIRST = 64
_NOTHING = np.float32(-2)


def _top(ids: np.ndarray, close: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-close, axis=1, kind="stable")[:, :size]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(close, order, 1)


class LayeredGraph:
    """A neighbour graph with layers: layer k holds the first ``sizes[k]`` vectors, and layer 0 all of them."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.sizes = [len(vectors)]
        while self.sizes[-1] > _FIRST:
            self.sizes.append(max(_FIRST // 2, self.sizes[-1] // 16))
        self.layers: list[np.ndarray] = [np.zeros((0, 0), np.int32)] * len(self.sizes)
        for layer in reversed(range(len(self.sizes))):
            self._build(layer)

    def _build(self, layer: int) -> None:
        """Insert the layer's vectors in growing rounds; each finds its neighbours among those already there.

        Those of the layer above come first and are compared in full.
        """
        size = self.sizes[layer]
        done = self.sizes[layer + 1] if layer + 1 < len(self.sizes) else size
        width = 2 * NEIGHBOURS
        links = np.full((size, width), -1, np.int32)
        near = np.full((size, width), _NOTHING)
        close = self.vectors[:done] @ self.vectors[:done].T
        np.fill_diagonal(close, _NOTHING)
        ids, best = _top(np.broadcast_to(np.arange(done, dtype=np.int32), close.shape), close, min(done, NEIGHBOURS))
        links[:done, : ids.shape[1]] = np.where(best > _NOTHING, ids, -1)
        near[:done, : ids.shape[1]] = best
        self.layers[layer] = links
        while done < size:
            fresh = np.arange(done, min(size, done + max(_FIRST, done // 2)))
            ids, best = self._descend(self.vectors[fresh], layer, BEAM, fresh)
            ids, best = ids[:, :NEIGHBOURS], best[:, :NEIGHBOURS]
            links[fresh, : ids.shape[1]], near[fresh, : ids.shape[1]] = ids, best
            # Each neighbour links back, and keeps its closest links.
            back = ids >= 0
            owner = np.concatenate([ids[back], np.repeat(np.arange(done), width)])
            other = np.concatenate([np.repeat(fresh, ids.shape[1])[back.ravel()], links[:done].ravel()])
            value = np.concatenate([best[back], near[:done].ravel()])
            order = np.lexsort((-value, owner))
            owner, other, value = owner[order], other[order], value[order]
            place = np.arange(len(owner)) - np.searchsorted(owner, np.arange(done))[owner]
            kept = place < width
            links[owner[kept], place[kept]], near[owner[kept], place[kept]] = other[kept], value[kept]
            done = int(fresh[-1]) + 1

    def _walk(self, queries: np.ndarray, entries: np.ndarray, layer: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Best nodes of a layer for each query: expand the closest open node until the beam has none."""
        links, rows = self.layers[layer], np.arange(len(queries))
        seen = np.zeros((len(queries), self.sizes[layer] + 1), bool)  # the last column stands for no node
        seen[:, -1] = True
        ids = np.full((len(queries), beam), -1, np.int32)
        close = np.full((len(queries), beam), _NOTHING)
        entries = entries[:, :beam]
        value = np.einsum("qed,qd->qe", self.vectors[entries], queries)
        again = np.take_along_axis(seen, entries, 1) | (entries < 0)
        np.put_along_axis(seen, entries, True, 1)
        ids[:, : entries.shape[1]], close[:, : entries.shape[1]] = _top(entries, np.where(again, _NOTHING, value), beam)
        opened = np.zeros(ids.shape, bool)
        live = rows
        while len(live):
            waiting = np.where(opened[live] | (close[live] <= _NOTHING), _NOTHING, close[live])
            pick = waiting.argmax(axis=1)
            more = waiting[np.arange(len(live)), pick] > _NOTHING
            live, pick = live[more], pick[more]
            if not len(live):
                break
            opened[live, pick] = True
            found = links[ids[live, pick]]
            new = ~seen[live[:, None], found]
            seen[live[:, None], found] = True
            value = np.where(new, np.einsum("qed,qd->qe", self.vectors[found], queries[live]), _NOTHING)
            all_close = np.concatenate([close[live], value], axis=1)
            order = np.argsort(-all_close, axis=1, kind="stable")[:, :beam]
            close[live] = np.take_along_axis(all_close, order, 1)
            ids[live] = np.take_along_axis(np.concatenate([ids[live], found], axis=1), order, 1)
            opened[live] = np.take_along_axis(np.concatenate([opened[live], np.zeros(found.shape, bool)], axis=1), order, 1)
        return np.where(close > _NOTHING, ids, -1), close

    def _descend(self, queries: np.ndarray, layer: int, beam: int, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        parts = []
        for low in range(0, len(queries), _QUERIES):
            some = queries[low : low + _QUERIES]
            top = len(self.sizes) - 1
            entries = np.broadcast_to(np.arange(min(self.sizes[top], _FIRST // 2), dtype=np.int64), (len(some), min(self.sizes[top], _FIRST // 2)))
            close = np.einsum("qed,qd->qe", self.vectors[entries], some)
            entries = _top(entries, close, 4)[0]
            for above in range(top, layer, -1):
                entries = self._walk(some, entries, above, 4)[0].astype(np.int64)
                entries = np.where(entries < 0, entries[:, :1], entries)
            parts.append(self._walk(some, entries, layer, beam))
        ids, close = (np.concatenate(part) for part in zip(*parts, strict=True))
        return ids, close

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes and cosines of the closest vectors found for each query, best first; -1 fills short rows."""
        return self._descend(queries, 0, beam)


def _links(graph: LayeredGraph, exact: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) pairs with a cosine of at least ``least`` in double precision."""
    small = queries.astype(np.float32)
    margin, beam, size = np.float32(least - 1e-4), BEAM, len(exact)
    sample = np.unique(np.linspace(0, len(queries) - 1, min(_SAMPLE, len(queries))).astype(np.int64))
    truth = [np.flatnonzero(row >= least) for row in queries[sample] @ exact.T]
    while beam < size:
        owner, nodes, open_rows = [], [], np.arange(len(queries))
        for width in (beam, 4 * beam):
            if len(open_rows):
                ids, close = graph.search(small[open_rows], width)
                full = (ids[:, -1] >= 0) & (close[:, -1] >= margin)
                row, column = np.nonzero((close >= margin) & (ids >= 0) & ~full[:, None])
                owner.append(open_rows[row])
                nodes.append(ids[row, column])
                open_rows = open_rows[full]
        for low in range(0, len(open_rows), _QUERIES):  # more links than the beam holds: compare with all
            row, near = np.nonzero(queries[open_rows[low : low + _QUERIES]] @ exact.T >= least)
            owner.append(open_rows[low + row])
            nodes.append(near)
        a, b = np.concatenate(owner), np.concatenate(nodes).astype(np.int64)
        good = np.concatenate([np.einsum("nd,nd->n", queries[a[i : i + 65536]], exact[b[i : i + 65536]]) >= least for i in range(0, len(a), 65536)] or [np.zeros(0, bool)])
        a, b = a[good], b[good]
        known = set((a * size + b).tolist())
        hits = sum(int(q) * size + int(n) in known for q, near in zip(sample, truth, strict=True) for n in near)
        if hits >= RECALL * sum(map(len, truth)):
            return a, b
        beam *= 2
    pairs = [np.nonzero(queries[i : i + _QUERIES] @ exact.T >= least) for i in range(0, len(queries), _QUERIES)]
    return np.concatenate([a + i * _QUERIES for i, (a, _) in enumerate(pairs)]), np.concatenate([b for _, b in pairs])


def _stars(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest node that links lead to from each of ``size`` nodes."""
    roots = np.arange(size)
    while True:
        low = np.minimum(roots[a], roots[b])
        fresh = roots.copy()
        np.minimum.at(fresh, a, low)
        np.minimum.at(fresh, b, low)
        fresh = fresh[fresh]
        if (fresh == roots).all():
            return roots
        roots = fresh


def _unit(rows: pa.Array, count: int) -> np.ndarray:
    vectors = np.asarray(rows, np.float64).reshape(count, -1)
    return vectors / np.sqrt(np.einsum("nd,nd->n", vectors, vectors))[:, None]


def _compare(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between two shards of a label, or within one, as link counts and one edge for each linked vector."""
        for batch in batches:
            for row in range(batch.num_rows):
                sides = [(batch[f"ids_{s}"][row].values, batch[f"copies_{s}"][row].values, batch[f"vectors_{s}"][row].values) for s in "ab"]
                same = batch["shard_a"][row] == batch["shard_b"][row]
                ids = [side[0].to_numpy() for side in sides]
                copies = [side[1].to_numpy() for side in sides]
                exact = [_unit(side[2], len(side[0])) for side in sides[: 1 if same else 2]]
                graphs = [LayeredGraph(vectors.astype(np.float32)) for vectors in exact]
                split = len(ids[0])
                if same:
                    a, b = _links(graphs[0], exact[0], exact[0], least)
                    size, names, weights = split, ids[0], copies[0]
                else:
                    one, two = _links(graphs[1], exact[1], exact[0], least), _links(graphs[0], exact[0], exact[1], least)
                    a, b = np.concatenate([one[0], two[1]]), np.concatenate([one[1], two[0]]) + split
                    size, names, weights = split + len(ids[1]), np.concatenate(ids), np.concatenate(copies)
                pairs = np.unique(np.minimum(a, b) * size + np.maximum(a, b))
                a, b = pairs // size, pairs % size
                a, b = a[a != b], b[a != b]
                roots = _stars(a, b, size)
                counts = np.bincount(a, weights[b], size) + np.bincount(b, weights[a], size)
                linked = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[linked]), pa.array(names[roots[linked]]), pa.array(counts[linked].astype(np.int64))],
                    names=["node", "root", "n"],
                )

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    least_cosine: float = 0.98,
) -> DataFrame:
    """Groups of vectors that links of at least ``least_cosine`` hold together, within each label.

    Returns a row for every input row: id, n_links (other rows linked directly), component_id (the smallest id
    reachable, its own included) and kept (id = component_id).  Rows with a null label, and vectors that are null,
    empty or zero or hold null or non-finite components, link with nothing.  Vectors of different lengths never link.
    Equal vectors are compared once and counted as often as they occur.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0) & F.col(label_column).isNotNull(), F.lit(False))
    rows = vectors.select(
        F.col(id_column).alias("id"),
        F.when(usable, F.xxhash64(F.col(label_column), vector)).alias("value"),
        F.struct(F.col(label_column), F.size(vector)).alias("label"),
        F.col(vector_column).alias("vector"),
    )
    distinct = stored(
        rows.where("value is not null")
        .groupBy("value")
        .agg(F.count("*").alias("copies"), F.min("id").alias("least"), F.first("label").alias("label"), F.first("vector").alias("vector")),
        "vectors",
    )
    shards = distinct.groupBy("label").agg(F.ceil(F.count("*") / SHARD_VECTORS).alias("shards"))
    grouped = stored(
        distinct.join(shards, "label")
        .withColumn("shard", F.pmod("value", "shards"))
        .groupBy("label", "shard")
        .agg(F.collect_list(F.struct("value", "copies", "vector")).alias("members"))
        .select(
            "label",
            "shard",
            F.col("members.value").alias("ids"),
            F.col("members.copies").alias("copies"),
            F.flatten("members.vector").alias("vectors"),
        ),
        "shards",
    )
    sides = [grouped.select("label", *(F.col(c).alias(f"{c}_{s}") for c in ("shard", "ids", "copies", "vectors"))) for s in "ab"]
    pairs = sides[0].join(sides[1], "label").where("shard_a <= shard_b").drop("label")
    pairs = pairs.repartition(F.col("shard_a"), F.xxhash64("ids_a"), F.col("shard_b"))
    found = stored(pairs.mapInArrow(_compare(least_cosine), "node long, root long, n long"), "vector-links")

    components = connected_components(found, "node", "root").withColumnRenamed("node", "value")
    counts = found.groupBy(F.col("node").alias("value")).agg(F.sum("n").alias("others"))
    named = (
        distinct.select("value", "copies", "least")
        .join(components, "value", "left")
        .join(counts, "value", "left")
        .withColumn("component", F.coalesce("component", "value"))
    )
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    answers = named.join(smallest, "component").select(
        "value", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return (
        rows.select("id", "value")
        .join(answers, "value", "left")
        .select(
            "id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.when(F.col("value").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
    )
