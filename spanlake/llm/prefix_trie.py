"""The trie of conversations that begin with the same turns, with totals for every subtree.

A node stands for all conversations whose first turns are equal; its name is its depth and its smallest conversation.
Subtree totals are passed forward in time: nodes are sorted by reverse level order and read once, every node takes the
totals that its children left for it in a priority queue and leaves its own for its parent.  A queue that outgrows its
memory goes to disk as sorted runs.

That happens in shards first.  A shard is the subtree of a node that few conversations reach while many reach its parent,
so shards are small however common a beginning is.  The totals of the shards' roots then go up through the few nodes above.
"""

from __future__ import annotations

import heapq
import tempfile
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.llm import words
from spanlake.llm.storage import stored

#: A shard holds at most one conversation in so many, or ``SHARD_CONVERSATIONS`` of them.
SHARDS, SHARD_CONVERSATIONS = 1_000, 100
QUEUED_MESSAGES = 200_000

_STEP = np.array([0x9E3779B97F4A7C15], np.uint64)
_ID_BITS = 12
_CHUNK = 4096
#: A node on a conversation's path: its depth, two hashes of the turns up to it and up to its parent, and its last text's size.
_PATH = ["conversation", "depth", "one", "two", "parent_one", "parent_two", "bytes"]
_NODE = ["depth", "one", "two"]


class SpillingQueue:
    """A priority queue of integer tuples, of which at most ``limit`` are in memory; the others wait in sorted runs on disk."""

    def __init__(self, width: int, limit: int = QUEUED_MESSAGES):
        self.width, self.limit = width, limit
        self.heap: list[tuple[int, ...]] = []
        self.runs: list[tuple[tuple[int, ...], int, Iterator[tuple[int, ...]]]] = []
        self.spills = 0

    def push(self, item: tuple[int, ...]) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            run = self._stored(np.array(sorted(self.heap), np.int64))
            self.heap = []
            self.spills += 1
            self._wait(run, self.spills)

    def first(self) -> tuple[int, ...] | None:
        heads = [items[0] for items in (self.heap, self.runs and self.runs[0]) if items]
        return min(heads, default=None)

    def pop(self) -> tuple[int, ...]:
        if not self.runs or (self.heap and self.heap[0] <= self.runs[0][0]):
            return heapq.heappop(self.heap)
        item, number, run = heapq.heappop(self.runs)
        self._wait(run, number)
        return item

    def _wait(self, run: Iterator[tuple[int, ...]], number: int) -> None:
        item = next(run, None)
        if item is not None:
            heapq.heappush(self.runs, (item, number, run))

    def _stored(self, items: np.ndarray) -> Iterator[tuple[int, ...]]:
        file = tempfile.TemporaryFile()
        items.tofile(file)
        file.seek(0)

        def read() -> Iterator[tuple[int, ...]]:
            with file:
                while len(part := np.frombuffer(file.read(_CHUNK * self.width * 8), np.int64)):
                    yield from map(tuple, part.reshape(-1, self.width).tolist())

        return read()


def _power(exponents: np.ndarray) -> np.ndarray:
    found, factor = np.ones(len(exponents), np.uint64), _STEP
    for bit in range(int(exponents.max(initial=0)).bit_length()):
        found = np.where(exponents >> bit & 1, found * factor, found)
        factor = factor * factor
    return found


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the sorted turns of each conversation, and name each sequence of first turns by two hashes.

    A conversation's first row has depth 0 and no turn.  Where a conversation began in an earlier part, counting starts anew.
    """
    part = TaskContext.get().partitionId()
    now, depth, sums = None, 0, np.zeros(2, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        conversation, turn = batch["conversation"].to_numpy(), batch["is_turn"].to_numpy(zero_copy_only=False)
        fresh = np.concatenate([[conversation[0] != now], conversation[1:] != conversation[:-1]])
        first = np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))
        continued = np.cumsum(fresh) == 0
        counts = np.cumsum(turn)
        depths = counts - np.where(first > 0, counts[first - 1], 0) + np.where(continued, depth, 0)
        scale, hashes, parents = _power(depths), [], []
        for k, column in enumerate(("one", "two")):
            own = np.where(turn, words.mix(batch[column].to_numpy().view(np.uint64)) * scale, np.uint64(0))
            total = np.cumsum(own, dtype=np.uint64)
            hashes.append(total - np.where(first > 0, total[first - 1], np.uint64(0)) + np.where(continued, sums[k], np.uint64(0)))
            parents.append(hashes[-1] - own)
        now, depth, sums = conversation[-1], int(depths[-1]), np.array([h[-1] for h in hashes])
        columns = [np.full(len(turn), part), conversation, depths, *(h.view(np.int64) for h in hashes + parents)]
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), batch["bytes"]], names=["part", *_PATH])


def _carried(prefixes: DataFrame) -> dict[int, tuple[int, int, int, int]]:
    """For each part that begins within a conversation: which one, its turns in earlier parts and their hashes."""
    last = F.max(F.struct("conversation", "depth", "one", "two")).alias("last")
    ends = prefixes.groupBy("part").agg(F.min("conversation").alias("first"), last).orderBy("part").collect()  # a row for each part
    found, before = {}, None
    for end in ends:
        conversation, depth, one, two = end["last"]
        if before and before[0] == end["first"]:
            found[end["part"]] = before
            if before[0] == conversation:
                scale = int(_power(np.array([before[1]]))[0])
                depth, one, two = before[1] + depth, before[2] + scale * one, before[3] + scale * two
        before = conversation, depth, one % (1 << 64), two % (1 << 64)
    return found


def _joined(carried: dict[int, tuple[int, int, int, int]]):
    """Continue the numbers and hashes of conversations that span several parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, conversation, depth, *hashes = (batch[c].to_numpy().copy() for c in ["part", *_PATH[:-1]])
            for number in np.unique(part).tolist():
                if number in carried:
                    whose, turns, *sums = carried[number]
                    rows = np.flatnonzero((part == number) & (conversation == whose))
                    scale = _power(np.array([turns]))
                    for column, own in zip(hashes, sums * 2, strict=True):
                        column[rows] = (column[rows].view(np.uint64) * scale + np.uint64(own)).view(np.int64)
                    depth[rows] += turns
            yield pa.RecordBatch.from_arrays([*map(pa.array, (conversation, depth, *hashes)), batch["bytes"]], names=_PATH)

    return run


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of nodes in reverse level order; a node whose parent is not here has ``leaving`` set by the caller."""
    queue = SpillingQueue(4)
    for batch in batches:
        found = []
        for conversation, depth, parent, leaves, saved, leaving in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            place = (-depth, conversation)
            while (head := queue.first()) and head[:2] <= place:
                _, _, more_leaves, more_saved = queue.pop()
                leaves, saved = leaves + more_leaves, saved + more_saved
            if not leaving:
                queue.push((1 - depth, parent, leaves, saved))
            found.append((leaves, saved))
        totals = np.array(found, np.int64).reshape(-1, 2)
        columns = [batch["conversation"], batch["depth"], batch["parent"], pa.array(totals[:, 0]), pa.array(totals[:, 1]), batch["leaving"]]
        yield pa.RecordBatch.from_arrays(columns, names=["conversation", "depth", "parent", "leaves", "saved", "leaving"])


_TOTALS = "conversation long, depth long, parent long, leaves long, saved long, leaving boolean"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the sorted conversations that end at each node, from blocks of them in order."""
    now, state = None, None
    names = [*_NODE, "ends_sha256"]
    for batch in batches:
        found = []
        for *node, ids in zip(*(batch[c].to_pylist() for c in [*_NODE, "ids"]), strict=True):
            if node == now:
                state.update(b",")
            else:
                if now:
                    found.append((*now, state.hexdigest()))
                now, state = node, sha256()
            state.update(ids.encode())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=names)
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*now, state.hexdigest())], names=names)


def _ends(paths: DataFrame) -> DataFrame:
    """The digest of the conversations that have no further turn, for each node where one ends."""
    last = paths.groupBy("conversation").agg(F.max(F.struct("depth", "one", "two")).alias("last")).select("conversation", "last.*")
    ids = F.expr("array_join(cast(sort_array(collect_list(conversation)) as array<string>), ',') as ids")
    blocks = last.groupBy(*_NODE, F.expr(f"shiftright(conversation, {_ID_BITS})").alias("block")).agg(ids)
    ordered = blocks.repartition(*_NODE).sortWithinPartitions(*_NODE, "block")
    return ordered.select(*_NODE, "ids").mapInArrow(_digests, "depth long, one long, two long, ends_sha256 string")


def _subtree_totals(nodes: DataFrame, paths: DataFrame, conversations: int) -> DataFrame:
    """leaves and saved of every subtree that several conversations share, by its node (conversation, depth)."""
    shared = nodes.where("members > 1")
    limit = max(SHARD_CONVERSATIONS, conversations // SHARDS)
    common = shared.where(f"members > {limit}").select(*_NODE)
    # The first node on each conversation's path that few others share names the shard of all below it.
    outside = paths.join(common, _NODE, "left_anti").groupBy("conversation").agg(
        F.min(F.struct("depth", "one")).alias("top")
    )
    small = shared.where(f"members <= {limit}").join(outside, "conversation")
    columns = ["conversation", "depth", "parent", "leaves", "saved"]
    order = F.desc("depth"), F.asc("conversation")
    below = small.select(*columns, (F.col("depth") == F.col("top.depth")).alias("leaving"), "top.one").repartition("one")
    below = stored(below.sortWithinPartitions(*order).select(*columns, "leaving").mapInArrow(_forward, _TOTALS), "shards")

    passed = below.where("leaving and parent is not null").selectExpr("parent as conversation", "depth - 1 as depth", "null as parent", "leaves", "saved")
    above = shared.where(f"members > {limit}").select(*columns).unionByName(passed)
    above = above.groupBy("conversation", "depth").agg(*(f(c).alias(c) for f, c in ((F.max, "parent"), (F.sum, "leaves"), (F.sum, "saved"))))
    above = above.select(*columns, (F.col("depth") == 0).alias("leaving")).repartition(1).sortWithinPartitions(*order)
    return below.unionByName(above.mapInArrow(_forward, _TOTALS)).select("conversation", "depth", "leaves", "saved")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row for every distinct sequence of first turns (role and text) of the conversations, the empty one included.

    Turns are in order of their number (null first); those with equal numbers in order of a hash of role and text.  Null
    roles and texts are empty.  ``conversations`` may name conversations, also ones without any turn; rows without a
    conversation are left out.  An empty table has no nodes, a repeated row is one more turn.

    Returns conversation (the smallest that begins with the turns), depth, parent (the parent node's conversation, null at the
    root), members (conversations that begin with them), children, leaves (childless nodes of the subtree, which includes its
    top), saved (UTF-8 bytes of text that storing each node of the subtree once saves) and ends_sha256 (SHA-256 of the
    conversations without a further turn, ascending and joined by commas).
    """
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role_column, text_column))
    rows = turns.select(
        F.col(f"`{conversation_column}`").cast("long").alias("conversation"),
        F.lit(True).alias("is_turn"),
        F.col(f"`{turn_column}`").alias("turn"),
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(text, F.lit(7), role).alias("two"),
        F.octet_length(text).cast("long").alias("bytes"),
    ).where("conversation is not null")
    named = rows.select("conversation")
    if conversations is not None:
        named = named.unionByName(conversations.select(F.col(f"`{conversation_column}`").cast("long").alias("conversation")).dropna())
    starts = named.distinct().selectExpr("conversation", "false as is_turn", "null as turn", "0L as one", "0L as two", "0L as bytes")
    order = ["conversation", "is_turn", "turn", "one", "two"]
    rows = rows.unionByName(starts).repartitionByRange(*order).sortWithinPartitions(*order)
    columns = ", ".join(f"{name} long" for name in _PATH)
    prefixes = stored(rows.mapInArrow(_prefixes, f"part long, {columns}"), "prefixes")
    carried = _carried(prefixes)
    paths = stored(prefixes.mapInArrow(_joined(carried), columns), "prefixes") if carried else prefixes.drop("part")

    nodes = paths.groupBy(*_NODE, "parent_one", "parent_two").agg(
        F.min("conversation").alias("conversation"), F.count("*").alias("members"), F.max("bytes").alias("bytes")
    )
    nodes = stored(nodes, "nodes")
    parents = nodes.selectExpr("depth + 1 as depth", "one as parent_one", "two as parent_two", "conversation as parent")
    nodes = stored(nodes.join(parents, ["depth", "parent_one", "parent_two"], "left"), "nodes")
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("conversation"), (F.col("depth") - 1).alias("depth"))
    children = below.agg(F.count("*").alias("children"), F.count_if(F.col("members") == 1).alias("single"))
    nodes = nodes.join(children, ["conversation", "depth"], "left").selectExpr(
        "conversation",
        *_NODE,
        "parent",
        "members",
        "coalesce(children, 0L) as children",
        # The path below a node with one member has one leaf and saves nothing.
        "if(members = 1 or children is null, 1L, single) as leaves",
        "(members - 1) * bytes as saved",
    )
    nodes = stored(nodes, "nodes")
    totals = _subtree_totals(nodes, paths, paths.where("depth = 0").count())
    totals = totals.toDF("conversation", "depth", "all_leaves", "all_saved")
    return (
        nodes.join(totals, ["conversation", "depth"], "left")
        .join(_ends(paths), _NODE, "left")
        .selectExpr(
            "conversation",
            "depth",
            "parent",
            "members",
            "children",
            "coalesce(all_leaves, leaves) as leaves",
            "coalesce(all_saved, saved) as saved",
            "coalesce(ends_sha256, sha2('', 256)) as ends_sha256",
        )
    )
