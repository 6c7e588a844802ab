"""A Merkle tree over a dataset: one root digest for all records, and a short proof for each of them.

Nodes of a level are cut into aligned blocks.  A block keeps each of its levels as one string of hexadecimal digests of
equal width: the digests of two neighbours are one substring, whose hash is their parent, and the substring beside a node
is its sibling.  The tops of the blocks are the nodes of the next, much smaller table, until every tree has one root.
The roots of all groups are then the leaves of one more tree.  All of it is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.llm.storage import stored
from spanlake.operators.numbering import number_rows

#: Levels within a block, and the nodes it spans.
BLOCK_LEVELS = 7
BLOCK_NODES = 1 << BLOCK_LEVELS

_WIDTH = 64
#: From a block's lowest level to all of its levels; a node without a neighbour has a parent of its own.
_LEVELS = f"""aggregate(
    array_repeat(0, if(nodes > 1, least({BLOCK_LEVELS}, length(bin(nodes - 1))), 0)),
    cast(array(array_join(members.digest, '')) as array<string>),
    (levels, i) -> array_append(levels, array_join(transform(
        sequence(0, (length(element_at(levels, -1)) - 1) div {2 * _WIDTH}),
        pair -> sha2(substring(element_at(levels, -1), pair * {2 * _WIDTH} + 1, {2 * _WIDTH}), 256)), '')))"""
#: The siblings of the node at ``place`` in a block, one for each level below the top; a missing one is empty.
_SIBLINGS = f"""transform(slice(levels, 1, size(levels) - 1), (level, i) -> struct(
    shiftright(place, i) % 2 = 1 as left,
    substring(level, (shiftright(place, i) ^ 1) * {_WIDTH} + 1, {_WIDTH}) as digest))"""
_FOLDED = """aggregate(path, coalesce(record.received, digest), (node, sibling) -> sha2(
    if(sibling.left, concat(sibling.digest, node), concat(node, sibling.digest)), 256))"""


def record_digest(fields: Sequence[str]) -> Column:
    """The hash of a record: each field as its length in UTF-8 bytes, a colon and its value, or ``-`` if it is null."""
    texts = [F.col(f"`{field}`").cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes (tree, nodes, position, digest, record), then of their tops, up to one block for each tree."""
    tiers = []
    while True:
        members = F.sort_array(F.collect_list(F.struct("position", "digest", "record"))).alias("members")
        blocks = nodes.groupBy("tree", "nodes", F.expr(f"position div {BLOCK_NODES}").alias("block")).agg(members)
        blocks = stored(blocks.selectExpr("tree", "nodes", "block", "members.record as records", f"{_LEVELS} as levels"), "manifest")
        tiers.append(blocks)
        if blocks.where(f"nodes > {BLOCK_NODES}").isEmpty():
            return tiers
        nodes = blocks.selectExpr(
            "tree",
            f"(nodes - 1) div {BLOCK_NODES} + 1 as nodes",
            "block as position",
            "element_at(levels, -1) as digest",
            "cast(null as string) as record",
        )


def _descend(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf with its siblings on the way to the root, given those above the top of each tree (tree, block, path)."""
    above = tops
    for blocks in reversed(tiers):
        carried = [c for c in tops.columns if c not in ("block", "path")]
        members = blocks.join(above.select("block", "path", *carried), ["tree", "block"])
        above = members.select("*", F.posexplode("records").alias("place", "record")).selectExpr(
            *carried,
            f"block * {BLOCK_NODES} + place as block",
            f"concat({_SIBLINGS}, path) as path",
            f"substring(levels[0], place * {_WIDTH} + 1, {_WIDTH}) as digest",
            "record",
        )
    return above


def build_manifest(
    records: DataFrame,
    fields: Sequence[str],
    *,
    id_column: str = "doc_id",
    group_column: str = "lang",
    received: Sequence[str] | None = None,
) -> DataFrame:
    """The digest of every record and its proof, which leads to the root of its group and on to that of the dataset.

    ``fields`` are the columns that a record's digest covers.  Records of a group are leaves in order of id (nulls first),
    repeated ids in order of their digests, and the groups are in order of their values (null first, strings by their UTF-8
    bytes).  Each two neighbours have the hash of both digests as parent; a last one without a neighbour has the hash of its
    own.  ``received`` names columns with a copy of the same fields as it came back from elsewhere, to be held against the
    proof; without it the records themselves are checked.

    Returns for each record: id, leaf, subroot, root, path (for each level whether the sibling is on the left, and its digest,
    empty if there is none), folded_root (what the copy and the path lead to) and verified (whether that is the root).  A
    repeated row is a leaf of its own, and an empty table gives no rows.
    """
    leaves = records.select(
        F.col(f"`{group_column}`").alias("group"),
        F.col(f"`{id_column}`").alias("id"),
        record_digest(fields).alias("digest"),
        (record_digest(received) if received else F.lit(None).cast("string")).alias("received"),
    )
    leaves = leaves.withColumn("received", F.expr("nullif(received, digest)"))
    numbered = number_rows(stored(leaves, "leaves"), ["group", "id", "digest", "received"], id_col="number")
    groups = numbered.groupBy("group").agg(F.min("number").alias("tree"), F.count("*").alias("nodes"))
    groups = stored(groups, "groups").withColumnRenamed("group", "own")
    nodes = numbered.join(groups, F.col("group").eqNullSafe(F.col("own"))).selectExpr(
        "tree", "nodes", "number - tree as position", "digest", "struct(id, received) as record"
    )
    tiers = _climb(nodes)

    # The groups' roots are the leaves of the last tree, which has the number 0.
    roots = tiers[-1].selectExpr("tree as record", "element_at(levels, -1) as digest")
    roots = number_rows(roots, ["record"], id_col="number")
    upper = _climb(roots.selectExpr("0L as tree", f"{groups.count()}L as nodes", "number - 1 as position", "digest", "record"))
    root = upper[-1].selectExpr("element_at(levels, -1)").first()
    no_path = "cast(array() as array<struct<left: boolean, digest: string>>) as path"
    start = records.sparkSession.range(1).selectExpr("0L as tree", "0L as block", no_path)
    tops = _descend(upper, start).selectExpr("record as tree", "0L as block", "path", "digest as subroot")
    proven = _descend(tiers, tops).withColumn("root", F.lit(root[0] if root else None).cast("string"))
    return proven.selectExpr(
        "record.id as id", "digest as leaf", "subroot", "root", "path", f"{_FOLDED} as folded_root"
    ).withColumn("verified", F.expr("folded_root = root"))
