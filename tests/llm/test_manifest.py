"""The manifest against a tree built in plain Python, on records made up for the test."""

import hashlib

from spanlake.llm import manifest

SCHEMA = "doc_id long, lang string, text string, copy string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def tree(leaves):
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i in range(len(leaves)):
            paths[i] += level[at[i] ^ 1 : (at[i] ^ 1) + 1]
            at[i] //= 2
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths


def test_manifest_equals_a_plain_tree(spark):
    """Groups around the size of a block, one without a name and one with repeated rows; some records were tampered with."""
    sizes = {None: 3, "": 1, "de": 2, "en": 127, "fr": 128, "zh": 130, "é": 5}
    rows = [(i * 7 % 101, lang, None if i % 5 == 0 else f"text ä{i}") for lang, size in sizes.items() for i in range(size)]
    rows += [rows[-1]] * 2
    data = [(*row, "changed" if row[0] == 7 else row[2], "own") for row in rows]
    found = manifest.build_manifest(
        spark.createDataFrame(data, SCHEMA), ["doc_id", "lang", "text"], received=["doc_id", "lang", "copy"]
    ).collect()
    groups = [[leaf(r) for r in sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0], leaf(r)))] for lang in sizes]
    trees = [tree(leaves) for leaves in groups]
    root, above = tree([top for top, _ in trees])
    expected = sorted(
        (one, top, root, "".join(path + up)) for leaves, (top, paths), up in zip(groups, trees, above, strict=True) for one, path in zip(leaves, paths, strict=True)
    )
    assert sorted((r.leaf, r.subroot, r.root, "".join(s.digest for s in r.path)) for r in found) == expected
    assert all(r.verified == (r.id != 7) == (r.folded_root == root) for r in found)


def test_large_group_and_empty_table(spark):
    rows = [(i, "en", f"{i}") for i in range(1000)]
    records = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = manifest.build_manifest(records, ["doc_id", "text"]).collect()
    assert {r.root for r in found} == {tree([leaf((i, t)) for i, _, t in rows])[0]}
    assert all(r.verified for r in found)
    assert manifest.build_manifest(records.limit(0), ["doc_id", "text"]).count() == 0
