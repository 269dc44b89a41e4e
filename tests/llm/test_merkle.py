"""The manifest against a plain tree built from the definition."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from moatline.llm import merkle

COLUMNS = ["doc_id", "lang", "text"]


def plain_digest(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return plain_digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """Root, and each node's path of (left, right) siblings."""
    paths = [[] for _ in nodes]
    where = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(where):
            run = at // 8 * 8
            paths[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 8])))
            where[i] = at // 8
        nodes = [plain_digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain_manifest(rows, change):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0], plain_leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = {g: plain_tree([plain_leaf(r) for r in members]) for g, members in groups.items()}
    root, tops = plain_tree([t[0] for t in trees.values()])
    out = []
    for (group, members), top in zip(groups.items(), tops):
        for row, path in zip(members, trees[group][1]):
            folded = plain_leaf(change(row))
            for a, b in path + top:
                folded = plain_digest(a + folded + b)
            proof = plain_digest("".join(a + b for a, b in path + top))
            out.append((row[0], plain_leaf(row), trees[group][0], root, proof, folded, folded == root))
    return sorted(out, key=str)


def manifest_rows(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumns({"tree": F.lit(1), "block": F.lit(2)})
    found = merkle.manifest(df, "doc_id", "lang", COLUMNS, {"text": F.regexp_replace("text", "B", "b")})
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("count", [1, 8, 9, 75])
def test_equals_a_plain_tree(spark, count):
    rows = [(i * 7 % 101, [None, "a", "é", "a"][i % 4], [None, "", "B é", "text"][i % 3]) for i in range(count)]
    rows += rows[:2] + [(None, "a", "B"), (None, "only", None)]
    assert manifest_rows(spark, rows) == plain_manifest(rows, lambda r: (*r[:2], r[2] and r[2].replace("B", "b")))


def test_trees_of_several_superblocks(spark):
    rows = [(i, "b" if i % 50 else "a", "B" if i % 7 else "x") for i in range(2 * merkle.SUPERBLOCK + 200)]
    assert manifest_rows(spark, rows) == plain_manifest(rows, lambda r: (*r[:2], r[2].replace("B", "b")))


def test_paths_climb_several_superblocks(spark):
    digests = [plain_digest(str(i)) for i in range(merkle.SUPERBLOCK + 90)]
    nodes = spark.createDataFrame([(0, i, len(digests), d) for i, d in enumerate(digests)], "tree long, place long, size long, digest string")
    root, paths = plain_tree(digests)
    found = {r["place"]: r for r in merkle.paths_to_root(nodes, len(digests)).collect()}
    assert len(found) == len(digests) and {r["root"] for r in found.values()} == {root}
    assert all(list(zip(found[i]["left"], found[i]["right"])) == paths[i] for i in range(len(digests)))


def test_no_rows(spark):
    assert manifest_rows(spark, []) == []
