"""A Merkle manifest of a table: digests that prove each row, and show where a copy differs.

Every row is a leaf.  The leaves of one group (a language) form a tree in id
order, whose nodes digest up to eight neighbours; the groups' roots form one
more tree, whose root stands for the whole table.

Leaves are cut into superblocks of 4,096 neighbours.  Each superblock is
reduced to one node, and these nodes form the (4,096 times smaller) tree
above, which is built the same way.  Then every superblock's leaves meet the
few nodes that they need from outside in one cogrouped task, which completes
the proofs and folds every leaf of the audited copy up to the root.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moatline.llm.texts import read_table, stored
from moatline.operators.common import consecutive_ids

#: Neighbours digested into one node, and levels reduced within a superblock.
FANOUT, LEVELS = 8, 4
SUPERBLOCK = FANOUT ** LEVELS
#: Characters of a digest, as lowercase hexadecimal text.
HEX = 64


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """Digest of a row: each value with its length in bytes in front, ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def reduce_levels(nodes: list[str], size: int) -> list[list[str]]:
    """The runs of neighbours, joined, of each level of a superblock in a tree of ``size`` nodes.

    A tree that fits into one superblock ends at its root; in a larger one
    each superblock climbs all levels, even with a single node.
    """
    levels = []
    while len(levels) < LEVELS and (size > SUPERBLOCK or len(nodes) > 1):
        runs = ["".join(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        levels.append(runs)
        nodes = [digest(run) for run in runs]
    return levels


def siblings(levels: list[list[str]], place: int) -> Iterator[tuple[str, str]]:
    """The digests left and right of a node, level by level."""
    for runs in levels:
        place, at = divmod(place, FANOUT)
        yield runs[place][:at * HEX], runs[place][(at + 1) * HEX:]


def superblock_top(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    levels = reduce_levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]))
    top = digest(levels[-1][0]) if levels else nodes["digest"].iloc[0]
    size = -(-int(nodes["size"].iloc[0]) // SUPERBLOCK)
    return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "place": nodes["block"].iloc[:1], "size": size, "digest": top})


def extend_paths(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    nodes, top = nodes.sort_values("place"), above.iloc[0]
    levels = reduce_levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]))
    pairs = [list(siblings(levels, i)) for i in range(len(nodes))]
    return nodes[["tree", "place"]].assign(
        left=[[a for a, _ in p] + list(top["left"]) for p in pairs],
        right=[[b for _, b in p] + list(top["right"]) for p in pairs], root=top["root"])


def prove_leaves(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    nodes, top = nodes.sort_values("place"), above.iloc[0]
    levels = reduce_levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]))
    outer = list(zip(top["left"], top["right"]))
    outer_text = "".join(a + b for a, b in outer)
    proofs, folded = [], []
    for i, node in enumerate(nodes["audited"]):
        inner = list(siblings(levels, i))
        proofs.append(digest("".join([a + b for a, b in inner]) + outer_text))
        for a, b in inner + outer:
            node = digest(a + node + b)
        folded.append(node)
    return pd.DataFrame({"id": nodes["id"], "leaf": nodes["digest"], "subroot": top["subroot"], "root": top["root"],
                         "proof_sha256": proofs, "folded_root": folded})


def superblock_tops(nodes: DataFrame) -> DataFrame:
    """One node for each superblock of ``nodes`` (tree, block, place, size, digest)."""
    return nodes.select("tree", "block", "place", "size", "digest").groupBy("tree", "block").applyInPandas(
        superblock_top, "tree long, place long, size long, digest string")


def paths_to_root(nodes: DataFrame, largest: int) -> DataFrame:
    """Each node's siblings on the way up, and the root of its tree.

    ``nodes`` has (tree, place, size, digest); ``largest`` is the greatest
    size.  Every round leaves a node for each superblock, so few are needed.
    """
    if largest <= 1:
        nothing = F.array().cast("array<string>")
        return nodes.select("tree", "place", nothing.alias("left"), nothing.alias("right"), F.col("digest").alias("root"))
    nodes = nodes.withColumn("block", F.expr(f"place div {SUPERBLOCK}"))
    above = paths_to_root(stored(superblock_tops(nodes), "tree-tops"), -(-largest // SUPERBLOCK))
    return nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInPandas(
        extend_paths, "tree long, place long, left array<string>, right array<string>, root string")


def placed_leaves(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``tree`` (groups counted in order), its ``place`` in it and the tree's ``size``, from 0.

    Leaves are sorted in ranges, so a group may lie in many partitions; each
    partition's part of a group is offset by the parts before it.
    """
    order = ["group", "id", "digest"]
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(leaves.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumns({
        "part": F.spark_partition_id(),
        "row": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}), "sorted-leaves")
    counts = ranged.groupBy("part", "group").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    whole = Window.partitionBy("group")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("part", "group", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(whole).alias("size"))
    trees = consecutive_ids(counts.select("group").distinct(), ["group"], start=-1, name="tree")
    shifts = counts.alias("c").join(trees.alias("t"), F.expr("c.group <=> t.group")).select("c.*", "tree")
    return (ranged.alias("r").join(shifts.alias("s"), F.expr("r.part = s.part and r.group <=> s.group"))
            .select("r.id", "r.digest", "r.audited", "s.tree", "s.size", (F.col("row") + F.col("shift")).alias("place")))


def manifest(df: DataFrame, id_col: str, group_col: str, columns: list[str],
             audited: Mapping[str, Column] | None = None) -> DataFrame:
    """Digests and proof of every row, and whether an audited copy of it still leads to the same root.

    ``audited`` gives the copy's value of the columns that may differ.  One
    row is returned for each row of ``df``: its id, ``leaf``, ``subroot`` (of
    its group), ``root``, ``proof_sha256`` (digest of all siblings on the way
    up), ``folded_root`` (from the copy) and ``verified``.

    Null ids and null groups come first.  Rows with equal ids stand in the
    order of their digests, so repeated rows are leaves of their own.  An
    empty table has no rows and no root.  Other columns can have any name.
    """
    own = [F.col(c) for c in columns]
    copy = [(audited or {}).get(c, F.col(c)) for c in columns]
    leaves = stored(df.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), leaf_digest(own).alias("digest"),
                              leaf_digest(copy).alias("audited")), "leaves")
    leaves = placed_leaves(leaves).withColumn("block", F.expr(f"place div {SUPERBLOCK}"))
    tops = stored(superblock_tops(leaves), "tree-tops")
    in_tree = stored(paths_to_root(tops, tops.agg(F.max("size")).first()[0] or 0), "tree-paths")
    groups = in_tree.filter("place = 0").select("tree", F.col("root").alias("digest"))
    count = groups.count()
    in_root = paths_to_root(groups.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                          F.lit(count).cast("long").alias("size"), "digest"), count)
    above = in_tree.alias("t").join(in_root.alias("r"), F.expr("t.tree = r.place")).select(
        "t.tree", "t.place", F.concat("t.left", "r.left").alias("left"), F.concat("t.right", "r.right").alias("right"),
        F.col("t.root").alias("subroot"), "r.root")
    kind = df.schema[id_col].dataType.simpleString()
    proven = leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInPandas(
        prove_leaves, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proven.select(F.col("id").alias(id_col), "leaf", "subroot", "root", "proof_sha256", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents, audited against a copy whose texts lost their capitals in about a third of the rows."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    copy = F.when(changed, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    return manifest(read_table(spark, data_dir, "documents"), "doc_id", "lang",
                    ["doc_id", "source", "lang", "n_chars", "text"], {"text": copy})
