"""Assigning documents to shards by weighted hash draws down a region, rack and shard tree.

At every level each child draws ``-ln(u) / weight`` from a hash of the key and
its own path, and the smallest draw wins, so a child gets keys in proportion
to its weight.  A child's draw depends on nothing but the key, its path and
its weight: when a weight rises, keys only move into that child, and when it
falls, they only leave it.  Everything below untouched nodes stays in place.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moatline.llm.texts import read_table

#: ``{region: {rack: {shard number: weight}}}``
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

#: Regions and racks of the first layout, and shards in each rack.
REGIONS, RACKS, RACK_SHARDS = 4, 2, 2
#: Documents numbered together in one task.
BLOCK_ROWS = 10_000


def shard_tree(count: int) -> Tree:
    """The tree of ``count`` equal shards.

    The first 16 fill four regions of two racks.  Every later shard opens a
    region of its own: a key that moves to a grown region draws again below
    it, and there only the new shard can receive it.
    """
    tree: dict[str, dict[str, dict[int, float]]] = {}
    places = [(f"region-{r}", f"rack-{k}") for _, r, k in product(range(RACK_SHARDS), range(REGIONS), range(RACKS))]
    for shard in range(count):
        region, rack = places[shard] if shard < len(places) else (f"region-{REGIONS + shard - len(places)}", "rack-0")
        tree.setdefault(region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def draw(key: Column, children: list[tuple[str, float]]) -> Column:
    """The path of the child with the smallest weighted draw for ``key``."""
    scores = []
    for path, weight in children:
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11)
            uniform = (bits + 1) / F.lit(float(2 ** 53 + 1))
            scores.append(F.struct((-F.ln(uniform) / F.lit(weight)).alias("score"), F.lit(path).alias("path")))
    return F.array_min(F.array(*scores))["path"]


def locate(key: Column, tree: Tree) -> Column:
    """Path ``region/rack/shard`` of a key: one draw among the children at each level."""
    def total(node) -> float:
        return sum(map(total, node.values())) if isinstance(node, Mapping) else node

    def descend(node: Mapping, prefix: str) -> Column:
        children = {f"{prefix}{name}": child for name, child in node.items() if total(child) > 0}
        if not children:
            raise ValueError("a tree needs a shard with a weight above 0")
        chosen = draw(key, [(path, total(child)) for path, child in children.items()])
        if not any(isinstance(c, Mapping) for c in children.values()):
            return chosen
        result = None
        for path, child in children.items():
            below = descend(child, f"{path}/")
            result = F.when(chosen == path, below) if result is None else result.when(chosen == path, below)
        return result

    return descend(tree, "")


def assign_shards(df: DataFrame, key_col: str, tree: Tree) -> DataFrame:
    """``df`` with ``region``, ``rack`` and ``shard``; existing columns of these names are replaced.

    Equal keys go to one shard.  A null key is a key like any other.
    """
    path = F.split(locate(F.col(key_col), tree), "/")
    return (df.withColumn("_path", path)
            .withColumns({"region": F.col("_path")[0], "rack": F.col("_path")[1],
                          "shard": F.col("_path")[2].cast("int")}).drop("_path"))


def number_slots(df: DataFrame, key_col: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``slot``: each row's place in its shard, counted from 0 without gaps.

    A shard's rows are dealt into blocks by a hash of the key.  Blocks are
    numbered in parallel and offset by the sizes of the blocks before them,
    so no task holds a whole shard.
    """
    blocks = max(64, df.count() // block_rows)
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(F.lit("block"), key_col), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n"))
               .select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    own = Window.partitionBy("shard", "_block").orderBy(key_col)
    return (dealt.withColumn("_place", F.row_number().over(own) - 1)
            .join(offsets, ["shard", "_block"])
            .withColumn("slot", F.col("_before") + F.col("_place")).drop("_block", "_place", "_before"))


def shard_documents(documents: DataFrame, count: int = 16) -> DataFrame:
    """Where each document goes, its size and checksum, and where it would go with one more shard.

    Size is the text's UTF-8 bytes plus 1.  A null text has no bytes; an empty
    table gives no rows.  Texts are measured where they are read; only ids
    and numbers are moved.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measured = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = assign_shards(measured, "doc_id", shard_tree(count))
    grown = F.element_at(F.split(locate(F.col("doc_id"), shard_tree(count + 1)), "/"), -1).cast("int")
    return (number_slots(placed.withColumn("grown_shard", grown), "doc_id")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "region", "rack"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 16 shards."""
    return shard_documents(read_table(spark, data_dir, "documents"))
