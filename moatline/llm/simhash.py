"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint holds, for each of 64 bits, the majority over the hashes of a
text's word shingles.  Texts are linked when their fingerprints differ in few
bits, and linked texts form one group.

Links are found without comparing all pairs.  The 64 bits are cut into
segments; two fingerprints within the distance agree in one of the segments
up to that segment's small radius.  Each fingerprint is therefore stored
under its own value in every segment and looked up under all values within
the radius; complete distances are then compared.  The cut follows from the
number of fingerprints, so that lookups stay selective, and every cut finds
every link.
"""

from __future__ import annotations

from itertools import chain, combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from moatline.llm.graph import components
from moatline.llm.texts import read_table, stored, words

BITS = 64
#: Words in a shingle, and differing bits up to which fingerprints are linked.
SHINGLE_WORDS, MAX_DISTANCE = 4, 4
#: Seed of the shingle hash.
SEED = 42
#: Pairs of fingerprints compared at once.
PAIRS = 4_000_000


def text_fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit integer.

    A-Z count as a-z.  A text with fewer words than a shingle is one shingle;
    a text without words has fingerprint 0.
    """
    ws = [w.lower() for w in words(text)]
    if not ws:
        return 0
    shingles = map(b" ".join, zip(*(ws[i:] for i in range(size)))) if len(ws) > size else iter([b" ".join(ws)])
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Column of the texts' SimHash fingerprints (long)."""
    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), size) for t in texts], pa.int64())
    return run(text)


def cut_segments(count: int, distance: int) -> list[tuple[int, int, int]]:
    """``(lowest bit, length, radius)`` of each segment, for ``count`` fingerprints.

    Radii add up to ``distance - segments + 1``: were all of them exceeded, the
    whole distance would be too.  Of all such cuts the one with the fewest
    expected lookups and comparisons is taken.
    """
    def cost(cut):
        return sum(sum(comb(n, r) for r in range(radius + 1)) * (1 + count / 2 ** n) for _, n, radius in cut)

    cuts = []
    for parts in range(2, distance + 2):
        radii = [(distance - parts + 1) // parts + (i < (distance - parts + 1) % parts) for i in range(parts)]
        edges = [BITS * i // parts for i in range(parts + 1)]
        cuts.append([(a, b - a, r) for a, b, r in zip(edges, edges[1:], radii)])
    return min(cuts, key=cost)


def lookups(prints: DataFrame, distance: int, count: int) -> DataFrame:
    """Table entries and probes of ``prints(node, fingerprint)`` in every segment.

    Of two different segment values only the lower one probes for the higher.
    """
    rows = []
    for number, (low, length, radius) in enumerate(cut_segments(count, distance)):
        masks = [sum(1 << b for b in bits) for r in range(1, radius + 1) for bits in combinations(range(length), r)]
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << length) - 1))
        probes = F.filter(F.transform(F.array(*map(F.lit, masks)).cast("array<bigint>"),
                                      lambda m: value.bitwiseXOR(m)), lambda v: v > value)
        places = F.concat(F.array(F.struct(value.alias("v"), F.lit(False).alias("probe"))),
                          F.transform(probes, lambda v: F.struct(v.alias("v"), F.lit(True).alias("probe"))))
        rows.append(F.transform(places, lambda p: F.struct(
            (p["v"] + F.lit(number << 56)).alias("key"), p["probe"].alias("probe"))))
    return prints.select("node", "fingerprint", F.inline(F.concat(*rows)))


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as links ``a-b``, at most one for each node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while len(one):
        low, high = np.minimum(label[one], label[two]), np.maximum(label[one], label[two])
        apart = low < high
        if not apart.any():
            break
        one, two = one[apart], two[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def link_group(keys, probe, nodes, prints, distance: int):
    """Links among rows sorted by key, table entries first, in pieces of bounded size."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    group = np.cumsum(np.r_[True, keys[1:] != keys[:-1]]) - 1
    entries = np.add.reduceat(~probe, starts)
    begin = starts[group]
    partners = np.where(probe, entries[group], np.arange(len(keys)) - begin)
    total = np.cumsum(partners)
    row = 0
    while row < len(keys):
        stop = max(row + 1, int(np.searchsorted(total, (total[row - 1] if row else 0) + PAIRS, "right")))
        n = partners[row:stop]
        left = np.repeat(np.arange(row, stop), n)
        right = np.repeat(begin[row:stop] - (np.cumsum(n) - n), n) + np.arange(len(left))
        near = np.bitwise_count((prints[left] ^ prints[right]).view(np.uint64)) <= distance
        if near.any():
            yield forest(nodes[left[near]], nodes[right[near]])
        row = stop


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all ``prints(node, fingerprint)`` within ``distance``.

    Fingerprints must be distinct.  A bucket's links are thinned to a forest
    where they are found, so a dense group gives a link for each member, not
    for each pair.
    """
    def run(batches):
        held: list[tuple] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                part = tuple(np.asarray(c) if c.type != pa.bool_() else c.to_numpy(zero_copy_only=False)
                             for c in batch.columns)
                held.append(part)
                if not len(part[0]) or held[0][0][0] == part[0][-1]:
                    continue
            if not held:
                return
            rows = [np.concatenate(c) for c in zip(*held)]
            cut = len(rows[0]) if batch is None else int(np.searchsorted(rows[0], rows[0][-1]))
            held = [tuple(c[cut:] for c in rows)] if batch is not None else []
            for a, b in link_group(*(c[:cut] for c in rows), distance) if cut else ():
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (lookups(prints, distance, prints.count()).select("key", "probe", "node", "fingerprint")
            .repartition("key").sortWithinPartitions("key", "probe").mapInArrow(run, "a long, b long"))


def near_duplicates(df: DataFrame, id_col: str, text_col: str, size: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id``: the least id a row reaches over links.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Rows of equal fingerprints are one node.  A row with a null id takes its
    group's id, or null when nothing else is in the group.
    """
    rows = stored(df.select(F.col(id_col).alias("_id"), fingerprint(F.col(text_col), size).alias("fingerprint")),
                  "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("_id").alias("node"))
    groups = components(near_links(prints.where("node is not null").select("node", "fingerprint"), distance))
    named = prints.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "fingerprint").select(F.col("_id").alias(id_col), "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    return (near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text")
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))))


def keep_one_each(documents: DataFrame) -> DataFrame:
    """The document with the least id of every near-duplicate group, with all its columns.

    Documents without an id stay, as they cannot be told apart from their group.
    """
    groups = near_duplicates(documents, "doc_id", "text")
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)
