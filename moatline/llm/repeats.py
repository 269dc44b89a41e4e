"""Removing passages that an earlier document already holds: seed and extend.

Seeds are winnowed anchors: of all five-word runs in a window, the one with the
lowest hash.  Equal windows have equal anchors, so documents are joined on the
few anchors that more than one of them has, and all other text is left alone.
From a shared anchor the match is extended both ways, word by word, against one
earlier document, as far as the anchor reaches; the next anchor carries it on.
Matches that touch make up a maximal repeat.  Words are compared, not hashes.

An anchor in very many documents is searched in parts.  Each part leaves over only
the first document with a window, so the parts are then compared with few rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from moatline.llm.texts import read_table, slices, stored, words

#: Words of the shortest repeat, and of an anchor.
MIN_WORDS, ANCHOR_WORDS = 13, 5
#: Documents with one anchor that are searched together.
PART_DOCUMENTS = 2_000
#: Odd multiplier of the hash of an anchor.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def combine(hashes: np.ndarray, size: int, factor: np.uint64 = FACTOR) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    total = hashes[:len(hashes) - size + 1].copy()
    for i in range(1, size):
        total = total * factor + hashes[i:len(hashes) - size + 1 + i]
    total ^= total >> np.uint64(32)
    total *= factor
    return total ^ (total >> np.uint64(29))


def window_anchors(hashes: np.ndarray, size: int) -> np.ndarray:
    """The anchor of every window of ``size`` words: the lowest hash of its runs."""
    lowest, width, wanted = combine(hashes, ANCHOR_WORDS), 1, size - ANCHOR_WORDS + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    return lowest.view(np.int64)


def word_hashes(text: str | None) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words(text)), dtype=np.uint64)


def listed(parts: list[np.ndarray], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), values)


def anchors(text, size: int):
    """Column with each text's distinct anchors; empty for texts shorter than a window."""
    @F.arrow_udf("array<long>")
    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for t in texts:
            hashes = word_hashes(t.as_py())
            parts.append(np.unique(window_anchors(hashes, size)) if len(hashes) >= size else np.zeros(0, np.int64))
        return listed(parts, pa.array(np.concatenate([*parts, np.zeros(0, np.int64)])))
    return run(text)


def seed_places(found: np.ndarray, seeds: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share one of the sorted ``seeds``: first window, number of windows, index of the seed."""
    index = np.minimum(np.searchsorted(seeds, found), len(seeds) - 1)
    at = np.flatnonzero(seeds[index] == found)
    if not len(at):
        return at, at, at
    fresh = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(found[at]) != 0)])
    begin = np.flatnonzero(fresh)
    within = np.arange(len(at)) - np.repeat(begin, np.diff([*begin, len(at)]))
    begin = np.flatnonzero(within % reach == 0)  # text that repeats itself can have one anchor all along
    return at[begin], np.diff([*begin, len(at)]), index[at[begin]]


def batch_of(rows: list[tuple], fields: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)


def seed_passages(texts: DataFrame, size: int) -> DataFrame:
    """The words around every shared anchor: all windows that have it, as one passage.

    ``texts`` has ``_key``, ``seeds`` (anchor and number of parts) and ``text``.
    ``part`` is 0 for an anchor that is searched in one part.  A passage that a
    document repeats is one row with all its ``starts``.
    """
    schema = "_key long, anchor long, part int, passage binary, starts array<int>"
    fields = pa.schema([("_key", pa.int64()), ("anchor", pa.int64()), ("part", pa.int32()), ("passage", pa.binary()), ("starts", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                rows = []
                for key, own, text in zip(*piece.columns):
                    ws, key = words(text.as_py()), key.as_py()
                    anchor, parts = (np.asarray(own.values.field(i)) for i in (0, 1))
                    order = np.argsort(anchor)
                    hashes = np.fromiter(map(xxh3_64_intdigest, ws), dtype=np.uint64)
                    start, count, index = seed_places(window_anchors(hashes, size), anchor[order], size - ANCHOR_WORDS + 1)
                    split = parts[order][index]
                    part = np.where(split > 1, 1 + key % split, 0)
                    places = {}
                    for i, n, *seed in zip(start.tolist(), count.tolist(), anchor[order][index].tolist(), part.tolist()):
                        places.setdefault(b" ".join(ws[i:i + n + size - 1]), (*seed, []))[2].append(i)
                    rows += [(key, *seed, passage, starts) for passage, (*seed, starts) in places.items()]
                yield batch_of(rows, fields)

    return texts.select("_key", "seeds", "text").mapInArrow(run, schema)


def extend(passages: Iterable[tuple[int, int, int, bytes, list[int]]], size: int,
           state: dict) -> Iterator[tuple[int, list[int], int, bytes | None]]:
    """Matches of passages with those of earlier documents: document, first words, number of words, None.

    ``passages`` (document, anchor, part, words, places) come ordered by anchor,
    part and document; ``state`` keeps the current anchor's windows between calls.
    Of an anchor in several parts, windows without a match are returned with their words.
    """
    for key, anchor, part, passage, starts in passages:
        if state.get("group") != (anchor, part):
            state.update(group=(anchor, part), whole={}, seen={})
        seen = state["seen"]
        ws = passage.split(b" ")
        if state["whole"].setdefault(passage, key) < key:
            yield key, starts, len(ws), None
            continue
        at = 0
        while at + size <= len(ws):
            window = b" ".join(ws[at:at + size])
            earlier, theirs, there = seen.setdefault(window, (key, ws, at))
            if earlier < key:
                length = size
                while at + length < len(ws) and there + length < len(theirs) and ws[at + length] == theirs[there + length]:
                    length += 1
                yield key, [start + at for start in starts], length, None
                at += length - size
            elif part:
                yield key, [start + at for start in starts], size, window
            at += 1


def matches(passages: DataFrame, size: int) -> DataFrame:
    """``_key``, ``start`` and ``length`` of every match with an earlier document."""
    schema = "_key long, starts array<int>, length int, rest binary"
    fields = pa.schema([("_key", pa.int64()), ("starts", pa.list_(pa.int32())), ("length", pa.int32()), ("rest", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = {}
        for batch in batches:
            yield batch_of(list(extend(zip(*(c.to_pylist() for c in batch.columns)), size, state)), fields)

    ordered = passages.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "_key")
    found = stored(ordered.mapInArrow(run, schema), "repeat-matches")
    first = F.min("_key").over(Window.partitionBy("rest"))
    across = found.where("rest is not null").withColumn("first", first).where("first < _key")
    known = found.where("rest is null").drop("rest").union(across.select("_key", "starts", "length"))
    return known.select("_key", F.explode("starts").alias("start"), "length")


def cut(text, repeats, copy, size: int):
    """Column with each text without the words in its ``repeats``; a whole ``copy`` loses all windows."""
    kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    @F.arrow_udf("text string, n_words long, n_removed long")
    def run(texts: pa.Array, repeated: pa.Array, copied: pa.Array) -> pa.Array:
        rows = []
        for t, own, whole in zip(texts, repeated, copied):
            ws = words(t.as_py())
            kept = ws
            if whole.as_py() and len(ws) >= size:
                kept = []
            elif own.is_valid and len(own.values):
                change = np.zeros(len(ws) + 1, dtype=np.int64)
                start, length = (np.asarray(own.values.field(i)) for i in (0, 1))
                np.add.at(change, start, 1)
                np.add.at(change, start + length, -1)
                kept = list(compress(ws, np.cumsum(change)[:-1] == 0))
            rows.append({"text": b" ".join(kept).decode(), "n_words": len(ws), "n_removed": len(ws) - len(kept)})
        return pa.array(rows, kind)
    return run(text, repeats, copy)


def remove_repeats(documents: DataFrame, size: int = MIN_WORDS, part_documents: int = PART_DOCUMENTS) -> DataFrame:
    """``doc_id``, the ``text`` left (words joined by one space), ``n_words`` and ``n_removed`` of every document.

    A word goes if it lies in a window that also starts in a document with a
    smaller id.  Windows are judged on the input, not on what is left.  Null, empty and short texts hold no window
    and keep all their words; so do documents without an id.  Documents need
    distinct ids; a row delivered twice gives the same result twice.
    """
    # All joins with the texts use the same shuffled copy of them, so their plans below the join must be equal:
    # a key that is never null needs no filter in any.
    nobody = F.lit(-2 ** 63)
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), nobody).alias("_key"), "text")
    # A whole copy repeats all its windows and adds none, so only the first document of each text is searched.
    whole = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("_key"), F.unhex(F.md5("text")).alias("whole"))
    original = whole.groupBy("whole").agg(F.min("_key").alias("original"))
    copies = stored(whole.join(original, "whole").where("original < _key")
                    .select("_key", F.lit(True).alias("copy")).distinct(), "whole-copies")
    known = F.when((F.col("_key") != nobody) & F.col("copy").isNull(), F.col("text"))
    seeds = texts.join(copies, "_key", "left").select("_key", F.explode(anchors(known, size)).alias("anchor"))
    shared = (seeds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("anchor", (1 + F.floor(F.col("n") / part_documents)).cast("int").alias("parts")))
    own = seeds.join(shared, "anchor").groupBy("_key").agg(F.collect_list(F.struct("anchor", "parts")).alias("seeds"))
    found = matches(seed_passages(texts.join(own, "_key"), size), size)
    repeated = found.groupBy("_key").agg(F.collect_list(F.struct("start", "length")).alias("repeats"))
    joined = texts.join(repeated, "_key", "left").join(copies, "_key", "left")
    return (joined.select("_key", cut(F.col("text"), F.col("repeats"), F.col("copy"), size).alias("_left"))
            .select(F.when(F.col("_key") != nobody, F.col("_key")).alias("doc_id"), "_left.*"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, words removed as repeats of earlier documents, and a digest of the rest."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
