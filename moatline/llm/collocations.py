"""Mining phrases whose words stand together far more often than chance would have it.

Words are numbered by falling frequency, so frequent pairs lie in the top
left of the table of all pairs.  That table is cut into square tiles.  Tiles
with many pairs are counted by direct address in a dense array, and the thin
rest as a sorted list of coordinates.  The frequent pairs are ranked and
numbered in turn, and two pairs that overlap in a word are counted as a pair
again, which gives the phrases of three words, and so on.

Documents are read once and kept as blocks of word numbers.  A block gets the
numbers of its own words or pairs by a join, so no task holds a vocabulary
larger than its block.  Word numbers and counted pairs travel between tasks
and lie on disk as compressed arrays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moatline.llm.texts import read_table, stored

#: Words and piece ends held before a task writes its blocks; a longer document gets a block of its own.
BLOCK_WORDS = 2_000_000
#: Numbers of a block that are worked on at once.
WINDOW = 1_000_000
#: Bytes of one text that are split into words at once.
SPLIT_BYTES = 4_000_000
#: Numbers along a tile's side, and tiles along the side of the part where dense tiles are looked for.
TILE, HEAD_TILES = 512, 32
#: A tile with a pair for every so many of its places is counted by direct address.
DENSE_SHARE = 16
#: Stands for the end of a piece; no UTF-8 text holds this byte.
PIECE_END = b"\xff"

#: Lower-cases A-Z, ends pieces at their marks and line breaks, and makes tabs spaces.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r",
                          b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


def split_words(text: str) -> Iterator[list[bytes]]:
    """The words of a text and the ends of its pieces, in parts of bounded length."""
    coded = text.encode().translate(LETTERS)
    start = 0
    while start < len(coded):
        end = start + SPLIT_BYTES
        if end < len(coded):  # cut behind a word
            ends = [at for mark in (b" ", b"\n") if (at := coded.find(mark, end)) >= 0]
            end = min(ends, default=len(coded))
        yield coded[start:end].replace(b"\n", b" " + PIECE_END + b" ").split(b" ")
        start = end
    yield [PIECE_END]


def packed(numbers: np.ndarray) -> bytes:
    """Compressed integers.  All first bytes come first, then all second ones, as bytes of one place are alike."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def decompressed(data: bytes) -> bytes:
    return pa.input_stream(pa.py_buffer(data), compression="zstd").read()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    """The integers behind :func:`packed`, which were of this ``kind``."""
    places = np.frombuffer(decompressed(data), np.uint8)
    return np.ascontiguousarray(places.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class WordBlock:
    """Words of one language as numbers into a list of distinct words."""

    def __init__(self):
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[PIECE_END], self.numbers[b""]  # 0: end of a piece, 1: nothing between two spaces
        self.codes: list[np.ndarray] = []

    def add(self, text: str) -> int:
        before = len(self.codes)
        for words in split_words(text):
            codes = np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))
            self.codes.append(codes[codes != 1])
        return sum(map(len, self.codes[before:]))

    def row(self, lang: str) -> dict:
        codes = np.concatenate(self.codes)
        counts = np.bincount(codes, minlength=len(self.numbers))
        return {"lang": lang, "words": [w.decode() for w in self.numbers if w != PIECE_END], "counts": counts[1:].tolist(),
                "codes": packed(codes)}


BLOCK_SCHEMA = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())),
                          ("codes", pa.binary())])


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of (lang, text) rows: distinct words with their counts, and the texts as numbers into them."""
    blocks: defaultdict[str, WordBlock] = defaultdict(WordBlock)
    held = 0

    def flush():
        for lang, block in blocks.items():
            yield pa.RecordBatch.from_pylist([block.row(lang)], schema=BLOCK_SCHEMA)
        blocks.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            if text:
                held += blocks[lang].add(text)
            if held > BLOCK_WORDS:
                yield from flush()
                held = 0
    yield from flush()


def windows(numbers: np.ndarray) -> Iterator[np.ndarray]:
    """Parts of bounded length, as 64-bit integers; each begins with the last number of the one before."""
    for start in range(0, max(1, len(numbers) - 1), WINDOW):
        yield numbers[start:start + WINDOW + 1].astype(np.int64)


def count_pairs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of neighbours, as ``first << 32 | second``, and their counts; 0 belongs to no pair."""
    first, second = numbers[:-1], numbers[1:]
    real = (first > 0) & (second > 0)
    first, second = first[real], second[real]
    side = TILE * HEAD_TILES
    head = (first < side) & (second < side)
    tile = np.where(head, first // TILE * HEAD_TILES + second // TILE, HEAD_TILES ** 2)
    load = np.bincount(tile, minlength=HEAD_TILES ** 2 + 1)
    load[-1] = 0  # the rest of the table
    dense = np.flatnonzero(load >= TILE * TILE // DENSE_SHARE)
    place = np.full(len(load), -1)
    place[dense] = np.arange(len(dense))
    at = place[tile]
    direct = at >= 0
    counts = np.bincount((at[direct] * TILE + first[direct] % TILE) * TILE + second[direct] % TILE)
    found = np.flatnonzero(counts)
    row, column = np.divmod(dense[found // TILE ** 2], HEAD_TILES)
    pairs = (row * TILE + found // TILE % TILE) << 32 | (column * TILE + found % TILE)
    thin, thin_counts = np.unique(first[~direct] << 32 | second[~direct], return_counts=True)
    return np.concatenate([pairs, thin]), np.concatenate([counts[found], thin_counts])


def dealt(bucket: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[bytes]]:
    """The buckets in use, the places of each one's keys in ascending order, and its steps from key to key and counts, packed."""
    order = np.lexsort((keys, bucket))
    found, starts = np.unique(bucket[order], return_index=True)
    parts = np.split(order, starts[1:]) if len(found) else []
    return found, parts, [packed(np.concatenate([np.diff(keys[part], prepend=0), counts[part]])) for part in parts]


def word_counts(blocks: DataFrame, buckets: int) -> DataFrame:
    """How often each word occurs in each block: rows (bucket, block, keys, lang, words); a key is a word's number in the block."""
    def run(batches):
        for batch in batches:
            for block, lang, words, counts in zip(*(column.to_pylist() for column in batch.columns)):
                keys = np.flatnonzero(counts)
                bucket = np.fromiter((crc32(words[key].encode()) % buckets for key in keys), np.int64, len(keys))
                found, parts, packs = dealt(bucket, keys + 1, np.array(counts)[keys])
                texts = [pa.compress("\n".join(words[key] for key in keys[part]).encode(), codec="zstd", asbytes=True) for part in parts]
                yield pa.RecordBatch.from_pydict({"bucket": found, "block": np.full(len(found), block), "keys": pa.array(packs, pa.binary()),
                                                  "lang": pa.array([lang] * len(found), pa.string()), "words": pa.array(texts, pa.binary())})

    return blocks.select("block", "lang", "words", "counts").mapInArrow(
        run, "bucket long, block long, keys binary, lang string, words binary")


def pair_counts(blocks: DataFrame, buckets: int) -> DataFrame:
    """How often each pair of numbers occurs in each window of each block: rows (bucket, block, keys)."""
    def run(batches):
        for batch in batches:
            for block, numbers in zip(batch.column(0).to_pylist(), batch.column(1)):
                for window in windows(unpacked(numbers.as_py(), "<i4")):
                    keys, counts = count_pairs(window)
                    bucket = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % buckets
                    found, _, packs = dealt(bucket, keys, counts)
                    yield pa.RecordBatch.from_pydict({"bucket": found, "block": np.full(len(found), block),
                                                      "keys": pa.array(packs, pa.binary())})

    return blocks.select("block", "numbers").mapInArrow(run, "bucket long, block long, keys binary")


def frequent_keys(counted: DataFrame, least: int, buckets: int) -> DataFrame:
    """The keys that occur ``least`` times or more in all, in one row a bucket.

    ``frequent`` lists them with ``number`` and ``a``, and with lang and word
    if they are words.  ``blocks`` has each block's own keys among them,
    packed as steps from one key to the next, then numbers.

    Keys are dealt to buckets by hash and ranked by falling count ``a`` in
    each; taking turns through the buckets numbers them by frequency overall.
    So one shuffle counts, ranks and tells each block its numbers.
    """
    named = "words" in counted.columns

    def run(bucket, group):
        parts = [unpacked(keys, "<i8").reshape(2, -1) for keys in group["keys"].to_pylist()]
        row = np.repeat(np.arange(len(parts)), [part.shape[1] for part in parts])
        keys = np.concatenate([np.cumsum(steps) for steps, _ in parts])
        if named:  # the same word has another number in each block
            words = pa.array([w for text in group["words"].to_pylist() for w in decompressed(text).decode().split("\n")], pa.large_string())
            lang = group["lang"].combine_chunks().cast(pa.large_string()).take(pa.array(row))
            at = pc.binary_join_element_wise(words, lang, pa.scalar(" ", pa.large_string())).dictionary_encode().indices.to_numpy()
        else:
            at = np.unique(keys, return_inverse=True)[1]
        a = np.bincount(at, weights=np.concatenate([counts for _, counts in parts])).astype(np.int64)
        ranked = np.argsort(-a, kind="stable")[:np.count_nonzero(a >= least)]
        if len(ranked) * buckets >= 1 << 31:
            raise ValueError("too many frequent phrases of one length")
        number = np.zeros(len(a), np.int64)
        number[ranked] = np.arange(len(ranked)) * buckets + bucket[0].as_py() + 1
        place = np.zeros(len(a), np.int64)
        place[at] = np.arange(len(at))  # a place where the key stands
        place = place[ranked]
        frequent = {"number": number[ranked], "a": a[ranked]}
        if named:
            frequent |= {"lang": lang.take(pa.array(place)).cast(pa.string()), "word": words.take(pa.array(place)).cast(pa.string())}
        else:
            frequent["key"] = keys[place]
        known = []
        ends = np.cumsum([part.shape[1] for part in parts])[:-1]
        for block, own, new in zip(group["block"].to_pylist(), np.split(keys, ends), np.split(number[at], ends)):
            if new.any():
                known.append({"block": block, "known": packed(np.concatenate([np.diff(own[new > 0], prepend=0), new[new > 0]]))})
        rows = pa.table(frequent).to_struct_array().combine_chunks()
        return pa.table({"frequent": pa.ListArray.from_arrays([0, len(rows)], rows),
                         "blocks": pa.array([known], pa.list_(pa.struct([("block", pa.int64()), ("known", pa.binary())])))})

    fields = "number: long, a: long, " + ("lang: string, word: string" if named else "key: long")
    return stored(counted.groupBy("bucket").applyInArrow(
        run, f"frequent array<struct<{fields}>>, blocks array<struct<block: long, known: binary>>"), "frequent")


def keep_runs(numbers: np.ndarray) -> np.ndarray:
    """Drop numbers that have no neighbour to pair with; the runs that stay are parted by a 0."""
    real = np.concatenate([[False], numbers > 0, [False]])
    paired = real[1:-1] & (real[:-2] | real[2:])
    ends = ~paired & np.concatenate([[False], paired[:-1]])
    return np.where(paired, numbers, 0)[paired | ends].astype("<i4")


def renumber(blocks: DataFrame, found: DataFrame, pairs: bool) -> DataFrame:
    """Blocks whose words (or pairs of neighbours) are replaced by their new numbers, or by 0 where they have none.

    ``found`` is what :func:`frequent_keys` returns: the keys that stay.
    """
    own = found.select(F.inline("blocks")).groupBy("block").agg(F.collect_list("known").alias("known"))

    def run(batches):
        for batch in batches:
            for block, numbers, known in zip(*(batch.column(i) for i in range(3))):
                parts = [unpacked(part, "<i8").reshape(2, -1) for part in known.as_py()]
                keys, new = np.concatenate([np.cumsum(steps) for steps, _ in parts]), np.concatenate([part for _, part in parts])
                order = np.argsort(keys)
                keys, new = keys[order], new[order].astype("<i4")
                numbers, made = unpacked(numbers.as_py(), "<i4"), []
                for window in windows(numbers):
                    if pairs:
                        window = np.where((window[:-1] > 0) & (window[1:] > 0), window[:-1] << 32 | window[1:], 0)
                    elif made:
                        window = window[1:]
                    at = np.minimum(np.searchsorted(keys, window), len(keys) - 1)
                    made.append(np.where(keys[at] == window, new[at], 0))
                kept = keep_runs(np.concatenate(made))
                if len(kept):
                    yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), pa.array([packed(kept)], pa.binary())],
                                                     names=["block", "numbers"])

    return stored(blocks.join(own, "block").select("block", "numbers", "known")
                  .mapInArrow(run, "block long, numbers binary"), "phrase-blocks")


def longer_phrases(blocks: DataFrame, shorter: DataFrame, least: int, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases one word longer than ``shorter``, and the blocks renumbered by them.

    A phrase carries the counts of all its beginnings and of all its ends, by
    length, which its two overlapping parts hand on.
    """
    frequent = frequent_keys(pair_counts(blocks, buckets), least, buckets)
    first = shorter.select(F.col("number").alias("left"), "lang", "words", "starts")
    second = shorter.select(F.col("number").alias("right"), F.slice("words", -1, 1).alias("last_word"), "ends")
    phrases = (frequent.select(F.inline("frequent"))
               .withColumns({"left": F.shiftright("key", 32), "right": F.col("key").bitwiseAND(F.lit((1 << 32) - 1))})
               .join(first, "left").join(second, "right")
               .select("number", "lang", F.concat("words", "last_word").alias("words"), "a", "left", "right",
                       F.concat("starts", F.array("a")).alias("starts"), F.concat("ends", F.array("a")).alias("ends")))
    return stored(phrases, "phrases"), renumber(blocks, frequent, pairs=True)


def weakest_cut(words: int) -> Column:
    """Score, counts of both parts and place of the lowest-scoring cut of a phrase (the first of equal ones).

    Worked out in decimals of 38 digits, which hold these products exactly.
    """
    cuts = []
    for k in range(1, words):
        left, right = F.col("starts")[k - 1], F.col("ends")[words - k - 1]
        wide = "cast({} as decimal(19, 0))"
        score = F.expr(f"({wide.format('a * 1000')} * {wide.format('n')}) div "
                       f"({wide.format(f'starts[{k - 1}]')} * {wide.format(f'ends[{words - k - 1}]')})")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts)) if len(cuts) > 1 else cuts[0]


def mine_phrases(df: DataFrame, text_col: str, lang_col: str, longest: int = 5, least: int = 100) -> DataFrame:
    """All phrases of 2 to ``longest`` words that occur at least ``least`` times in their language, scored.

    Returns (lang, phrase, a, l, r, n, score).  The score compares the
    phrase's count ``a`` with what its two parts' counts ``l`` and ``r`` would
    give by chance among ``n`` words, times 1000, at its weakest cut.  A
    phrase that only occurs inside one longer phrase is left out.

    A null language counts as ``und``.  Null and empty texts have no words,
    repeated rows count each time, and an empty table has no phrases.  Other
    columns can have any name.
    """
    texts = df.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    blocks = stored(texts.mapInArrow(word_blocks, "lang string, words array<string>, counts array<long>, codes binary")
                    .withColumn("block", F.monotonically_increasing_id()), "word-blocks")
    totals = stored(blocks.groupBy("lang").agg(F.sum(F.expr("aggregate(counts, 0L, (total, n) -> total + n)")).alias("n")), "word-totals")
    buckets = max(128, blocks.count() // 16)
    frequent = frequent_keys(word_counts(blocks, buckets), least, buckets)
    phrases = frequent.select(F.inline("frequent")).select(
        "number", "lang", F.array("word").alias("words"), "a", F.array("a").alias("starts"), F.array("a").alias("ends"))
    numbered = renumber(blocks.withColumnRenamed("codes", "numbers"), frequent, pairs=False)
    levels = []
    for _ in range(2, longest + 1):
        phrases, numbered = longer_phrases(numbered, phrases, least, buckets)
        levels.append(phrases)
    scored = []
    for words, (level, longer) in enumerate(zip(levels, [*levels[1:], None]), start=2):
        if longer is not None:
            covering = longer.select(F.explode(F.array("left", "right")).alias("number"), "a")
            level = level.join(covering, ["number", "a"], "left_anti")
        scored.append(level.join(totals, "lang").withColumn("cut", weakest_cut(words)).select(
            "lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
    result = scored[0]
    for part in scored[1:]:
        result = result.unionAll(part)
    return result


def top_phrases(phrases: DataFrame, count: int) -> DataFrame:
    """Each language's first ``count`` phrases by score, then count, then text, with their rank from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return top_phrases(mine_phrases(read_table(spark, data_dir, "documents"), "text", "lang"), 2000)
