"""Writing documents as compact files of token ids, and reading them back.

A file holds a run of documents in ascending id order:

    magic ``TOK1`` | sizes of the four arrays (4 x uint32) | ranks: token ids by falling frequency (uint32)
    | documents: id (int64) and number of ids (int64) | control bytes | data bytes

Each id is stored as its frequency rank in the file, in as few bytes as the
rank needs (1 to 4).  The lengths of four ids share one control byte, and all
control bytes stand before the data, so numpy decodes a file by table lookup
and needs no loop over ids.  Files are written by Spark's own text writer
(one record a file), whose commit protocol survives lost executors on any
store; its final newline is not part of the data.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from moatline.llm.texts import read_table, slices, stored
from moatline.llm.wordpieces import byte_letters, tokenizer_path
from moatline.session import run_dir

MAGIC = b"TOK1"
#: Ids after which a file is closed; a document is never split.
FILE_TOKENS = 4_000_000
#: Stands in a file for the id of a document that has none; no document may have it as its own.
NO_ID = -2 ** 63
#: Lengths of the four ids that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
#: How byte-level tokenizer files split text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts outside these common ranges are left to the tokenizers library, whose Unicode tables may be of another version.
UNCOMMON = re.compile("[^\t\n\r -~¡-ɏЀ-џ–-…€]")

#: White space of this length is left to the tokenizers library; tiktoken fails when a run nears a million characters.
LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")


class ByteTokenizer:
    """Encodes text as the byte-level tokenizer file at ``path`` says.

    Common text goes through tiktoken with the file's own vocabulary, which
    gives the same ids several times faster; text with special tokens, rare
    characters or very long white space goes through the tokenizers library itself.
    """

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        values = {letter: byte for byte, letter in enumerate(byte_letters())}
        special = [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(values[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.left_over = re.compile("|".join([UNCOMMON.pattern, *map(re.escape, special)]))

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, dtype="<u4")
        if self.left_over.search(text) or LONG_SPACE.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self.fast.encode_ordinary(text), dtype="<u4")


@functools.cache
def load_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, read once by each Python worker."""
    return ByteTokenizer(path)


def pack(doc_ids: list[int], documents: list[np.ndarray]) -> bytes:
    """One file's content for documents given as arrays of token ids."""
    ids = np.concatenate(documents) if documents else np.zeros(0, dtype="<u4")
    counts = np.bincount(ids)
    tokens = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), dtype="<u4")
    rank[tokens] = np.arange(len(tokens))
    ranked = np.zeros(-(-len(ids) // 4) * 4, dtype="<u4")
    ranked[:len(ids)] = rank[ids]
    extra = (ranked > 0xFF).astype(np.uint8) + (ranked > 0xFFFF) + (ranked > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranked.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    index = np.array([doc_ids, [len(d) for d in documents]], dtype="<i8").T
    sizes = np.array([len(tokens), len(index), len(control), len(ids)], dtype="<u4")
    return b"".join([MAGIC, sizes.tobytes(), tokens.astype("<u4").tobytes(), index.tobytes(),
                     control.tobytes(), data.tobytes()])


def unpack(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their numbers of token ids, and all token ids of a file."""
    if content[:4] != MAGIC:
        raise ValueError("not a token file")
    n_tokens, n_docs, n_control, n_ids = (int(n) for n in np.frombuffer(content, "<u4", 4, 4))
    at = 20
    tokens = np.frombuffer(content, "<u4", n_tokens, at)
    at += 4 * n_tokens
    index = np.frombuffer(content, "<i8", 2 * n_docs, at).reshape(-1, 2)
    at += 16 * n_docs
    lengths = LENGTHS[np.frombuffer(content, np.uint8, n_control, at)].ravel()
    data = np.frombuffer(content + b"\0\0\0", np.uint8, offset=at + n_control)
    begin = np.cumsum(lengths) - lengths
    ranked = data[begin].astype("<u4")
    for extra in (1, 2, 3):
        longer = np.flatnonzero(lengths > extra)
        ranked[longer] |= data[begin[longer] + extra].astype("<u4") << np.uint32(8 * extra)
    return index[:, 0], index[:, 1], tokens[ranked[:n_ids]] if n_ids else np.zeros(0, dtype="<u4")


def write_token_files(df: DataFrame, id_col: str, text_col: str, tokenizer: str, path: str,
                      end_id: int = 0, file_tokens: int = FILE_TOKENS) -> None:
    """Write all texts to token files under ``path``, in ascending order of ``id_col``.

    Documents without an id come first, in the order of their texts' hashes.

    Texts are range-partitioned by id before they are encoded, so each is
    encoded once and files come out in order.  ``end_id`` closes every
    document; a null or empty text is just that id.
    """
    def run(batches):
        encode = load_tokenizer(tokenizer).encode
        ids, held, size = [], [], 0
        for batch in batches:
            for part in slices(batch):
                for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    tokens = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                    ids.append(NO_ID if key is None else key)
                    held.append(tokens)
                    size += len(tokens)
                    if size >= file_tokens:
                        yield pa.RecordBatch.from_arrays([pa.array([pack(ids, held)], pa.binary())], ["content"])
                        ids, held, size = [], [], 0
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([pack(ids, held)], pa.binary())], ["content"])

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # By the hashes, many documents without an id spread over the partitions.
    (df.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
     .repartitionByRange(parts, "id", "hash").sortWithinPartitions("id", "hash").select("id", "text")
     .mapInArrow(run, "content binary").select(F.col("content").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str, schema: str, describe) -> DataFrame:
    """Decode every token file under ``path``.

    ``describe(ids)`` turns one document's token ids into a tuple of the
    columns in ``schema``.  Rows also have ``file_id`` (ascending in document
    order), ``doc_id``, ``first`` (ids before it in the file) and ``n_tokens``.
    """
    out = f"file_id long, doc_id long, first long, n_tokens long, {schema}"

    def run(batches):
        for batch in batches:
            for file_id, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys, counts, ids = unpack(content.as_py())
                ends = np.cumsum(counts)
                made = list(zip(*(describe(ids[e - c:e]) for e, c in zip(ends, counts))))
                columns = [np.full(len(keys), file_id), keys, ends - counts, counts, *made]
                arrays = [pa.array(c, f.type) for c, f in zip(columns, arrow)]
                arrays[1] = pa.array(keys, mask=keys == NO_ID)
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    arrow = to_arrow_schema(StructType.fromDDL(out))
    # Spark names files by partition and by their number in it.
    part, number = (F.regexp_extract("path", r"part-([0-9]+)-[^/]*-c([0-9]+)\.[^/]*$", n).cast("long") for n in (1, 2))
    files = spark.read.format("binaryFile").load(path).select((F.shiftleft(part, 32) + number).alias("file_id"), "content")
    return files.mapInArrow(run, out)


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place and checksum."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), "doc_id", "text",
                      tokenizer or tokenizer_path("byte_bpe_50k.json"), path)
    documents = read_token_files(spark, path, "ids_crc32 long", lambda ids: (zlib.crc32(ids.tobytes()),))
    documents = stored(documents, "token-places")
    before = Window.orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)
    files = (documents.groupBy("file_id").agg(F.sum("n_tokens").alias("_n"))
             .select("file_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return documents.join(files, "file_id").select(
        "doc_id", (F.col("_before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
