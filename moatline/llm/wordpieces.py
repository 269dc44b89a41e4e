"""Encoding text into byte-pair tokens by walking a trie of its distinct words, and decoding it.

For tokenizer files whose words end in a suffix (``</w>``), are split from
white space and hold no merges across words.  Each batch's distinct words are
put in sorted order, which is a depth-first walk of their trie.  Every node
keeps one state: the last token of its prefix's encoding.  A child's last
token is the one suffix token that fits behind the state of the node where
it begins, so a prefix that many words share is encoded once, and a word's
tokens are read by following the states back to the root.
"""

from __future__ import annotations

import functools
import json
import math
import os
import unicodedata
from copy import copy

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moatline.llm.texts import map_texts, read_table, words

#: Bytes of encoded chunks that a task remembers, and tested pairs of tokens that a worker remembers.
REMEMBERED_BYTES = 100_000_000
REMEMBERED_PAIRS = 300_000
#: Longer chunks are encoded anew each time.
REMEMBERED_CHUNK = 64
#: What a remembered chunk takes besides its text and ids.
ENTRY_BYTES = 170


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, and the others take
    the code points from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Merges:
    """The merge table, and which tokens can stand next to each other."""

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        self.suffix = suffix
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        self.edges: dict[str, tuple | None] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        #: Tokens that the merges build, and everything that begins one.
        self.built = {t: i.to_bytes(4, "little") for t, i in vocabulary.items() if self.outline(t)}
        self.starts = {t[:n] for t in self.built for n in range(1, len(t) + 1)}

    def letters(self, token: str) -> list[str]:
        if self.suffix and token.endswith(self.suffix) and len(token) > len(self.suffix):
            body = token[:-len(self.suffix)]
            return [*body[:-1], body[-1] + self.suffix]
        return list(token)

    def outline(self, token: str) -> tuple | None:
        """How the outer symbols of ``token`` grow: ``(symbol, rank of the merge that absorbs it)``.

        One list for the left edge and one for the right edge; None when the
        merges never build this token from its letters.
        """
        if token not in self.edges:
            parts = self.letters(token)
            left, right = [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(pair, math.inf), i) for i, pair in enumerate(zip(parts, parts[1:])))
                if rank == math.inf:
                    break
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            whole = [(token, math.inf)]
            self.edges[token] = (left + whole, right + whole) if len(parts) == 1 else None
        return self.edges[token]

    def fit(self, first: str, second: str) -> bool:
        """Whether text made of these two tokens is encoded as these two tokens.

        Follows the symbols on both sides of the border through time.  The
        pair stays apart unless a merge across the border comes before the
        next merge on either side (of equal merges the leftmost comes first).
        """
        known = self.fits.get((first, second))
        if known is None:
            one, two = self.outline(first)[1], self.outline(second)[0]
            i = j = 0
            known = True
            while True:
                (a, next_a), (b, next_b) = one[i], two[j]
                across = self.ranks.get((a, b))
                if across is not None and across < next_a and across <= next_b:
                    known = False
                    break
                if next_a == next_b == math.inf:
                    break
                if next_a <= next_b:
                    i += 1
                else:
                    j += 1
            if len(self.fits) >= REMEMBERED_PAIRS:
                self.fits.clear()
            self.fits[first, second] = known
        return known


def walk_trie(distinct: list[str], merges: Merges) -> dict[str, bytes]:
    """Token ids of every word (little-endian 32-bit integers), in one depth-first walk of the words' trie."""
    ids, starts, suffix, fits, fit = merges.built, merges.starts, merges.suffix, merges.fits, merges.fit
    state: list[str] = [""]  # the last token of the path's prefix of each length
    begin = [0]              # where that token begins
    alive = [0]              # the first place where a token that has not ended yet can begin
    found: dict[str, bytes] = {}
    previous = ""
    for word in sorted(distinct):
        shared, most = 0, min(len(word), len(state)) - 1
        while shared < most and word[shared] == previous[shared]:
            shared += 1
        del state[shared + 1:], begin[shared + 1:], alive[shared + 1:]
        first = alive[shared]
        for end in range(shared + 1, len(word) + 1):
            while first < end and word[first:end] not in starts:
                first += 1
            last = end == len(word)
            for start in range(first, end):
                token = word[start:end] + suffix if last else word[start:end]
                if token in ids:
                    before = state[start]
                    if not start:
                        break
                    fitting = fits.get((before, token))
                    if fitting or fitting is None and before and fit(before, token):
                        break
            else:
                start, token = end - 1, ""  # a letter that the vocabulary lacks
            if not last:
                state.append(token)
                begin.append(start)
                alive.append(first)
        tokens = [token]
        while start:
            tokens.append(state[start])
            start = begin[start]
        found[word] = b"".join([ids[t] for t in reversed(tokens) if t])
        previous = word
    return found


class WordTokenizer:
    """Encodes and decodes text as the tokenizer file at ``path`` says."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.letters = byte_letters()
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.names = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.forget()

    def forget(self) -> None:
        self.chunks: dict[bytes, bytes] = {}
        self.held = 0

    def parts(self, chunk: bytes) -> list[str]:
        """The words of a chunk of text, as byte letters."""
        if chunk.isalpha():  # ASCII letters only
            return [chunk.decode().lower()]
        text = unicodedata.normalize("NFC", chunk.decode())
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        return ["".join([self.letters[b] for b in part.encode()]) for part in self.split.findall(text)]

    def learn(self, chunks: set[bytes]) -> None:
        """Encode chunks not seen so far."""
        parts = {c: self.parts(c) for c in chunks}
        coded = walk_trie(list({p for ps in parts.values() for p in ps}), self.merges)
        for chunk, ps in parts.items():
            self.chunks[chunk] = ids = b"".join([coded[p] for p in ps])
            self.held += ENTRY_BYTES + len(chunk) + len(ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        if self.held > REMEMBERED_BYTES:
            self.forget()
        pieces = [self.special_split.split(t) if t and self.special_split and self.special_split.search(t) else [t]
                  for t in texts]
        rows = [[words(p) if i % 2 == 0 else p for i, p in enumerate(ps)] for ps in pieces]
        new = {c for row in rows for ws in row if isinstance(ws, list) for c in ws}.difference(self.chunks)
        self.learn(new)
        get = self.chunks.__getitem__
        coded = [b"".join([b"".join(map(get, ws)) if isinstance(ws, list)
                           else np.array([self.special[ws]], dtype="<i4").tobytes() for ws in row]) for row in rows]
        for chunk in new:
            if len(chunk) > REMEMBERED_CHUNK:
                self.held -= ENTRY_BYTES + len(chunk) + len(self.chunks.pop(chunk))
        return coded

    def decode(self, ids: np.ndarray) -> str:
        """Token names joined by spaces, as files without a decoder define it."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@functools.cache
def read_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once by each Python worker."""
    return WordTokenizer(path)


def task_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer with a memory for chunks of its own, which goes when the task ends."""
    tokenizer = copy(read_tokenizer(path))
    tokenizer.forget()
    return tokenizer


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_lists(coded: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(c) // 4 for c in coded])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4"), pa.int32()))


def encode_ids(df: DataFrame, id_col: str, text_col: str, path: str) -> DataFrame:
    """``id_col`` and ``token_ids array<int>`` of every row; null and empty texts have no tokens."""
    def make():
        tokenizer = task_tokenizer(path)
        return lambda texts: {"token_ids": id_lists(tokenizer.encode(texts))}

    return map_texts(df, [id_col], text_col, "token_ids array<int>", make)


def encode_decode(df: DataFrame, id_col: str, text_col: str, path: str) -> DataFrame:
    """Like :func:`encode_ids`, with the text ``decoded`` from the ids again."""
    def make():
        tokenizer = task_tokenizer(path)

        def run(texts):
            coded = tokenizer.encode(texts)
            return {"token_ids": id_lists(coded), "decoded": [tokenizer.decode(np.frombuffer(c, "<i4")) for c in coded]}
        return run

    return map_texts(df, [id_col], text_col, "token_ids array<int>, decoded string", make)


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    coded = encode_decode(read_table(spark, data_dir, "documents"), "doc_id", "text",
                          tokenizer or tokenizer_path("word_bpe_49k.json"))
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
