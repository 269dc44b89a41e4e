"""Encoding text into sentence pieces from a table of prefixes, and decoding it.

For BPE piece files with byte fallback whose pieces hold the space mark ``▁``
only in front.  Text is cut where no piece can reach across: before each run
of marks, and behind letters.  Every distinct cut is encoded once.  For each prefix of a cut, a table keeps the one token that
the prefix's encoding ends with: of the pieces that an automaton finds to end
there, it is the only one that stays apart from the last token before it.
Following the table backwards from the end gives the ids.
"""

from __future__ import annotations

import functools
import math
import os

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moatline.llm.texts import map_texts, read_table

MARK = "▁"
#: A letter followed by anything else.
LETTER_END = regex.compile(r"\p{L}\P{L}")
#: Bytes of encoded cuts, and tested pairs of pieces, that a task remembers; beyond them it starts afresh.
REMEMBERED_BYTES = 96_000_000
REMEMBERED_PAIRS = 400_000
#: Longer cuts are encoded anew each time.
REMEMBERED_CHARS = 40
#: What a remembered cut takes besides its characters and ids.
ENTRY_BYTES = 200


class PieceTable:
    """The pieces of a file, how merges build them, and which can stand side by side."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        size = processor.get_piece_size()
        names = [processor.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (processor.is_control(i) or processor.is_unknown(i)
                                                or processor.is_unused(i) or processor.is_byte(i))]
        #: Merges that build a piece with a higher score come first.
        self.order = {names[i]: -processor.get_score(i) for i in plain}
        self.bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(processor.is_byte, self.bytes)):
            raise ValueError("the piece file has no byte fallback")
        if any(MARK in names[i].lstrip(MARK) for i in plain):
            raise ValueError("the piece file has pieces that span several words")
        self.size = size
        self.steps: dict[str, list[tuple[str, str, float]] | None] = {}
        self.apart: dict[int, bool] = {}
        self.others: dict[str, int] = {}
        #: Token texts by number; characters that no piece holds get the next numbers.
        self.texts = list(names)
        self.numbers = {names[i]: i for i in plain if self.merge_steps(names[i])}
        self.endings = ahocorasick.Automaton()
        for piece, i in self.numbers.items():
            self.endings.add_word(piece, (i, len(piece)))
        self.endings.make_automaton()
        behind_letters = any(LETTER_END.search(names[i]) for i in plain)
        self.cuts = regex.compile(f"{MARK}*[^{MARK}]+|{MARK}+" if behind_letters else
                                  rf"{MARK}*\p{{L}}+|{MARK}*[^{MARK}\p{{L}}]+\p{{L}}*|{MARK}+")

    def merge_steps(self, piece: str) -> list[tuple[str, str, float]] | None:
        """The merges that build ``piece``, as ``(first symbol, last symbol, score order of the next merge)``.

        None when merging its characters ends with more than one symbol.
        """
        if piece not in self.steps:
            parts, steps = list(piece), []
            while len(parts) > 1:
                order, at = min((self.order.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if order == math.inf:
                    break
                steps.append((parts[0], parts[-1], order))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.steps[piece] = [*steps, (piece, piece, math.inf)] if len(parts) == 1 else None
        return self.steps[piece]

    def stay_apart(self, first: int, second: int) -> bool:
        """Whether merging never joins these two tokens when they stand side by side.

        Replays the merges inside both.  They are joined if at any moment the
        two symbols at the border come before the next merge on either side
        (of equal merges the leftmost comes first).
        """
        left, right, i, j = self.merge_steps(self.texts[first]), self.merge_steps(self.texts[second]), 0, 0
        while True:
            (_, a, next_left), (b, _, next_right) = left[i], right[j]
            border = self.order.get(a + b, math.inf)
            if border < next_left and border <= next_right and border < math.inf:
                apart = False
                break
            if next_left == next_right == math.inf:
                apart = True
                break
            if next_left <= next_right:
                i += 1
            else:
                j += 1
        if len(self.apart) >= REMEMBERED_PAIRS:
            self.apart.clear()
        self.apart[first << 32 | second] = apart
        return apart

    def encode(self, cut: str) -> list[int]:
        """Ids of one cut of text."""
        size = len(cut) + 1
        last, begin = [-1] * size, [0] * size  # the token that each prefix's encoding ends with, and where it begins
        get = self.apart.get
        for end, (piece, length) in self.endings.iter(cut):
            end += 1
            if last[end] >= 0:
                continue
            start = end - length
            if start:
                before = last[start]
                if before < 0:
                    before = self.enter_character(cut, last, begin, start)
                apart = get(before << 32 | piece)
                if not (self.stay_apart(before, piece) if apart is None else apart):
                    continue
            last[end], begin[end] = piece, start
        ids: list[int] = []
        end = len(cut)
        while end:
            piece = last[end] if last[end] >= 0 else self.enter_character(cut, last, begin, end)
            ids.extend([piece] if piece < self.size else [self.bytes[b] for b in reversed(cut[end - 1].encode())])
            end = begin[end]
        ids.reverse()
        return ids

    def enter_character(self, cut: str, last: list[int], begin: list[int], end: int) -> int:
        """Make the character that ends here a token of its own; no piece holds it."""
        character = cut[end - 1]
        if character not in self.others:
            self.others[character] = len(self.texts)
            self.texts.append(character)
        last[end], begin[end] = self.others[character], end - 1
        return last[end]


class PieceTokenizer:
    """Encodes and decodes text as the piece file at ``path`` says."""

    def __init__(self, path: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.table = PieceTable(self.processor)
        #: Ids of words behind one space mark, and of cuts without one.
        self.words: dict[str, bytes] = {}
        self.rest: dict[str, bytes] = {}
        self.held = 0
        names = self.table.texts[:self.table.size]
        self.texts = ["" if self.processor.is_control(i) else " ⁇ " if self.processor.is_unknown(i)
                      else name.replace(MARK, " ") for i, name in enumerate(names)]
        self.leading = {i for i, name in enumerate(names) if name.startswith(MARK)}
        self.byte_values = {i: b for b, i in enumerate(self.table.bytes)}
        self.dummy_space = self.processor.normalize("a").startswith(MARK)

    def remember(self, known: dict[str, bytes], key: str, ids: bytes) -> bytes:
        if len(key) <= REMEMBERED_CHARS:
            if self.held > REMEMBERED_BYTES:
                self.words.clear()
                self.rest.clear()
                self.held = 0
            known[key] = ids
            self.held += ENTRY_BYTES + len(key) + len(ids)
        return ids

    def cut_ids(self, cut: str) -> bytes:
        known, key = (self.words, cut[1:]) if cut.startswith(MARK) else (self.rest, cut)
        return known.get(key) or self.remember(known, key, np.array(self.table.encode(cut), dtype="<i4").tobytes())

    def word_ids(self, word: str) -> bytes:
        """Ids of a word behind one space mark."""
        cuts = self.table.cuts.findall(MARK + word)
        return self.cut_ids(cuts[0]) if len(cuts) == 1 else self.remember(self.words, word, b"".join(map(self.cut_ids, cuts)))

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian 32-bit integers."""
        text = self.processor.normalize(text or "")
        if text.startswith(MARK) and MARK + MARK not in text:
            get, word_ids = self.words.get, self.word_ids
            return b"".join([get(word) or word_ids(word) for word in text[1:].split(MARK)])
        return b"".join(map(self.cut_ids, self.table.cuts.findall(text)))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        codes = ids.tolist()
        parts = list(map(self.texts.__getitem__, codes))
        at = np.flatnonzero((ids >= self.table.bytes[0]) & (ids <= self.table.bytes[-1]))
        for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else ():
            first = int(run[0])
            parts[first:first + len(run)] = [utf8_text(bytes([self.byte_values[codes[i]] for i in run]))] + [""] * (len(run) - 1)
        text = "".join(parts)
        first = next((c for c, part in zip(codes, parts) if part), None) if self.dummy_space else None
        return text[1:] if first in self.leading else text


def utf8_text(coded: bytes) -> str:
    """Text of UTF-8 bytes, with one replacement character for each byte that is part of no character."""
    text = ""
    while coded:
        try:
            return text + coded.decode()
        except UnicodeDecodeError as error:
            text += coded[:error.start].decode() + "\ufffd"
            coded = coded[error.start + 1:]
    return text


@functools.cache
def load_pieces(path: str) -> PieceTokenizer:
    """The tokenizer of a file, read once by each Python worker; what it remembers is bounded."""
    return PieceTokenizer(path)


def encode_pieces(df: DataFrame, id_col: str, text_col: str, path: str) -> DataFrame:
    """``id_col``, ``token_ids array<int>`` and the text ``decoded`` from them again, for every row.

    Null and empty texts have no tokens and decode to an empty text.  Repeated
    rows are encoded like any other, and an empty table gives no rows.  Only
    the two named columns are read, so others can have any name.
    """
    def make():
        tokenizer = load_pieces(path)

        def run(texts):
            coded = [np.frombuffer(tokenizer.encode(t), "<i4") for t in texts]
            ends = np.cumsum([0, *map(len, coded)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*coded, np.empty(0, "<i4")]), pa.int32()))
            return {"token_ids": ids, "decoded": list(map(tokenizer.decode, coded))}
        return run

    return map_texts(df, [id_col], text_col, "token_ids array<int>, decoded string", make)


def piece_digests(spark: SparkSession, data_dir: str, pieces: str | None = None) -> DataFrame:
    """Token count and digests of every document's sentence-piece ids and decoded text."""
    coded = encode_pieces(read_table(spark, data_dir, "documents"), "doc_id", "text",
                          pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
