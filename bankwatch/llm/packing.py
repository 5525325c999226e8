"""Packing tokenized documents into fixed-length training sequences by the sum-of-squares rule.

Each piece goes where the squared counts of open sequences per residual gap sum to the least, which
keeps the gaps varied, so that later pieces find one they fill exactly.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from bankwatch.llm.texts import documents, per_text, saved

# Pieces are packed in independent groups of about this many; a group leaves a few open sequences.
GROUP_PIECES = 200_000
# A worker forgets its known words beyond this many, which bounds its memory.
KNOWN_WORDS = 250_000
# Letters whose lower case and composed form need no tokenizer, and marks that may follow a word (no apostrophe).
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = re.compile(f"[{_LETTERS}]+")
_MARKED_WORD = re.compile(rf"([{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]+)")


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """Token ids of texts as little-endian 32-bit bytes, each distinct word encoded once.

    For lower-casing tokenizers that drop white space and split letters and digits from punctuation,
    so that a text's ids are its words' ids in a row.
    """

    def __init__(self, vocabulary: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.merged = self.tokenizer.model.tokenize
        # How the vocabulary writes the bytes of a letter beyond ASCII.
        written = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {code: written(chr(code))[0][0] for code in range(0xC0, 0x100)}

    def __missing__(self, word: str) -> bytes:
        if _WORD.fullmatch(word):
            # A word of plain letters is one unit for the merges; normalizing and splitting it cost more than they do.
            lower = word.lower()
            written = word if word.isascii() else word.translate(self.letters)
            ids = self[lower] if lower != word else _as_bytes([t.id for t in self.merged(written)])
        elif marked := _MARKED_WORD.fullmatch(word):
            ids = self[marked[1]] + self[marked[2]]
        else:
            ids = _as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > KNOWN_WORDS:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.cache
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this process; a worker that runs several tasks keeps the words it knows."""
    return WordEncoder(vocabulary)


def _cutter(vocabulary: str, length: int, end_id: int):
    encode, end = word_encoder(vocabulary).encode, np.array([end_id], dtype="<u4").tobytes()

    def cut(text: str) -> tuple:
        ids = encode(text) + end
        pieces = [ids[i : i + 4 * length] for i in range(0, len(ids), 4 * length)]
        return [{"length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for p in pieces],

    return cut


def tokenized_pieces(docs: DataFrame, vocabulary: str, length: int = 4096, end_id: int = 1,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``piece``, ``start``, ``length`` and ``ids_crc32`` for each piece of each document.

    A document's ids end with ``end_id``; only documents longer than ``length`` are cut.
    """
    cut = per_text(docs, lambda: _cutter(vocabulary, length, end_id),
                   "pieces array<struct<length: bigint, ids_crc32: bigint>>", id_column, text_column)
    return cut.select(id_column, F.posexplode("pieces").alias("piece", "p")).select(
        id_column, "piece", (F.col("piece") * F.lit(length).cast("bigint")).alias("start"), "p.length", "p.ids_crc32")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, in the order given.

    ``open_[g]`` lists the sequences with g free places. Putting a piece into gap g takes one from
    count g and adds one to count g - length; the move with the least growth in squares wins, and a
    tie goes to the smallest gap.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, used = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        # Growth of the sum for gaps size..capacity - 1; a filled sequence leaves no gap to count.
        growth = counts[: capacity - size] - counts[size:capacity]
        if capacity > size:
            growth[0] = -1 - counts[size]
            growth = np.where(counts[size:capacity] > 0, growth, capacity * len(lengths))
            best = int(growth.argmin())
            fits = growth[best] <= counts[capacity - size]
        else:
            fits = False
        if fits:
            gap = size + best
            number = open_[gap].pop()
            counts[gap] -= 1
        else:
            gap, number, used = capacity, used, used + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            counts[gap - size] += 1
            open_[gap - size].append(number)
    return sequence, offset


def _pack_group(capacity: int):
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "_order"], ascending=[False, True], kind="stable")
        sequence, offset = place(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=(group["_group"].to_numpy(dtype=np.int64) << 32) + sequence, offset=offset)

    return pack


def pack_pieces(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens.

    Pieces of the same sequence follow each other without gaps, and no sequence exceeds ``length``.
    An empty table gives an empty result; repeated rows are packed each.
    """
    pieces = saved(pieces)
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    order = F.xxhash64(*pieces.columns)
    dealt = pieces.withColumn("_order", order).withColumn("_group", F.pmod("_order", F.lit(groups)).cast("bigint"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema) + ", sequence_id bigint, offset bigint"
    return dealt.groupBy("_group").applyInPandas(_pack_group(length), schema).drop("_order", "_group")


def default_vocabulary() -> str:
    """A lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Pack ``documents`` into sequences of at most 4096 tokens."""
    return pack_pieces(tokenized_pieces(documents(spark, folder), vocabulary or default_vocabulary()))
