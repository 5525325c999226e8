"""Scoring texts with a word language model in the form of a weighted backoff automaton.

States are the contexts seen in training. A state has an arc for each word seen after it, and a
failure arc that leads, at a cost, to the state without context, which has an arc for every word.
A text's score adds up the weights of one left-to-right traversal.

Counts are gathered without a table of all n-grams in any one place. Documents are dealt into blocks;
each block sends the hashes of its distinct words and word pairs, with its training counts, to tasks
that each total one range of hashes, and gets the totals back. From these it builds the part of the
automaton that its own texts can reach.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.llm.texts import documents, mix, slices, word_hashes

# A block closes once it has this many words.
BLOCK_WORDS = 2_000_000
# Weight of the estimate without context, as a count.
BACKOFF = 100.0
# The end of a text is a token of its own; it also is the context of a text's first word.
END = np.uint64(0xE2D0F7E275A1B3C5)
# Traversals advance over pieces of this many words at once; a piece starts in the state that the word before it leads to.
PIECE = 256

ROWS = "place bigint, block bigint, part int, keys binary, counts binary"


def _pair_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; the first follows an end."""
    before = np.concatenate([[END], words[:-1]])
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Which of equally wide ranges of hashes each sorted key lies in."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def _packed(values: np.ndarray) -> bytes:
    return len(values).to_bytes(8, "little") + pa.compress(np.ascontiguousarray(values).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], n * np.dtype(kind).itemsize, codec="zstd", asbytes=True), dtype=kind)


def _block_rows(block: int, ranges: int, ids: list, training: list, texts: list[np.ndarray]):
    """The requests of a block to each range, and the block's own texts as numbers of its words."""
    tokens = np.concatenate(texts)
    lengths = np.array([len(t) for t in texts])
    weights = np.repeat(np.array(training, dtype=np.uint32), lengths)
    words, place = np.unique(tokens, return_inverse=True)
    for part, keys, counts in ((1, words, np.bincount(place, weights)), (2, *_counted(_pair_hashes(tokens), weights))):
        cuts = np.searchsorted(_range_of(keys, ranges), np.arange(ranges + 1, dtype=np.uint64))
        for r in range(ranges):
            a, b = cuts[r], cuts[r + 1]
            yield r, block, part, keys[a:b].tobytes(), _packed(counts[a:b].astype(np.uint32))
    # Block numbers of different tasks agree in their last bits, so the texts are dealt by a hash.
    own = int(_range_of(mix(np.array([block], dtype=np.uint64)), ranges)[0])
    yield own, block, 0, _packed(place.astype(np.uint32)), _packed(lengths.astype(np.int64))
    yield own, block, -1, np.array(ids, dtype=np.int64).tobytes(), np.array(training, dtype=bool).tobytes()


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, weights)


def _deal(ranges: int):
    def deal(batches):
        number, task = 0, TaskContext.get().partitionId() << 24
        ids, training, texts, words = [], [], [], 0

        def closed():
            rows = _block_rows(task + number, ranges, ids, training, texts)
            for row in rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(row, (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                    ["place", "block", "part", "keys", "counts"])

        for part in slices(batches):
            for row, trains, text in zip(*(c.to_pylist() for c in part.columns)):
                ids.append(row)
                training.append(bool(trains))
                texts.append(np.append(word_hashes(text), END))
                words += len(texts[-1])
                if words >= BLOCK_WORDS:
                    yield from closed()
                    number, ids, training, texts, words = number + 1, [], [], [], 0
        if texts:
            yield from closed()

    return deal


def _total(group: pd.DataFrame) -> pd.DataFrame:
    """Answer each block's request with the totals over all blocks; pass on the blocks' texts.

    The rows for single words also tell how many distinct words and how many tokens the range has.
    """
    out = [group[group["part"] <= 0].assign(kinds=0, tokens=0)]
    for part in (1, 2):
        asked = group[group["part"] == part]
        if len(asked):
            keys = [np.frombuffer(k, dtype=np.uint64) for k in asked["keys"]]
            found, place = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(place, np.concatenate([_unpacked(c, np.uint32) for c in asked["counts"]]), len(found)).astype(np.int64)
            answers = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
            out.append(asked.assign(keys=asked["keys"] if part == 1 else b"", counts=[_packed(a) for a in answers],
                                    kinds=int((totals > 0).sum()), tokens=int(totals.sum())))
    return pd.concat(out)[["place", "block", "part", "keys", "counts", "kinds", "tokens"]]


class BackoffAutomaton:
    """The part of the automaton that a block reaches. State 0 has no context; state 1 + w follows word w."""

    def __init__(self, word_counts: np.ndarray, arcs: np.ndarray, arc_counts: np.ndarray, kinds: int, tokens: int):
        """``arcs`` are the sorted codes ``state * (words + 1) + word`` of all word pairs, ``arc_counts`` their counts."""
        self.words = len(word_counts)
        self.free = np.log10((word_counts + 0.5) / (tokens + 0.5 * (kinds + 1)))
        context = np.concatenate([[0], word_counts]).astype(np.float64)
        self.failure = np.log10(BACKOFF / (context + BACKOFF))
        self.failure[0] = 0.0
        seen = arc_counts > 0
        self.arcs = arcs[seen]
        state, word = np.divmod(self.arcs, self.words)
        self.weights = np.log10((arc_counts[seen] + BACKOFF * 10 ** self.free[word]) / (context[state] + BACKOFF))

    def step(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states and the weights on the way there: an arc, or the failure arc and one without context."""
        code = states * self.words + words
        at = np.minimum(np.searchsorted(self.arcs, code), max(len(self.arcs) - 1, 0))
        weight = self.failure[states] + self.free[words]
        if len(self.arcs):
            weight = np.where(self.arcs[at] == code, self.weights[at], weight)
        return words + 1, weight

    def traverse(self, words: np.ndarray, starts: np.ndarray, first: int) -> np.ndarray:
        """The weight of each token, for texts that begin at ``starts`` in state ``first``.

        Long texts are traversed in pieces side by side, since a state depends on one word only.
        """
        ends = np.append(starts[1:], len(words))
        pieces = np.concatenate([np.arange(a, b, PIECE) for a, b in zip(starts, ends)])
        stops = np.minimum(pieces + PIECE, np.repeat(ends, -(-(ends - starts) // PIECE)))
        states = words[np.maximum(pieces - 1, 0)] + 1
        states[np.isin(pieces, starts)] = first
        order = np.argsort(pieces - stops, kind="stable")
        pieces, stops, states = pieces[order], stops[order], states[order]
        out = np.empty(len(words))
        for offset in range(PIECE):
            live = int(np.searchsorted(-(stops - pieces), -offset, "left"))
            if not live:
                break
            at = pieces[:live] + offset
            states, out[at] = self.step(states[:live], words[at])
        return out


def _score(group: pd.DataFrame) -> pd.DataFrame:
    """Build the block's automaton from its answers and traverse its texts."""
    rows = {part: g.sort_values("place") for part, g in group.groupby("part")}
    words = _unpacked(rows[0]["keys"].iloc[0], np.uint32).astype(np.int64)
    lengths = _unpacked(rows[0]["counts"].iloc[0], np.int64)
    hashes = np.concatenate([np.frombuffer(k, dtype=np.uint64) for k in rows[1]["keys"]])
    counts = np.concatenate([_unpacked(c, np.int64) for c in rows[1]["counts"]])
    kinds, tokens = int(rows[1]["kinds"].sum()), int(rows[1]["tokens"].sum())
    end = int(np.searchsorted(hashes, END))
    before = np.concatenate([[end], words[:-1]]) + 1
    codes, first = np.unique(before * len(hashes) + words, return_index=True)
    pairs = _pair_hashes(hashes[words])[first]
    pair_counts = np.empty(len(codes), dtype=np.int64)
    pair_counts[np.argsort(pairs)] = np.concatenate([_unpacked(c, np.int64) for c in rows[2]["counts"]])
    automaton = BackoffAutomaton(counts, codes, pair_counts, kinds, tokens)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    return pd.DataFrame({
        "row": np.frombuffer(rows[-1]["keys"].iloc[0], dtype=np.int64),
        "held_out": ~np.frombuffer(rows[-1]["counts"].iloc[0], dtype=bool),
        "n_tokens": lengths, "n_known": np.add.reduceat((counts[words] > 0).astype(np.int64), starts), "train_tokens": tokens,
        "base_score": np.add.reduceat(automaton.free[words], starts),
        "score": np.add.reduceat(automaton.traverse(words, starts, end + 1), starts)})


def score_texts(docs: DataFrame, training, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every row's text; the rows for which the column ``training`` is true are learned from.

    ``n_tokens`` counts words and the end, ``n_known`` those seen in training, ``base_score`` and
    ``score`` are log10 probabilities without and with context. NULL and empty texts are an end only.
    Ids are integers; rows without one are scored and keep a NULL id. Repeated rows count each.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    missing = -(1 << 63)
    texts = docs.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(missing)), F.coalesce(training, F.lit(False)),
                        F.coalesce(text_column, F.lit("")))
    asked = texts.mapInArrow(_deal(ranges), ROWS)
    answered = asked.groupBy("place").applyInPandas(_total, ROWS + ", kinds bigint, tokens bigint")
    scored = answered.groupBy("block").applyInPandas(
        _score, "row bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return scored.withColumn("row", F.when(F.col("row") != missing, F.col("row"))).withColumnRenamed("row", id_column)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score ``documents`` with a model of those whose id has a CRC-32 that is not 1 modulo 5."""
    return score_texts(documents(spark, folder), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1)
