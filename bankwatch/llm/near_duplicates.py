"""Near-duplicate groups by circulant MinHash, banding and exact Jaccard verification.

A document is the set of its distinct word shingles. Two fixed permutations of the 32-bit numbers
give every signature coordinate: the first spreads the shingles, the second is applied again and
again, shifted by one more place around the circle each time. Documents that agree on a band of
coordinates are candidates; the links among candidates are then decided on their full sets.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.llm.components import connected_components
from bankwatch.llm.texts import documents, mix, per_text, saved, window_hashes, word_hashes

BAND_ROWS = 6
# A pair exactly at the threshold fails to share any band with at most this probability.
MISS = 1e-6
# Candidate groups are compared in blocks of about this many documents and shingles.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 2_000_000
# Candidates' ids go to every task that reads texts if they are at most this many, else texts are shuffled.
BROADCAST_IDS = 4_000_000
# Shingles held by more documents than this are counted by matrix products, others pair by pair.
COMMON = 24


def shingle_set(text: str, size: int) -> np.ndarray:
    """The distinct shingles' hashes, sorted; fewer than ``size`` words count as one shingle."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** BAND_ROWS)))


class Signer:
    """Signature coordinates: minima of one permutation, shifted around the circle by one place each.

    The permutation multiplies, folds and multiplies again, modulo 2**32. As its first step is linear,
    the factor is applied to the shingles and to the shifts beforehand.
    """

    CHUNK, FIRST, SECOND = 128, np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)

    def __init__(self, size: int):
        self.shifts = np.arange(size, dtype=np.uint32) * self.FIRST
        self.values = np.empty((self.CHUNK, size), dtype=np.uint32)
        self.folded = np.empty_like(self.values)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        spread = (mix(shingles) >> np.uint64(32)).astype(np.uint32) * self.FIRST
        lowest = np.full(len(self.shifts), 0xFFFFFFFF, dtype=np.uint32)
        for start in range(0, len(spread), self.CHUNK):
            part = spread[start : start + self.CHUNK]
            x, y = self.values[: len(part)], self.folded[: len(part)]
            np.subtract(part[:, None], self.shifts, out=x)
            np.right_shift(x, np.uint32(15), out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, self.SECOND, out=x)
            np.minimum(lowest, x.min(axis=0), out=lowest)
        return lowest


def _sketcher(size: int, bands: int):
    weights = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    salts = mix(np.arange(bands, dtype=np.uint64) + np.uint64(1 << 20))
    sign = Signer(bands * BAND_ROWS)

    def sketch(text: str) -> tuple:
        shingles = shingle_set(text, size)
        if not len(shingles):
            return 0, None, None
        rows = sign(shingles).reshape(bands, BAND_ROWS).astype(np.uint64)
        keys = mix((rows * weights).sum(axis=1, dtype=np.uint64) + salts)
        return len(shingles), _set_key(shingles), keys.view(np.int64).tolist()

    return sketch


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.zeros(n * n, dtype=np.int64)
    few = (held[column] > 1) & (held[column] <= COMMON)
    order = np.argsort(column[few], kind="stable")
    c, o = column[few][order], owner[few][order]
    for step in range(1, COMMON):
        same = np.flatnonzero(c[step:] == c[:-step])
        if not len(same):
            break
        shared += np.bincount(o[same] * n + o[same + step], minlength=n * n)
    shared = shared.reshape(n, n)
    shared = shared + shared.T
    many = held > COMMON
    if many.any():
        place = np.cumsum(many) - 1
        pick = many[column]
        c, o = place[column[pick]], owner[pick]
        order = np.argsort(c, kind="stable")
        c, o = c[order], o[order]
        for start in range(0, int(many.sum()), 4096):
            a, b = np.searchsorted(c, [start, start + 4096])
            block = np.zeros((n, 4096), dtype=np.float32)
            block[o[a:b], c[a:b] - start] = 1
            shared += np.rint(block @ block.T).astype(np.int64)
    return shared


def _links_of_block(percent: int):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        """The links of a block that join its documents into their classes: one fewer than the members."""
        group = group.drop_duplicates("node")
        nodes = group["node"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        shared = common_counts(sets)
        linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        seen, out = np.zeros(len(nodes), dtype=bool), []
        for first in range(len(nodes)):
            wave = [] if seen[first] else [first]
            seen[first] = True
            while wave:
                i = wave.pop()
                found = np.flatnonzero(linked[i] & ~seen)
                seen[found] = True
                wave.extend(found.tolist())
                out.extend((nodes[first], nodes[j]) for j in found)
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` (smallest id of its group) and ``kept`` for every row.

    Two documents are linked when 100 * shared shingles >= ``percent`` * united shingles; groups are
    the connected components. Equal sets are one node, however many documents hold them. NULL or
    empty texts link with nothing. A row without an id is kept with a NULL component; rows that
    repeat an id are returned each, in the group with the smallest component.
    """
    bands = band_count(percent)
    sketches = saved(per_text(docs, lambda: _sketcher(shingle_words, bands), "n_shingles bigint, node bigint, "
                              "bands array<bigint>", id_column, text_column))
    rows = sketches.select(F.col(id_column).alias("id"), "n_shingles", "node")
    nodes = (sketches.where("node IS NOT NULL").groupBy("node")
             .agg(F.min(id_column).alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")))
    nodes = saved(nodes)
    buckets = nodes.select("node", F.explode("bands").alias("band"))
    lowest = buckets.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("members"))
    candidates = buckets.join(lowest.where("members > 1").drop("members"), "band").where("node <> first")
    groups = connected_components(candidates.select(F.col("node").alias("a"), F.col("first").alias("b")))

    members = groups.join(nodes.drop("bands"), "node")
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / F.lit(BLOCK_DOCS)), F.ceil(F.sum("n") / F.lit(BLOCK_SHINGLES))).cast("int").alias("blocks"))
    members = saved(members.join(blocks, "component").where("id IS NOT NULL").select("node", "id", "component", "blocks"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(members) if members.count() <= BROADCAST_IDS else members, "id")
    sets = per_text(texts, lambda: lambda t: ((s := shingle_set(t, shingle_words)).tobytes(), _set_key(s) if len(s) else None),
                    "shingles binary, found bigint", "node", "text", ("component", "blocks")).where("found = node")
    own = F.pmod("node", "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = (sets.select("node", "component", "shingles", own.alias("own"), other.alias("other"))
              .select("node", "component", "shingles", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    links = paired.groupBy("component", "i", "j").applyInPandas(_links_of_block(percent), "a bigint, b bigint")

    joined = connected_components(links)
    classes = nodes.select("node", "id").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = classes.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = classes.join(first, "component").select("node", "component_id")
    out = rows.join(classes, "node", "left").withColumn(
        "component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
    return out.select(F.col("id").alias(id_column), "n_shingles", "component_id",
                      F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` whose sets of three-word shingles are at least 85 percent alike."""
    return near_duplicate_groups(documents(spark, folder), shingle_words=3, percent=85)
