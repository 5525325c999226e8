"""Mining word pairs and triples that occur together far more often than their parts do apart.

Counts are kept in weighted acyclic automata over words: a state for each word pair seen, whose weight is
the pair's count, and from it an arc for each third word, weighted with the triple's count. Each task builds
them from the sorted n-grams of its share of the texts and cuts them by ranges of the two-word prefix. The
cuts of one range are united, adding up weights, and only frequent phrases leave it. A phrase's first two
words are weighted on its own path. Its other parts get their weights by composing the frequent phrases with
themselves: a join of what is left of a phrase with the phrases that begin there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankwatch.llm.texts import documents, hash_range, hashed_spans, lists_by_place, mix, parts_by_length, saved, slices, spelled_out

# An automaton is built from texts of about this many bytes.
BLOCK_BYTES = 4_000_000
# A range of prefixes holds the phrases of about this many characters of text.
RANGE_CHARS = 5_000_000

# Phrases end at these bytes; blanks and tabs only part their words.
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAP = _BREAK | np.isin(np.arange(256), list(b" \t"))

# Words, and the arcs of the two levels: pairs ``first second`` are states, numbered in order, triples go from a state by ``third``.
_LISTS = ["words", "word_counts", "first", "second", "pair_counts", "state", "third", "triple_counts"]
_CUTS = "lang string, place int, spelled array<binary>, " + ", ".join(f"{name} array<bigint>" for name in _LISTS)
# A word has only ``a``, a pair also ``b``, a triple also ``c`` and the count ``head`` of its first two words.
# The row without ``a`` counts all words of a range.
_PHRASES = "lang string, a bigint, b bigint, c bigint, count bigint, head bigint, spelled binary"


def _place(first: np.ndarray, second: np.ndarray | int, places: int) -> np.ndarray:
    """The prefix range of one or two words' hashes."""
    return hash_range(mix(first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(second).view(np.uint64)), places)


def _summed(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, their summed weights, which of them each key is, and where each first stands."""
    found, first, which = np.unique(keys, return_index=True, return_inverse=True)
    return found, np.bincount(which, weights, len(found)).astype(np.int64), which, first


def shard_automaton(texts: list[bytes], places: int) -> dict[str, pa.ListArray]:
    """The automaton of some texts, with one list for each range of prefixes in every column."""
    data = b"\n".join(texts).lower()
    hashes, starts, ends = hashed_spans(data, _GAP)
    piece = np.cumsum(_BREAK[np.frombuffer(data, dtype=np.uint8)])[starts]
    words, word_counts, word, at = _summed(hashes.view(np.int64))
    n = max(len(words), 1)
    in_piece = np.flatnonzero(piece[1:] == piece[:-1])
    pairs, pair_counts, state, _ = _summed(word[in_piece] * n + word[in_piece + 1])
    goes_on = np.flatnonzero(in_piece[1:] == in_piece[:-1] + 1)
    triples, triple_counts, _, _ = _summed(state[goes_on] * n + word[in_piece[goes_on] + 2])

    first, second, source = words[pairs // n], words[pairs % n], triples // n
    place = _place(first, second, places)
    word_lists, _ = lists_by_place(places, _place(words, 0, places), {"spelled": spelled_out(data, starts[at], ends[at]), "words": words, "word_counts": word_counts})
    pair_lists, number = lists_by_place(places, place, {"first": first, "second": second, "pair_counts": pair_counts})
    triple_lists, _ = lists_by_place(places, place[source], {"state": number[source], "third": words[triples % n], "triple_counts": triple_counts})
    return word_lists | pair_lists | triple_lists


def _build(places: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}

        def built(lang: str) -> pa.RecordBatch:
            sizes.pop(lang)
            lists = shard_automaton(waiting.pop(lang), places)
            cuts = pa.RecordBatch.from_pydict({"lang": pa.array([lang] * places), "place": pa.array(range(places), pa.int32()), **lists})
            return cuts.filter(pc.or_(*(pc.greater(pc.list_value_length(lists[name]), 0) for name in ("words", "first"))))

        for part in slices(batches):
            for lang, text in zip(*(c.to_pylist() for c in part.columns)):
                waiting.setdefault(lang, []).append(text.encode("utf-8", "surrogatepass"))
                sizes[lang] = sizes.get(lang, 0) + len(waiting[lang][-1])
                if sum(sizes.values()) >= BLOCK_BYTES:
                    yield built(max(sizes, key=sizes.get))
        for lang in list(waiting):
            yield built(lang)

    return build


def _unite(least: int):
    def flat(table: pa.Table, name: str) -> pa.Array:
        return pa.concat_arrays([chunk.flatten() for chunk in table.column(name).chunks])

    def lengths(table: pa.Table, name: str) -> np.ndarray:
        return np.concatenate([np.diff(chunk.offsets) for chunk in table.column(name).chunks]).astype(np.int64)

    def unite(table: pa.Table) -> pa.Table:
        """Unite the cuts of one range: equal paths become one, with the sum of their weights."""
        given = {name: flat(table, name).to_numpy() for name in _LISTS}
        words, word_counts, _, at = _summed(given["words"], given["word_counts"])
        firsts, _, i, _ = _summed(given["first"])
        seconds, _, j, _ = _summed(given["second"])
        n = max(len(seconds), 1)
        pairs, pair_counts, state, _ = _summed(i * n + j, given["pair_counts"])
        # States are numbered from 0 in each cut.
        before = np.cumsum(lengths(table, "first")) - lengths(table, "first")
        source = state[given["state"] + np.repeat(before, lengths(table, "state"))]
        thirds, _, k, _ = _summed(given["third"])
        m = max(len(thirds), 1)
        triples, triple_counts, _, _ = _summed(source * m + k, given["triple_counts"])

        word, pair, triple = (np.flatnonzero(c >= least) for c in (word_counts, pair_counts, triple_counts))
        source = triples[triple] // m
        levels = [{"count": [word_counts.sum()]},
                  {"a": words[word], "count": word_counts[word], "spelled": flat(table, "spelled").take(pa.array(at[word]))},
                  {"a": firsts[pairs[pair] // n], "b": seconds[pairs[pair] % n], "count": pair_counts[pair]},
                  {"a": firsts[pairs[source] // n], "b": seconds[pairs[source] % n], "c": thirds[triples[triple] % m],
                   "count": triple_counts[triple], "head": pair_counts[source]}]
        schema = pa.schema([(name, pa.binary() if name == "spelled" else pa.int64()) for name in ("a", "b", "c", "count", "head", "spelled")])
        phrases = pa.concat_tables([pa.table({f.name: pa.array(level[f.name], f.type) if f.name in level else pa.nulls(len(level["count"]), f.type)
                                              for f in schema}, schema) for level in levels])
        return phrases.add_column(0, "lang", pa.array([table.column("lang")[0].as_py()] * len(phrases), pa.string()))

    return unite


def frequent_phrases(docs: DataFrame, least: int, lang: Column, text_column: str = "text") -> DataFrame:
    """The words, pairs and triples that occur at least ``least`` times in a language, as hashes with their counts."""
    texts = docs.select(lang.alias("lang"), F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    places = parts_by_length(docs, RANGE_CHARS, text_column)
    return texts.mapInArrow(_build(places), _CUTS).groupBy("lang", "place").applyInArrow(_unite(least), _PHRASES)


def _score(whole: str, left: str, right: str) -> Column:
    exact = [f"CAST({c} AS DECIMAL(18, 0))" for c in (whole, left, right)]
    return F.expr(f"(1000000 * ({exact[0]} * {exact[0]})) DIV ({exact[1]} * {exact[2]})")


def find_collocations(docs: DataFrame, top: int = 2000, least: int = 10, cover: int = 50,
                      lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by ``score``, a million times count squared over its parts' counts.

    A phrase has two or three words, without ``.,;:!?`` or a line break between them, and occurs ``least``
    times or more: ``a``. ``l`` and ``r`` count its two parts, cut where the score is lowest, ``n`` all words
    of the language. A pair is left out if a triple around it has ``cover`` percent of its count or more. A-Z
    are lower-cased. A NULL language is ``und``; NULL and empty texts have no words; repeated rows count each.
    """
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    found = saved(frequent_phrases(docs, least, lang, text_column))
    totals = found.where("a IS NULL").groupBy("lang").agg(F.sum("count").alias("n"))
    words = found.where("a IS NOT NULL AND b IS NULL")
    pairs = found.where("b IS NOT NULL AND c IS NULL").select("lang", "a", "b", "count")
    triples = found.where("c IS NOT NULL")

    around = (triples.select("lang", "a", "b", "count").union(triples.select("lang", "b", "c", "count"))
              .groupBy("lang", "a", "b").agg(F.max("count").alias("longer")))
    free = pairs.join(around, ["lang", "a", "b"], "left").where(f"longer IS NULL OR 100 * longer < {cover} * count")
    tails = pairs.select("lang", F.col("a").alias("b"), F.col("b").alias("c"), F.col("count").alias("tail"))
    nothing = F.lit(None).cast("bigint")
    phrases = (triples.join(tails, ["lang", "b", "c"]).select("lang", "a", "b", "c", "count", "head", "tail")
               .union(free.select("lang", "a", "b", nothing, "count", nothing, nothing)))
    for part in "abc":
        part_words = words.select("lang", F.col("a").alias(part), F.col("count").alias(f"count_{part}"), F.col("spelled").alias(f"word_{part}"))
        phrases = phrases.join(part_words, ["lang", part], "left")

    cut = phrases.withColumn("rest", F.coalesce("tail", "count_b"))
    cut = cut.withColumn("score_1", _score("count", "count_a", "rest")).withColumn("score_2", _score("count", "head", "count_c"))
    later = F.coalesce(F.col("score_2") < F.col("score_1"), F.lit(False))
    scored = cut.select(
        "lang", F.concat_ws(" ", *(F.col(f"word_{p}").cast("string") for p in "abc")).alias("phrase"), F.col("count").alias("a"),
        F.when(later, F.col("head")).otherwise(F.col("count_a")).alias("l"), F.when(later, F.col("count_c")).otherwise(F.col("rest")).alias("r"),
        F.when(later, F.col("score_2")).otherwise(F.col("score_1")).alias("score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2000 collocations of each language of ``documents``."""
    return find_collocations(documents(spark, folder))
