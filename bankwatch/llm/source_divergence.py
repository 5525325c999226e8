"""How the vocabularies of a language's sources differ: by pairs of sources, and by each source's own words.

Term frequencies come from single-pass in-memory indexing. Each task gathers the postings of a block of texts
until its memory limit, then spills them as runs in the order of terms, one for each shard of the terms. The
runs of a shard are merged with a heap, so that a term's postings meet and add up one term at a time.

Two sources differ by the sum, over all terms, of the distance of their shares. A term that neither uses
adds the same amount each time, so this amount times the number of terms comes first, and a stream over the
terms corrects it for the pairs of which at least one source uses the term.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import chain, count, groupby, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankwatch.llm.texts import documents, hash_range, hashed_spans, lists_by_place, parts_by_length, saved, slices, spelled_out

# A block is spilled once it has texts of this many bytes.
BLOCK_BYTES = 4_000_000
# A shard holds the terms of about this many characters of text.
SHARD_CHARS = 16_000_000
# The stream of corrections works on this many shares at once.
SHARES = 1_000_000

# Terms are runs of other bytes than these: letters, and all characters beyond ASCII.
_GAP = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])
# One row is the run of a shard: its terms in order, and their postings, each with the numbers of its term and source.
_RUN = ("lang string, sources array<string>, shard int, terms array<binary>, "
        "term array<bigint>, source array<bigint>, occurrences array<bigint>, documents array<bigint>")


def block_runs(lang: str, sources: list[str], texts: list[bytes], shards: int) -> pa.RecordBatch:
    """Index a block of texts: the postings of each term and source, in the order of terms, as one run for each shard."""
    names = sorted(set(sources))
    source = np.array([{name: i for i, name in enumerate(names)}[s] for s in sources])
    data = b"\n".join(texts).lower()
    hashes, starts, ends = hashed_spans(data, _GAP)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    found, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    terms = spelled_out(data, starts[first], ends[first])
    order = np.array(sorted(range(len(terms)), key=terms.__getitem__), dtype=np.int64)
    rank = np.empty(len(terms), dtype=np.int64)
    rank[order] = np.arange(len(terms))
    term = rank[which]
    postings, occurrences = np.unique(term * len(names) + source[text], return_counts=True)
    in_text = np.unique(term * len(texts) + text)
    documents = np.bincount(np.searchsorted(postings, in_text // len(texts) * len(names) + source[in_text % len(texts)]), minlength=len(postings))

    shard = hash_range(found[order], shards)
    term, source = postings // len(names), postings % len(names)
    term_lists, number = lists_by_place(shards, shard, {"terms": terms[order]})
    posting_lists, _ = lists_by_place(shards, shard[term], {"term": number[term], "source": source, "occurrences": occurrences, "documents": documents})
    runs = pa.RecordBatch.from_pydict({"lang": pa.array([lang] * shards), "sources": pa.array([names] * shards), "shard": pa.array(range(shards), pa.int32()),
                                       **term_lists, **posting_lists})
    return runs.filter(pc.greater(pc.list_value_length(term_lists["terms"]), 0))


def _index(shards: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[str, tuple[list[str], list[bytes]]] = {}
        sizes: Counter[str] = Counter()
        for part in slices(batches):
            for lang, source, text in zip(*(c.to_pylist() for c in part.columns)):
                sources, texts = blocks.setdefault(lang, ([], []))
                sources.append(source)
                texts.append(text.encode("utf-8", "surrogatepass"))
                sizes[lang] += len(texts[-1]) + 1
                if sizes.total() >= BLOCK_BYTES:
                    largest = max(sizes, key=sizes.get)
                    yield block_runs(largest, *blocks.pop(largest), shards)
                    del sizes[largest]
        for lang, block in blocks.items():
            yield block_runs(lang, *block, shards)

    return index


class _Run:
    """A spilled run of a shard: its terms in order, and what it knows of each."""

    def __init__(self, table: pa.Table, row: int):
        self.terms, self.names = (table.column(name)[row].as_py() for name in ("terms", "sources"))
        term, self.source, self.occurrences, documents = (
            table.column(name)[row].values.to_numpy() for name in ("term", "source", "occurrences", "documents"))
        self.starts = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.documents = np.add.reduceat(documents, self.starts[:-1]).tolist()

    def add_to(self, total: Counter[str], term: int) -> None:
        for i in range(self.starts[term], self.starts[term + 1]):
            total[self.names[self.source[i]]] += int(self.occurrences[i])


def _merge(least: int):
    def merge(table: pa.Table) -> pa.Table:
        """Merge the runs of a shard; keep the terms that enough documents have."""
        runs = [_Run(table, row) for row in range(len(table))]
        terms, sources, counts = [], [], []
        last, found, places = b"", 0, []
        end = [(b"", 0, 0, 0)]
        for place in chain(heapq.merge(*(zip(run.terms, run.documents, repeat(i), count()) for i, run in enumerate(runs))), end):
            if place[0] == last:
                found += place[1]
                places.append(place)
                continue
            if found >= least:
                total: Counter[str] = Counter()
                for _, _, i, at in places:
                    runs[i].add_to(total, at)
                terms.append(last.decode("utf-8", "surrogatepass"))
                sources.append(list(total))
                counts.append(list(total.values()))
            last, found, places = place[0], place[1], [place]
        return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(terms), pa.string()), "term": pa.array(terms, pa.string()),
                         "sources": pa.array(sources, pa.list_(pa.string())), "counts": pa.array(counts, pa.list_(pa.int64()))})

    return merge


def term_frequencies(docs: DataFrame, least: int = 30) -> DataFrame:
    """``sources`` and ``counts`` for each term that at least ``least`` documents of its language have.

    ``docs`` has the text columns ``lang``, ``source`` and ``text``, without NULLs.
    """
    shards = parts_by_length(docs, SHARD_CHARS)
    return (docs.select("lang", "source", "text").mapInArrow(_index(shards), _RUN).groupBy("lang", "shard")
            .applyInArrow(_merge(least), "lang string, term string, sources array<string>, counts array<bigint>"))


def _share(count: str, total: str, terms: str) -> str:
    """The smoothed share of a term in billionths, from 1 on, exact for any counts."""
    count, total, terms = (f"CAST({c} AS DECIMAL(18, 0))" for c in (count, total, terms))
    return f"1 + (1000000000 * ({count} + 5)) DIV ({total} + 5 * {terms})"


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language and source of the terms given, what they change in its distance to every source."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, rows in groupby(range(batch.num_rows), key=lambda i: batch.column(0)[i].as_py()):
            rows = list(rows)
            n = len(batch.column(2)[rows[0]])
            for i in range(rows[0], rows[-1] + 1, max(1, SHARES // n)):
                part = batch.slice(i, min(max(1, SHARES // n), rows[-1] + 1 - i))
                shares = part.column(1).flatten().to_numpy().reshape(-1, n)
                unused = part.column(2)[0].values.to_numpy()
                used = shares != 0
                shares = np.where(used, shares, unused)
                total = totals.setdefault(lang, np.zeros((n, n), dtype=np.int64))
                for source in range(n):
                    own = used[:, source]
                    change = np.abs(shares[own, source, None] - shares[own]) - np.abs(unused[source] - unused)
                    # A term that both use is met from both sides; one that only this source uses counts for both.
                    alone = (change * ~used[own]).sum(axis=0)
                    total[source] += change.sum(axis=0)
                    total[:, source] += alone
    for lang, total in totals.items():
        n = len(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * n, pa.string()), pa.array(range(n), pa.int32()), pa.array(list(total), pa.list_(pa.int64()))],
                                         ["lang", "at", "changes"])


def audit_sources(docs: DataFrame, least: int = 30, top: int = 50, lang_column: str = "lang", source_column: str = "source",
                  text_column: str = "text") -> DataFrame:
    """How far each source of a language is from the others, and which terms set it apart.

    Terms are runs of letters and of characters beyond ASCII, with A-Z lower-cased; those in fewer than
    ``least`` documents of a language are left out. A term's share in a source or language is smoothed and
    counted in billionths. Part ``pair`` has a row for each other source, its value the summed distance of the
    shares. Part ``term`` has the ``top`` terms whose share in the source is above the language's, by the
    difference. NULL texts, languages and sources count as empty text. Repeated rows count each.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))))
    terms = saved(term_frequencies(texts, least))
    postings = terms.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("p")).select(
        "lang", "term", F.col("p.sources").alias("source"), F.col("p.counts").alias("count"))
    totals = texts.select("lang", "source").distinct().join(
        postings.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left").fillna(0, "total")
    # One row for each source of a language, far fewer than texts.
    groups = saved(totals.join(terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").fillna(0, "terms"))
    languages = groups.groupBy("lang", "terms").agg(
        F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups"), F.sum("total").alias("lang_total"))
    languages = languages.withColumn("unused", F.expr(f"transform(groups, g -> {_share('0', 'g.total', 'terms')})")).where("terms > 0")
    return _pairs(terms, groups, languages).union(_own_terms(postings, groups, languages, top))


def _ranked(rows: DataFrame) -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))


def _pairs(terms: DataFrame, groups: DataFrame, languages: DataFrame) -> DataFrame:
    counted = terms.join(languages, "lang").withColumn("of", F.map_from_arrays("sources", "counts"))
    used = f"transform(groups, g -> IF(of[g.source] IS NULL, 0L, {_share('of[g.source]', 'g.total', 'terms')}))"
    changes = counted.select("lang", F.expr(used).alias("shares"), "unused").mapInArrow(_corrections, "lang string, at int, changes array<bigint>")
    summed = changes.select("lang", "at", F.posexplode("changes").alias("other", "change")).groupBy("lang", "at", "other").agg(F.sum("change").alias("change"))
    numbered = groups.withColumn("at", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    numbered = numbered.withColumn("unused", F.expr(f"IF(terms = 0, 0L, {_share('0', 'total', 'IF(terms = 0, 1L, terms)')})"))
    other = numbered.select("lang", F.col("source").alias("item"), F.col("at").alias("other"), F.col("unused").alias("other_unused"))
    pairs = numbered.join(other, "lang").where("at <> other").join(summed, ["lang", "at", "other"], "left")
    value = F.col("terms") * F.abs(F.col("unused") - F.col("other_unused")) + F.coalesce("change", F.lit(0))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))
    return pairs.withColumn("rank", _ranked(pairs))


def _own_terms(postings: DataFrame, groups: DataFrame, languages: DataFrame, top: int) -> DataFrame:
    in_lang = postings.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    shares = (postings.join(in_lang, ["lang", "term"]).join(groups, ["lang", "source"]).join(languages.select("lang", "lang_total"), "lang")
              .withColumn("value", F.expr(f"({_share('count', 'total', 'terms')}) - ({_share('lang_count', 'lang_total', 'terms')})")))
    above = shares.where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    return above.withColumn("rank", _ranked(above)).where(F.col("rank") <= top)


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the sources of ``documents``."""
    return audit_sources(documents(spark, folder))
