"""Language identification that weighs a text against what is declared about it.

The posterior of a language combines the likelihood of the text's character trigrams, the language
that the markup declares, the one that the address names, and how often the text's host uses it. Host
shares come from a grouped count of what the texts alone suggest, smoothed towards the whole table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.llm.texts import documents, per_text, saved

# About this many texts of each declared language train the trigram model, drawn by a hash; all if there are fewer.
TRAINING_TEXTS = 3000
# A language needs this many texts for a model.
LEAST_TEXTS = 10
SLOTS = 1 << 16
# How often the declaration and the address are taken to tell the truth.
DECLARED_TRUST, ADDRESS_TRUST = 0.9, 0.8
# Weight of the wider group's shares in a narrower one, as a count of texts.
SMOOTHING = 20.0
# Neighbouring trigrams repeat each other's evidence; each counts as this part of one.
TRIGRAM_WEIGHT = 0.3
# A text is in no known language if its trigrams are this much less likely, each, than in training.
SLACK = 3.5
# Host shares go to every task if there are at most this many hosts, else the texts' scores are shuffled to them.
BROADCAST_HOSTS = 500_000


def trigram_slots(text: str) -> np.ndarray:
    """Slots of the lower-cased text's letter trigrams in UTF-8; other characters count as one blank."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
    letters = ((data >= 97) & (data <= 122)) | (data >= 128)
    data = np.where(letters, data, 32).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, dtype=np.uint32)
    a, b, c = data[:-2], data[1:-1], data[2:]
    return ((a * np.uint32(40503) ^ b * np.uint32(2654435769) ^ c * np.uint32(97)) * np.uint32(0x9E3779B1) >> np.uint32(16))[letters[1:-1]]


def _count_slots(group: pd.DataFrame) -> pd.DataFrame:
    counts = sum((np.bincount(trigram_slots(t), minlength=SLOTS) for t in group["text"]), np.zeros(SLOTS, dtype=np.int64))
    return pd.DataFrame({"lang": group["lang"].iloc[:1], "texts": len(group), "counts": [counts.astype(np.int64).tobytes()]})


class TrigramModel:
    """Log-probabilities of trigram slots by language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.table = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32)
        self.usual = [float((c / max(c.sum(), 1) * t).sum()) for c, t in zip(counts, self.table.T)]

    def scores(self, text: str) -> tuple:
        slots = trigram_slots(text)
        return len(slots), self.table[slots].sum(axis=0, dtype=np.float64).tolist()


def train_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", declared_column: str = "lang") -> TrigramModel:
    """Count trigrams in a bounded sample of each declared language's texts, however rare the language is."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(declared_column).alias("lang"))
    texts = texts.where("id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    counts = texts.groupBy("lang").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS)
    part = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 32)) / F.lit(float(1 << 32))
    drawn = texts.join(F.broadcast(counts), "lang").where(part * F.col("n") < TRAINING_TEXTS)
    rows = drawn.groupBy("lang").applyInPandas(_count_slots, "lang string, texts bigint, counts binary")
    found = sorted(rows.collect(), key=lambda r: r.lang)  # one row per language
    return TrigramModel([r.lang for r in found], np.array([np.frombuffer(r.counts, dtype=np.int64) for r in found]).reshape(-1, SLOTS))


def address_language(url: Column) -> Column:
    """The two letters that an address names as a folder after the host, or else as its last domain."""
    folder = F.regexp_extract(url, r"://[^/?#]*/([a-z]{2})(?:[/?#]|$)", 1)
    domain = F.regexp_extract(url, r"://[^/?#]*\.([a-z]{2})(?:[:/?#]|$)", 1)
    return F.when(folder != "", folder).when(domain != "", domain)


def _trusted(stated: Column, language: str, languages: list[str], trust: float) -> Column:
    """Log-likelihood of a stated language; none, or one that the model does not know, says nothing."""
    other = (1 - trust) / max(len(languages) - 1, 1)
    return F.when(stated == language, F.log(F.lit(trust))).when(stated.isin(languages), F.log(F.lit(other))).otherwise(0.0)


def identify(docs: DataFrame, model: TrigramModel, id_column: str = "doc_id", text_column: str = "text",
             declared: Column | None = None, address: Column | None = None, host: Column | None = None) -> DataFrame:
    """``language``, its posterior ``confidence``, ``text_language`` (by the text alone) and ``kept`` for every row.

    Rejected (``kept`` false) are texts without letters and those unlike every known language. If such a
    text declares a language that the model does not know, nothing speaks against it: the text is kept
    and has that language. A model without languages rejects no text with letters. Missing evidence says
    nothing; NULL hosts share one group. A tie goes to the first language by name.
    """
    nothing = F.lit(None).cast("string")
    languages = model.languages
    evidence = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), (declared if declared is not None else nothing).alias("declared"),
                           (address_language(address) if address is not None else nothing).alias("named"),
                           F.coalesce(host if host is not None else nothing, F.lit("")).alias("host"))
    scored = per_text(evidence, lambda: model.scores, "trigrams bigint, scores array<double>", "id", "text", ("declared", "named", "host"))
    best = F.array_position("scores", F.array_max("scores"))
    names = F.array(*map(F.lit, languages)).cast("array<string>")
    scored = saved(scored.withColumn("text_language", F.when(F.col("trigrams") > 0, F.get(names, best.cast("int") - 1))))

    counts = [F.count_if(F.col("text_language") == name).cast("double").alias(f"n{i}") for i, name in enumerate(languages)]
    hosts = scored.groupBy("host").agg(*counts) if counts else scored.select("host").distinct()
    hosts = saved(hosts)
    whole = hosts.agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(languages))]).first() if counts else []
    total = sum(n or 0.0 for n in whole)
    shares = [((n or 0.0) + 1) / (total + len(languages)) for n in whole]
    in_host = sum((F.col(f"n{i}") for i in range(len(languages))), F.lit(SMOOTHING))
    priors = hosts.select("host", *[F.log((F.col(f"n{i}") + SMOOTHING * s) / in_host).alias(f"p{i}") for i, s in enumerate(shares)])

    joined = scored.join(F.broadcast(priors) if hosts.count() <= BROADCAST_HOSTS else priors, "host")
    posterior = F.array(*[TRIGRAM_WEIGHT * F.get("scores", F.lit(i)) + F.col(f"p{i}") + _trusted(F.col("declared"), name, languages, DECLARED_TRUST)
                          + _trusted(F.col("named"), name, languages, ADDRESS_TRUST) for i, name in enumerate(languages)]).cast("array<double>")
    joined = joined.withColumn("posterior", posterior).withColumn("top", F.array_max("posterior"))
    place = F.array_position("posterior", F.col("top")).cast("int") - 1
    usual = F.get(F.array(*map(F.lit, model.usual)).cast("array<double>"), place)
    like = F.get("scores", place) >= (usual - SLACK) * F.col("trigrams")
    unknown = F.when(~F.col("declared").isin(languages), F.col("declared"))
    as_declared = (F.col("trigrams") > 0) & ~F.coalesce(like, F.lit(False)) & unknown.isNotNull()
    weight = F.aggregate("posterior", F.lit(0.0), lambda sum_, p: sum_ + F.exp(p - F.col("top")))
    kept = (F.col("trigrams") > 0) & (like | as_declared if languages else F.lit(True))
    return joined.select(F.col("id").alias(id_column), F.when(as_declared, unknown).otherwise(F.get(names, place)).alias("language"),
                         F.when(as_declared, DECLARED_TRUST).otherwise(1 / F.nullif(weight, F.lit(0.0))).alias("confidence"),
                         "text_language", F.coalesce(kept, F.lit(False)).alias("kept"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each of ``documents``, with its declared language and its source as evidence."""
    docs = documents(spark, folder)
    return identify(docs, train_model(docs), declared=F.col("lang"), host=F.col("source"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each of ``pages``, from its visible text, markup, address and host."""
    html = F.col("html")
    visible = F.regexp_replace(F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>", " "), "<[^>]*>", " ")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        "page_id", "url", visible.alias("text"), F.regexp_extract(html, r"<html[^>]*\blang=\"?([a-z]{2})", 1).alias("declared"))
    host = F.regexp_extract("url", r"://([^/?#]*)", 1)
    return identify(pages, train_model(documents(spark, folder)), "page_id", declared=F.col("declared"), address=F.col("url"), host=host)
