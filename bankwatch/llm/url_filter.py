"""URL filtering by host and path rules, and by a character model where no rule decides.

URLs that the rules accept and reject train one Markov model of variable order each. A URL without a
rule is judged by the difference of the two log-likelihoods per character, against a threshold
calibrated on the URLs whose verdict is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.llm.texts import saved

# (verdict, host and path prefix); the longest rule that fits a URL decides.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
# Characters of context, and the weight of the next shorter context's estimate, as a count.
ORDER, BACKOFF = 5, 4.0
# The model's alphabet for the uniform estimate below the shortest context.
ALPHABET = 128
# One in so many known URLs sets the threshold instead of training the model.
HELD_BACK = 5
# Scores are counted in steps of this size to find the threshold.
STEP = 0.01


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rest_of(url: Column) -> Column:
    """All that follows the host: path, query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit(""))


def deciding_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both NULL without one."""
    ordered = sorted(rules, key=lambda r: -len(r[1]))
    table = F.array(*[F.struct(F.lit(text).alias("rule"), F.lit(verdict).alias("verdict"), F.lit(text.split("/")[0]).alias("domain"),
                               F.lit(text[text.index("/"):]).alias("start")) for verdict, text in ordered])

    def fits(rule: Column) -> Column:
        return ((host == rule.domain) | F.endswith(host, F.concat(F.lit("."), rule.domain))) & F.startswith(path, rule.start)

    first = F.get(F.filter(table, fits), F.lit(0))
    return first["rule"], first["verdict"]


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """One row per character of a URL: the character after its context of ``ORDER`` characters."""
    padded = F.concat(F.lit("\x02" * ORDER), "address", F.lit("\x03"))
    at = F.explode(F.sequence(F.lit(1), F.length("address") + 1)).alias("at")
    return urls.select(*keep, padded.alias("padded"), at).select(*keep, F.substring("padded", F.col("at"), F.lit(ORDER + 1)).alias("gram"))


def gram_weights(grams: DataFrame) -> DataFrame:
    """``gram`` and ``weight``: log of its last character's odds, accepted against rejected.

    ``grams`` has each distinct gram with its counts in accepted and rejected URLs. An estimate mixes
    the counts after the whole context with the estimate after the context without its first
    character, down to single characters and a uniform start.
    """
    out = grams.select("gram")
    table = grams
    estimates = []
    for size in range(1, ORDER + 2):
        counts = table.groupBy(F.substring("gram", ORDER + 2 - size, size).alias("suffix")).agg(
            F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
        context = counts.groupBy(F.substring("suffix", 1, size - 1).alias("context")).agg(
            F.sum("a").alias("ca"), F.sum("r").alias("cr"))
        level = (counts.join(context, F.substring("suffix", 1, size - 1) == F.col("context"))
                 .select("suffix", *[F.col(c).alias(f"{c}{size}") for c in ("a", "r", "ca", "cr")]))
        out = out.join(level, F.substring("gram", ORDER + 2 - size, size) == F.col("suffix")).drop("suffix")
        estimates.append(size)
    odds = {}
    for side in ("a", "r"):
        p = F.lit(1.0 / ALPHABET)
        for size in estimates:
            p = (F.col(f"{side}{size}") + F.lit(BACKOFF) * p) / (F.col(f"c{side}{size}") + F.lit(BACKOFF))
        odds[side] = F.log(p)
    return out.select("gram", (odds["a"] - odds["r"]).alias("weight"))


def calibrated_threshold(scores: DataFrame) -> float | None:
    """The score that separates known verdicts best: least accepted share below plus rejected share above.

    None unless both verdicts occur.
    """
    steps = scores.where("verdict IS NOT NULL").groupBy(F.floor(F.col("score") / STEP).alias("step")).agg(
        F.count_if(F.col("verdict") == "allow").alias("a"), F.count_if(F.col("verdict") == "block").alias("b"))
    counts = sorted(steps.collect())  # one row per step; log odds per character span a few hundred
    accepted, rejected = sum(r.a for r in counts), sum(r.b for r in counts)
    if not accepted or not rejected:
        return None
    best, below_a, below_b, before = (2.0, 0.0), 0, 0, counts[0].step
    for row in counts:
        # Any score between this step and the one before separates alike; the middle is safest.
        best = min(best, (below_a / accepted + 1 - below_b / rejected, (before + row.step) / 2))
        below_a, below_b, before = below_a + row.a, below_b + row.b, row.step + 1
    return best[1] * STEP


def filter_urls(pages: DataFrame, rules=RULES, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``host``, ``path``, ``rule``, ``verdict`` and ``score`` for every row.

    The model reads all of a URL after its ``://``. One in ``HELD_BACK`` of the URLs with a known verdict is
    kept from its training and sets the threshold. A NULL URL, or one with nothing after ``://`` or without
    it, has an empty host and path and is allowed, as is every URL while no accepted or no rejected URL is
    known. Repeated rows are judged each; rows without an id as well.
    """
    url = F.col(url_column)
    parts = pages.select(F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), rest_of(url).alias("rest"))
    rule, verdict = deciding_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumns({"rule": rule, "verdict": verdict, "address": F.concat("host", "rest")})
    addresses = saved(judged.groupBy("address").agg(F.first("verdict").alias("verdict"), F.count("*").alias("n")))
    held_back = F.pmod(F.xxhash64("address"), F.lit(HELD_BACK)) == 0
    known = F.when(F.col("verdict").isNotNull() & ~held_back, F.col("n")).otherwise(0)
    grams = _grams(addresses.select("address", "verdict", known.alias("n")), "verdict", "n").groupBy("gram").agg(
        F.sum(F.when(F.col("verdict") == "allow", F.col("n")).otherwise(0)).alias("accepted"),
        F.sum(F.when(F.col("verdict") == "block", F.col("n")).otherwise(0)).alias("rejected"))
    weights = saved(gram_weights(saved(grams)))
    scores = saved(_grams(addresses, "address", "verdict").join(weights, "gram").groupBy("address")
                   .agg(F.avg("weight").alias("score"), F.first("verdict").alias("verdict")))
    # Too few known URLs to hold any back: take those of the training.
    threshold = calibrated_threshold(scores.where(held_back))
    threshold = calibrated_threshold(scores) if threshold is None else threshold
    model = F.when((F.col("address") != "") & (F.col("score") < F.lit(threshold)), "block").otherwise("allow")
    return (judged.join(scores.drop("verdict"), "address", "left")
            .select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", model).alias("verdict"), "score"))


def filtered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every row of ``pages``."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"))
