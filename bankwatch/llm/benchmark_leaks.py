"""Benchmark questions found in documents, also with other numbers, names and units.

Both sides are written as templates: typed placeholders stand for numbers, units and names. Windows of
template words are joined by hash. Where enough of an item's windows follow each other in a document,
the values behind the placeholders are compared: a leaked question may have changed them, but the same
value of the item must have become the same value everywhere.

A template of few words, or of little but placeholders, says too little. Such items are found as exact
copies: a run of n words is known by the hashes of its first and its last 2**k words, which overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bankwatch.llm.texts import documents, saved

WINDOW = 8
# Of a window's words at least this many different ones must be wording, not placeholders.
LITERAL = 4
# An item has leaked if this share of its windows, or this many, stand in a document in their order.
SHARE, ENOUGH = 0.5, 24
# Items with fewer windows of wording than this are also looked for word by word, values included.
FEW = 8
# The benchmark's windows are sent to every task if they are at most this many, else both sides are shuffled.
BROADCAST_WINDOWS = 2_000_000

UNITS = "km|cm|mm|kg|mg|ml|lb|oz|ft|mph|kmh|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|meters?|grams?|litres?|liters?|dollars?|euros?|cents?|percent"
# Each number is followed by a place for its unit; a name is a capitalized word within a sentence.
_NUMBER = rf"([0-9](?:[0-9.,]*[0-9])?)(?:[ -]?({UNITS})\b)?"
_NAME = r"(?<=[\p{Ll},;] )(\p{Lu}\p{Ll}+)"
_VALUE = r"([\x01-\x03])(?:\p{L}+|[0-9](?:[0-9.,]*[0-9])?)?"
_GAP = r"(?:[^\p{L}\p{N}\x01-\x03.,]|[.,](?![0-9]))+"


def _marked(text: Column) -> Column:
    """The text with a type mark before each number, unit and name."""
    named = F.regexp_replace(text, _NAME, "\x03$1")
    return F.when(text.rlike("[0-9]"), F.regexp_replace(named, _NUMBER, " \x01$1 \x02$2 ")).otherwise(named)


def _words(marked: Column) -> Column:
    """Lower-cased words, with an empty one at the start and the end so that every text has both."""
    return F.split(F.concat(F.lit(" "), F.lower(marked), F.lit(" ")), _GAP)


def template_words(text: Column) -> Column:
    return _words(F.regexp_replace(_marked(text), _VALUE, "$1"))


def _windows(table: DataFrame, *keys: str) -> DataFrame:
    """``at`` and ``window`` for every window of the template ``words``."""
    hashed = table.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    last = F.size("words") - WINDOW - 1
    runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))
    return hashed.select(*keys, F.posexplode(F.when(last >= 1, runs)).alias("at", "window"))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """``window``, ``item``, its place ``at`` and the item's number of windows ``of``.

    Only windows with enough wording are given and counted; an item that has few of them, and more
    without, has none. An item's first word may stand within a sentence elsewhere, so its first window
    is also taken with a name in that place.
    """
    words = items.select("item", template_words(F.col("text")).alias("words"))
    named = F.transform("words", lambda w, i: F.when((i == 1) & ~w.startswith("\x03"), "\x03").otherwise(w))
    first = F.slice(named, 1, WINDOW + 2)
    both = words.withColumn("size", F.size("words")).union(words.select("item", first, F.size("words")).where(F.size("words") >= WINDOW + 2))
    literal = F.size(F.array_distinct(F.filter(F.slice("words", F.col("at") + 2, WINDOW), lambda w: ~w.rlike("[\x01-\x03]"))))
    of = F.size(F.collect_set("at").over(Window.partitionBy("item")))
    return (_windows(both, "item", "size", "words").where(literal >= LITERAL).withColumn("of", of)
            .where((F.col("of") >= FEW) | (F.col("of") >= SHARE * (F.col("size") - WINDOW - 1)))
            .select("window", "item", "at", "of").distinct())


def _plain_words(text: Column) -> Column:
    return F.filter(_words(text), lambda w: w != "")


def _word_runs(table: DataFrame, levels: list[int], *keys: str) -> DataFrame:
    """``level``, ``at`` and ``window`` for every run of ``2 ** level`` words of ``text``, values included."""
    runs = table.select(*keys, F.transform(_plain_words(F.col("text")), lambda w: F.xxhash64(w)).alias("run0"))
    for level in range(max(levels)):
        half, last = 1 << level, F.size(f"run{level}") - (1 << level) - 1
        pairs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(f"run{level}", i), F.get(f"run{level}", i + half)))
        runs = runs.withColumn(f"run{level + 1}", F.when(last >= 0, pairs))
    by_level = F.create_map(*[c for level in levels for c in (F.lit(level), F.col(f"run{level}"))])
    return runs.select(*keys, F.explode(by_level).alias("level", "run")).select(*keys, "level", F.posexplode("run").alias("at", "window"))


def exact_copies(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``id`` and ``item`` where all words of an item's text follow each other in a document's."""
    sized = items.withColumn("size", F.size(_plain_words(F.col("text")))).where("size > 0")
    sized = saved(sized.withColumn("longest", F.length(F.bin("size")) - 1))
    levels = sorted(r.longest for r in sized.select("longest").distinct().collect())  # logarithms of text lengths
    if not levels:
        return texts.join(items.select("item"), F.lit(False)).select("id", "item")
    last = F.col("size") - F.pow(F.lit(2), F.col("level")).cast("int")
    ends = saved(_word_runs(sized, levels, "item", "size", "longest").where("level = longest").withColumn("last", last)
                 .where((F.col("at") == 0) | (F.col("at") == F.col("last"))).select("window", "item", "at", "last"))
    runs = _word_runs(texts, levels, "id", "row").select("id", "row", "window", F.col("at").alias("place"))
    found = runs.join(F.broadcast(ends) if ends.count() <= BROADCAST_WINDOWS else ends, "window")
    return (found.groupBy("id", "row", "item", (F.col("place") - F.col("at")).alias("start"))
            .agg(F.min("at").alias("low"), F.max("at").alias("high"), F.first("last").alias("last"))
            .where("low = 0 AND high = last").select("id", "item").distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    ``share`` is the part of the item's windows found in their order, ``changed`` the number of values
    that differ. Items with little wording are found as exact copies only, down to a single word; texts
    without words hold nothing and are not found. Items and documents that repeat are reported once, an
    item with several texts if any of them is found; rows without an id are not reported.
    """
    items = benchmark.select(F.col(item_column).alias("name"), F.coalesce(item_text_column, F.lit("")).alias("text")).where("name IS NOT NULL")
    items = saved(items.distinct().withColumn("item", F.xxhash64("name", "text")))
    known = saved(benchmark_windows(items))
    # Rows that repeat an id are searched each, so that parts of an item in different texts do not add up.
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("row"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    windows = _windows(texts.select("id", "row", template_words(F.col("text")).alias("words")), "id", "row").withColumnRenamed("at", "place")
    small = known.count() <= BROADCAST_WINDOWS
    found = windows.join(F.broadcast(known) if small else known, "window")
    runs = (found.groupBy("id", "row", "item", (F.col("place") - F.col("at")).alias("shift"))
            .agg(F.size(F.collect_set("at")).alias("n"), F.min("at").alias("low"),
                 F.max("at").alias("high"), F.first("of").alias("of"))
            .where((F.col("n") >= SHARE * F.col("of")) | (F.col("n") >= ENOUGH)))
    runs = saved(runs)

    def values(text, start):
        return F.slice(_words(_marked(F.col(text))), F.col(start) + 2, F.col("high") - F.col("low") + WINDOW)

    located = (texts.join(runs, ["id", "row"]).withColumn("start", F.col("low") + F.col("shift"))
               .join(items.withColumnRenamed("text", "item_text"), "item")
               .select("id", "name", "n", "of", F.arrays_zip(values("item_text", "low").alias("old"), values("text", "start").alias("new")).alias("pairs")))
    slots = F.array_distinct(F.filter("pairs", lambda p: p.old.rlike("^[\x01-\x03]") & (F.substring(p.old, 1, 1) == F.substring(p.new, 1, 1))))
    consistent = F.size(F.array_distinct(F.transform("slots", lambda p: p.old))) == F.size("slots")
    found = located.withColumn("slots", slots).where(consistent).select(
        "id", "name", F.least(F.col("n") / F.col("of"), F.lit(1.0)).alias("share"), F.size(F.filter("slots", lambda p: p.old != p.new)).alias("changed"))
    short = saved(items.join(known.where(F.col("of") >= FEW).select("item").distinct(), "item", "left_anti"))
    if not short.isEmpty():
        copies = exact_copies(texts, short).join(short, "item")
        found = found.union(copies.select("id", "name", F.lit(1.0), F.lit(0)))
    return (found.groupBy(F.col("id").alias(id_column), F.col("name").alias(item_column))
            .agg(F.max("share").alias("share"), F.min("changed").alias("changed")))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
