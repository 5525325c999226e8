"""Learned decision lists for text quality.

Sequential covering over labelled texts: grow a conjunction of threshold conditions that covers
low-quality texts only, prune it on texts held back, take away what it covers and go on. The finished
list becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.llm.texts import documents, per_text, window_hashes, word_hashes

SYMBOLS, SPACES, WINDOW = "#*$%&|<>", " \t\n\v\f\r", 8
# At most this many labelled texts train the list, drawn by a hash of their id.
TRAINING_ROWS = 4000
MAX_RULES, MAX_CONDITIONS, THRESHOLDS = 12, 4, 64
# A rule is kept if it is right on this share of the texts it covers, among those held back too.
PRECISION, MIN_COVERED = 0.97, 5

COUNTS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "n_capitals bigint, n_top_word bigint, n_marks bigint")
_CAPITALS = np.zeros(256, dtype=bool)
_CAPITALS[65:91] = True


def repeated_words(words: np.ndarray) -> int:
    """Words inside windows of eight that the text holds twice or more."""
    if len(words) <= WINDOW:
        return 0
    _, place, held = np.unique(window_hashes(words, WINDOW), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(held[place] > 1)
    if not len(starts):
        return 0
    return WINDOW + int(np.minimum(np.diff(starts), WINDOW).sum())


def text_counts(text: str) -> tuple:
    """The counts of ``COUNTS`` for one text; words are what ASCII white space separates."""
    words = word_hashes(text, lower=False)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), int(_CAPITALS[data].sum()),
            int(np.unique(words, return_counts=True)[1].max()) if len(words) else 0, sum(map(text.count, "!?")))


def features() -> dict[str, Column]:
    """What conditions compare: shares of the counts, which do not depend on a text's length."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_lines_per_word": F.col("n_dup_lines") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "capitals_per_character": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "top_word_share": F.when(F.col("n_words") >= 40, F.col("n_top_word") / words).otherwise(0.0),
        "marks_per_word": F.col("n_marks") / words,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold


def _covered(rule: list[Condition], table: pd.DataFrame) -> np.ndarray:
    out = np.ones(len(table), dtype=bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def _precision(rule: list[Condition], table: pd.DataFrame) -> tuple[float, int]:
    low = table["low"].to_numpy()[_covered(rule, table)]
    return (float(low.mean()) if len(low) else 0.0), len(low)


def _grow(table: pd.DataFrame, names: list[str]) -> list[Condition]:
    """Add the condition with the largest information gain until only low-quality texts remain."""
    rule: list[Condition] = []
    while len(rule) < MAX_CONDITIONS and not table["low"].all():
        low = table["low"].to_numpy()
        base, best = np.log2(max(low.mean(), 1e-9)), (0.0, None)
        for name in names:
            values = table[name].to_numpy()
            for cut in np.unique(np.quantile(values, np.linspace(0, 1, THRESHOLDS), method="lower"))[:-1]:
                over = values > cut
                for above, side in ((True, over), (False, ~over)):
                    hits, n = int(low[side].sum()), int(side.sum())
                    gain = hits * (np.log2(hits / n) - base) if hits else 0.0
                    if gain > best[0] + 1e-9:
                        best = gain, Condition(name, above, float(cut))
        if best[1] is None:
            break
        rule.append(best[1])
        table = table[best[1].holds(table)]
    return rule


def learn(table: pd.DataFrame) -> list[list[Condition]]:
    """Rules in the order learned. ``table`` has the features and ``low``, true for low quality.

    A third of the rows, drawn with a fixed seed, is held back for pruning. Without low-quality rows there are no rules.
    """
    names = [c for c in table.columns if c != "low"]
    held = np.random.default_rng(0).permutation(len(table)) % 3 == 2
    grow, prune = table[~held], table[held]
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES and grow["low"].any():
        rule = _grow(grow, names)
        while len(rule) > 1 and _precision(rule[:-1], prune)[0] >= _precision(rule, prune)[0]:
            rule = rule[:-1]
        both = _precision(rule, pd.concat([grow, prune]))
        if not rule or both[0] < PRECISION or both[1] < MIN_COVERED or _precision(rule, prune)[0] < PRECISION:
            break
        rules.append(rule)
        grow, prune = grow[~_covered(rule, grow)], prune[~_covered(rule, prune)]
    return rules


def decision(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that covers a row, from 1; 0 without one."""
    out = F.lit(0)
    for number in range(len(rules), 0, -1):
        covered = F.lit(True)
        for condition in rules[number - 1]:
            covered = covered & condition.column()
        out = F.when(covered, F.lit(number)).otherwise(out)
    return out


def learn_from_labels(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      quality_column: str = "quality") -> list[list[Condition]]:
    """Learn from at most ``TRAINING_ROWS`` texts that ``labels`` calls good (1) or low (0)."""
    drawn = (labels.where(F.col(quality_column).isNotNull()).select(F.col(id_column), (F.col(quality_column) == 0).alias("low"))
             .dropDuplicates([id_column]).orderBy(F.xxhash64(id_column), id_column).limit(TRAINING_ROWS))
    texts = docs.select(id_column, text_column).join(F.broadcast(drawn), id_column)
    counted = per_text(texts, lambda: text_counts, COUNTS, id_column, text_column, ("low",))
    table = counted.select(id_column, "low", *[c.alias(n) for n, c in features().items()]).toPandas()
    return learn(table.sort_values(id_column, kind="stable").drop(columns=id_column).reset_index(drop=True))


def rate_texts(docs: DataFrame, rules: list[list[Condition]], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The text's counts, ``base_failed``, ``rule`` (0: none) and ``kept`` for every row.

    ``base_failed`` marks texts under 20 words or with over 30 percent of words in repeated windows.
    NULL and empty texts fail; repeated rows are rated each.
    """
    counted = per_text(docs, lambda: text_counts, COUNTS, id_column, text_column)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.withColumns({"base_failed": failed, "rule": decision(rules)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rule") == 0))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts for ``documents``, by rules learned from ``labels``."""
    docs = documents(spark, folder)
    rules = learn_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return rate_texts(docs, rules).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                          "n_repeat_words", "base_failed", "kept", "rule")
