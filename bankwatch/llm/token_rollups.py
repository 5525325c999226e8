"""Token totals kept up to date by signed changes.

Each batch of inserted, deleted and revised documents becomes a few signed rows by source, language
and tokenizer version. Totals are sums over the committed batches, so no document is counted again.
A batch counts once, however often it is written: its rows carry the attempt that wrote them, and the
first attempt in the commit table is the one that totals read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.llm.packing import word_encoder
from bankwatch.llm.texts import per_text

KEYS = ("source", "lang", "tokenizer")
COMMITS = "batch string, attempt string, committed_at double"


def count_tokens(docs: DataFrame, vocabulary: str, text_columns: tuple[str, ...] = ("text",), id_column: str = "doc_id",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """The number of tokens of each text column, as ``n_tokens``, ``n_tokens_2`` and so on."""
    out = docs.select(id_column, *keep, *text_columns)
    for i, column in enumerate(text_columns):
        name = "n_tokens" if i == 0 else f"n_tokens_{i + 1}"
        rest = tuple(c for c in out.columns if c not in (id_column, column))
        out = per_text(out, lambda: lambda text: (len(word_encoder(vocabulary).encode(text)) // 4,), f"{name} bigint", id_column, column, rest)
    return out


def signed_changes(changes: DataFrame) -> DataFrame:
    """Sum up changes by source, language and tokenizer version.

    ``operation`` is insert, delete or revise; ``n_tokens`` is the document's count now (for a delete,
    the count it had) and ``n_tokens_before`` the count that a revision replaces. NULL keys are a group
    of their own, NULL counts are 0, and other operations are ignored.
    """
    now, before = F.coalesce("n_tokens", F.lit(0)), F.coalesce("n_tokens_before", F.lit(0))
    sign = F.when(F.col("operation") == "insert", 1).when(F.col("operation") == "delete", -1).otherwise(0).cast("bigint")
    tokens = F.when(F.col("operation") == "revise", now - before).otherwise(sign * now)
    return changes.where(F.col("operation").isin("insert", "delete", "revise")).groupBy(*KEYS).agg(
        F.sum(sign).alias("documents"), F.sum(tokens).alias("tokens"))


def _commits(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(COMMITS).parquet(f"{ledger}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMITS)


def commit_batch(ledger: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch to the ledger unless it is there; the commit row is written last.

    A batch that failed before its commit row leaves rows that no total reads.
    """
    spark = changes.sparkSession
    if not _commits(spark, ledger).where(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    signed_changes(changes).withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)}).write.mode("append").parquet(f"{ledger}/changes")
    spark.createDataFrame([(batch, attempt, time.time())], COMMITS).coalesce(1).write.mode("append").parquet(f"{ledger}/commits")
    return True


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``documents`` and ``tokens`` by source, language and tokenizer version over all committed batches."""
    commits = _commits(spark, ledger)
    if commits.isEmpty():
        return spark.createDataFrame([], "source string, lang string, tokenizer string, documents bigint, tokens bigint")
    counted = commits.groupBy("batch").agg(F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))
    return (spark.read.parquet(f"{ledger}/changes").join(counted, ["batch", "attempt"], "left_semi")
            .groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")))
