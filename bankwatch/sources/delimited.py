"""Reading the semicolon-separated transaction files into all-text line rows.

Columns bind by position under an explicit all-text schema; header names are ignored, and a
decimal comma stays text until the parser reads it. Each row gets its file's base name and its
1-based line number after the header.

Line numbers are computed without sorting a file in one task. Rows of one file split arrive in
file order, so a row's place inside its split is its offset from the split's first row id. A
small aggregate with one row per split gives each split's offset within its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankwatch.schemas import TRANSACTION_FILE_COLUMNS, TRANSACTION_FILE_SCHEMA


def csv_options(reader):
    """The options every transaction file is read with, batch or stream."""
    return (reader.schema(TRANSACTION_FILE_SCHEMA)
            .option("sep", ";").option("header", "true").option("enforceSchema", "true").option("quote", "")
            .option("mode", "PERMISSIVE").option("pathGlobFilter", "*.txt"))


def with_file_position(raw: DataFrame) -> DataFrame:
    """The seven fields with the file's base name and the start of the split each row came from."""
    return raw.select(*TRANSACTION_FILE_COLUMNS,
                      F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_block_start").alias("_block"))


def read_transaction_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Transaction lines: the seven fields as text, ``file_name`` and ``line_no``."""
    raw = csv_options(spark.read).csv(list(paths) if not isinstance(paths, str) else paths)
    return number_lines(with_file_position(raw))


def number_lines(positioned: DataFrame) -> DataFrame:
    """Adds ``line_no`` to rows carrying ``file_name`` and ``_block`` (see ``with_file_position``)."""
    rows = positioned.withColumn("_row", F.monotonically_increasing_id())
    splits = rows.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (rows.join(F.broadcast(splits), ["file_name", "_block"], "inner")
            .select(*TRANSACTION_FILE_COLUMNS, "file_name",
                    (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no")))
