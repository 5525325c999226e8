"""Typing the raw rows of the three file feeds, and quarantining what cannot be loaded.

Each feed row is classified once: the first failing check becomes its ``reason`` and a row without
a reason is valid. The valid rows and the rejects are two filters of the same projection, so every
input row lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.functions import (
    day_start,
    file_date,
    is_blank,
    parse_amount,
    parse_listing_date,
    parse_timestamp,
)


def _parsed_once(rows: DataFrame, **parsed) -> DataFrame:
    """``rows`` with the ``parsed`` columns, each evaluated once per row.

    The values come out of a one-element ``inline``: a filter on them cannot be pushed below the
    generator, so the parsers are not evaluated a second time inside the pushed-down filter.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in parsed.items()])
    return rows.select("*", F.inline(F.array(packed)))


def classify_transaction_lines(lines: DataFrame) -> DataFrame:
    """Transaction lines (all text) with their typed values and the first failing check.

    Checks, in order: ``bad_file_date``, ``no_id``, ``bad_time``, ``bad_amount``.
    """
    typed = _parsed_once(lines, file_date=file_date("file_name"),
                         _ts=parse_timestamp("trans_date"), amt=parse_amount("amount"))
    reason = (F.when(F.col("file_date").isNull(), "bad_file_date")
              .when(is_blank("trans_id"), "no_id")
              .when(F.col("_ts").isNull(), "bad_time")
              .when(F.col("amt").isNull(), "bad_amount"))
    return typed.withColumn("reason", reason)


def valid_transactions(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "file_date", "trans_id",
        F.col("_ts").alias("trans_date"), "amt",
        "card_num", "oper_type", "oper_result", "terminal",
    )


def transaction_rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "trans_id", "trans_date", "amount", "reason",
    )


def classify_blacklist_rows(rows: DataFrame) -> DataFrame:
    """Blacklist rows with the listing date parsed; checks ``bad_file_date``, ``no_passport``, ``bad_date``."""
    typed = _parsed_once(rows, file_date=file_date("file_name"),
                         _entry=parse_listing_date("entry_dt"))
    reason = (F.when(F.col("file_date").isNull(), "bad_file_date")
              .when(is_blank("passport_num"), "no_passport")
              .when(F.col("_entry").isNull(), "bad_date"))
    return typed.withColumn("reason", reason)


def valid_blacklist(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "file_name", "row_no", "file_date", "passport_num", F.col("_entry").alias("entry_dt"),
    )


def blacklist_rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "row_no", "entry_dt", "passport_num", "reason",
    )


def classify_terminal_rows(rows: DataFrame) -> DataFrame:
    """Terminal snapshot rows dated from their file name, with ``bad_file_date``, ``no_id`` or ``duplicate``.

    All files of one date form that date's full snapshot. When a terminal is listed more than once
    for a date, the row of the greatest file name, then row number, is kept.
    """
    dated = rows.withColumn("snapshot_date", file_date("file_name"))
    usable = dated.where(F.col("snapshot_date").isNotNull() & ~is_blank("terminal_id"))
    latest = Window.partitionBy("terminal_id", "snapshot_date").orderBy(
        F.col("file_name").desc(), F.col("row_no").desc())
    ranked = usable.withColumn("_rank", F.row_number().over(latest))
    unusable = dated.where(F.col("snapshot_date").isNull() | is_blank("terminal_id")) \
        .withColumn("_rank", F.lit(None).cast("int"))
    both = ranked.unionByName(unusable)
    reason = (F.when(F.col("snapshot_date").isNull(), "bad_file_date")
              .when(is_blank("terminal_id"), "no_id")
              .when(F.col("_rank") > 1, "duplicate"))
    return both.withColumn("reason", reason)


def latest_terminals(rows: DataFrame) -> DataFrame:
    """The staged rows of ``classify_terminal_rows``, for callers without use for the others.

    Tasks drop rows that a later one replaces before the shuffle. Copies of a row count once.
    """
    dated = _parsed_once(rows, snapshot_date=file_date("file_name"))
    latest = Window.partitionBy("terminal_id", "snapshot_date").orderBy(F.desc("file_name"), F.desc("row_no"))
    usable = dated.where(F.col("snapshot_date").isNotNull() & ~is_blank("terminal_id"))
    kept = usable.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1)
    return staged_terminals(kept.withColumn("reason", F.lit(None).cast("string")))


def staged_terminals(classified: DataFrame) -> DataFrame:
    """One row per terminal and snapshot date, stamped with the snapshot's midnight as ``update_dt``."""
    return classified.where(F.col("reason").isNull()).select(
        "terminal_id", day_start("snapshot_date").alias("update_dt"),
        "terminal_type", "terminal_city", "terminal_address", "file_name", "row_no",
    )


def terminal_rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "row_no", "terminal_id", "reason")


def snapshot_calendar(rows: DataFrame) -> DataFrame:
    """Every date that has at least one terminal file: the full snapshots to apply, as ``snapshot_ts``.

    A date whose file held only empty rows is still a (empty) snapshot; a date without any file is
    absent, so it deletes nothing.
    """
    return (rows.select(file_date("file_name").alias("d")).where(F.col("d").isNotNull())
            .distinct().select(day_start("d").alias("snapshot_ts")))
