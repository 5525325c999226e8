"""Fraud alerts raised as transaction files land.

Every micro-batch first logs its deliveries (see ``ingest``). It then re-evaluates, in full,
each calendar day the batch touched: the days of its own operations, and the other days on which
earlier deliveries of them lay. Rules only look within a day, so no other day can change. The
alerts of those days are written as a new version of each day; readers take, per day, the latest
version, so a late line can add an alert or withdraw one, and the final alerts equal the per-day
backfill report. A replayed batch writes the same version again, and readers drop the repeated rows.

An evaluation reads the deliveries of its days only. Of several deliveries of an operation one counts, and they
may lie on different days, so such operations are listed, and all their deliveries are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankwatch.operators import enrich
from bankwatch.plans import feeds, fraud
from bankwatch.streaming.ingest import ANY_AGE, _append, _read, _start, ingest_transaction_batch, transaction_stream

ALERT_COLUMNS = ("trans_id", "event_type", "event_dt", "card_num", "passport_num", "fio", "phone")
ALERT_SCHEMA = ("day date, trans_id string, event_type string, event_dt timestamp_ntz, card_num string, "
                "passport_num string, fio string, phone string")


@dataclass
class AlertInputs:
    """What alerts read beside the operations, as written tables that every batch and restart shares."""

    profiles: DataFrame   # card profiles, each with a number ``profile``
    holders: DataFrame    # the holder's texts by that number
    terminals: DataFrame  # terminal history

    @classmethod
    def of(cls, tables: fraud.ReportInputs) -> "AlertInputs":
        """From the warehouse tables as loaded; their ``fact`` is ignored."""
        with ThreadPoolExecutor(2) as pool:  # neither table fills a cluster
            terminals = pool.submit(fraud.written, tables.terminals)
            profiles, holders = fraud.numbered(fraud.with_due_day(tables.profiles()))
            return cls(profiles, holders, terminals.result())


def touched_days(spark: SparkSession, store: str, batch_id: int) -> list:
    """Days whose alerts may change because of a logged batch; lists its operations with more than one delivery."""
    log = _read(spark, f"{store}/transaction_deliveries")
    if log is None:
        return []
    deliveries = log.select("trans_id", F.to_date("trans_date").alias("day"), "batch_id")
    new = deliveries.where(F.col("batch_id") == batch_id).drop("batch_id")
    before = deliveries.where(F.col("batch_id") < batch_id).drop("batch_id")
    twice = new.groupBy("trans_id").agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("day")).where("n > 1").drop("n")
    _append(before.join(new, "trans_id", "left_semi").unionByName(twice), f"{store}/repeated_operations", batch_id)
    days = new.select("day").union(_repeated(spark, store).where(F.col("batch_id") == batch_id).select("day"))
    # One value per calendar day: a bounded list.
    return [r["day"] for r in days.distinct().collect()]


def _repeated(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema("trans_id string, day date, batch_id int").parquet(f"{store}/repeated_operations")


def operations_of(spark: SparkSession, store: str, days: list) -> DataFrame:
    """The ingested operations of some days, each as first delivered.

    Only those with more than one delivery are grouped to find the first.
    """
    log = _read(spark, f"{store}/transaction_deliveries")
    repeated = _repeated(spark, store).select("trans_id")
    on_days = F.to_date("trans_date").isin(days)
    once = log.where(on_days).join(repeated, "trans_id", "left_anti").select(*feeds.FACT_COLUMNS)
    return once.unionByName(feeds.transactions_fact_from(log.join(repeated, "trans_id", "left_semi")).where(on_days))


def evaluate(reference: AlertInputs, operations: DataFrame, rules: Sequence[str] | None = None) -> DataFrame:
    """The alerts of whole days of operations, by the rules given or by all."""
    ops = enrich.enrich_as_of(operations, reference.profiles, reference.terminals).select(*fraud.RULE_COLUMNS)
    events = fraud.rule_events(fraud.written(ops), labels=rules).join(reference.holders, "profile")
    return events.select(*ALERT_COLUMNS[:2], F.col("trans_date").alias("event_dt"), *ALERT_COLUMNS[3:], "day")


def start_fraud_alerts(spark: SparkSession, folder: str, store: str, checkpoint: str,
                       reference: AlertInputs, max_files_per_trigger: int | None = None,
                       available_now: bool = True, max_file_age: str = ANY_AGE,
                       rules: Sequence[str] | None = None) -> StreamingQuery:
    """Stream transaction files and keep the alerts of every affected day current, by the rules given or by all."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_transaction_batch(batch, batch_id, store).unpersist()
        session = batch.sparkSession
        days = touched_days(session, store, batch_id)
        if not days:
            return
        _append(evaluate(reference, operations_of(session, store, days), rules), f"{store}/alerts", batch_id)
        versions = session.createDataFrame([(d,) for d in days], "day date")
        _append(versions, f"{store}/alert_days", batch_id)

    return _start(transaction_stream(spark, folder, max_files_per_trigger, max_file_age), handle, checkpoint,
                  available_now)


def current_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Per day, the alerts of the latest evaluation of that day; an empty table while there are none."""
    alerts = _read(spark, f"{store}/alerts")
    days = _read(spark, f"{store}/alert_days")
    if days is None or alerts is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    latest = days.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return alerts.join(latest, ["day", "batch_id"], "inner").drop("batch_id").dropDuplicates(
        ["trans_id", "event_type"])
