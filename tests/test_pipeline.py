"""The daily pipeline, run one load date at a time, agrees with the one-plan jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bankwatch.functions import file_date
from bankwatch.plans import dimensions, feeds, pipeline, terminals
from compare import data_root, norm


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


def dated_files(batch):
    names = (batch.txn_lines.select("file_name").unionByName(batch.terminal_rows.select("file_name"))
             .unionByName(batch.blacklist_rows.select("file_name")).distinct())
    return names.withColumn("file_date", file_date("file_name"))


def test_day_by_day_load_and_report_match_one_plan_jobs(spark, root, scratch):
    batch = pipeline.FeedBatch.from_tables(spark, root)
    sources = pipeline.Sources.from_tables(spark, root)
    files = dated_files(batch).cache()
    dates = sorted(r[0] for r in pipeline.load_dates(batch).collect())
    marks_by_date = {}
    for i, day in enumerate(dates):
        upto = files.where(F.col("file_date") <= F.lit(day))
        if i == len(dates) - 1:
            upto = files.where((F.col("file_date") <= F.lit(day)) | F.col("file_date").isNull())
        control = pipeline.load_pending(spark, scratch, batch.restricted(upto), sources)
        marks_by_date[day] = {r["table_name"]: r["last_update_dt"] for r in control.collect()}
        run_ts = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(10, 5))
        pipeline.append_report(spark, scratch, run_ts)

    wh = pipeline.Warehouse(spark, scratch)
    assert rows(wh.fact("transactions").select(*feeds.FACT_COLUMNS)) == \
        rows(feeds.load_transactions_fact(spark, root))
    assert rows(wh.fact("passport_blacklist").select("passport_num", "entry_dt")) == \
        rows(feeds.load_blacklist_fact(spark, root))
    assert rows(wh.history("terminals").select(*terminals.HISTORY_COLUMNS)) == \
        rows(terminals.terminals_history(spark, root))
    assert rows(wh.history("cards").select(*dimensions.cards_history(spark, root).columns)) == \
        rows(dimensions.cards_history(spark, root))
    assert rows(wh.history("clients").select(*dimensions.clients_history(spark, root).columns)) == \
        rows(dimensions.clients_history(spark, root))

    expected_marks = {}
    for r in pipeline.advance_watermarks(spark, root).collect():
        expected_marks.setdefault(r["load_date"], {})[r["table_name"]] = r["last_update_dt"]
    assert marks_by_date == expected_marks

    assert rows(wh.mart()) == rows(pipeline.incremental_report(spark, root))
    assert wh.report_mark() == pipeline.report_watermark(spark, root).first()["last_update_dt"]

    # Loading and reporting again adds nothing.
    pipeline.load_pending(spark, scratch, batch, sources)
    appended = pipeline.append_report(spark, scratch, dt.datetime(2026, 3, 17, 10, 5))
    assert appended.count() == 0
    assert wh.fact("transactions").count() == feeds.load_transactions_fact(spark, root).count()


class Boom(RuntimeError):
    pass


class FailingSources(pipeline.Sources):
    """Sources that fail when the clients table is read, after facts and terminals are written."""

    def of(self, name):
        if name == "clients":
            raise Boom("source unavailable")
        return super().of(name)


def test_retry_after_failure_adds_and_loses_nothing(spark, root, scratch):
    batch = pipeline.FeedBatch.from_tables(spark, root)
    sources = pipeline.Sources.from_tables(spark, root)
    failing = FailingSources(sources.cards, sources.accounts, sources.clients)
    with pytest.raises(Boom):
        pipeline.load_pending(spark, scratch, batch, failing)
    wh = pipeline.Warehouse(spark, scratch)
    assert wh.committed() == []
    assert wh.history("terminals") is None
    assert wh.fact("transactions") is None and wh.fact("passport_blacklist") is None
    assert pipeline.append_report(spark, scratch, dt.datetime(2026, 3, 17, 10, 5)).count() == 0
    control = pipeline.load_pending(spark, scratch, batch, sources)
    assert rows(control) == rows(pipeline.daily_increment(spark, root))
    assert rows(wh.fact("transactions").select(*feeds.FACT_COLUMNS)) == \
        rows(feeds.load_transactions_fact(spark, root))
    assert rows(wh.history("terminals").select(*terminals.HISTORY_COLUMNS)) == \
        rows(terminals.terminals_history(spark, root))
    assert rows(wh.rejects("transactions")) == rows(feeds.transaction_rejects(spark, root))
