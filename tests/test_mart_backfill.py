"""Replacing days of the fraud mart, on made-up report rows."""

import datetime as dt

from bankwatch.plans import pipeline


def event(day, name):
    return (dt.datetime(2026, 1, day, 12), "1", name, None, "expired_passport", dt.datetime(2026, 2, 1))


def test_a_backfill_replaces_its_days_and_no_others(spark, scratch):
    wh = pipeline.Warehouse(spark, scratch)
    report = lambda *rows: spark.createDataFrame(rows, pipeline.REPORT_SCHEMA)
    names = lambda: sorted(r.fio for r in wh.mart().collect())
    pipeline._write_mart(wh, report(event(1, "a"), event(2, "b"), event(3, "c"), event(4, "d")), pipeline._new_run_id())
    days = dt.date(2026, 1, 2), dt.date(2026, 1, 3)
    for _ in range(2):
        pipeline.replace_days(wh, report(event(2, "new"), event(2, "new")), *days)
        assert names() == ["a", "d", "new", "new"]
    # A backfill that stopped before its last write does not count; a later daily report does.
    pipeline._write_mart(wh, report(event(3, "lost")), pipeline._new_run_id(), backfill=True)
    pipeline._write_mart(wh, report(event(3, "late")), pipeline._new_run_id())
    assert names() == ["a", "d", "late", "new", "new"]
