"""Alerts of streamed transaction files, on made-up operations."""

import datetime as dt
import os

from bankwatch.plans import fraud
from bankwatch.schemas import CITY_CHANGE, OPEN_END
from bankwatch.streaming import alerts
from test_alerts import at, sources

HEADER = "trans_id;trans_date;amount;card_num;oper_type;oper_result;terminal\n"


def tables(spark):
    source = sources(spark, at(1))  # the contract of c1 has ended, so its first operation of each day is an alert
    terminals = [(name, city, at(1), OPEN_END, "N") for name, city in (("t1", "A"), ("t2", "B"))]
    return fraud.ReportInputs(None, spark.createDataFrame(terminals, "terminal_id string, terminal_city string, effective_from timestamp_ntz, "
                                                                     "effective_to timestamp_ntz, deleted_flg string"),
                              source.cards, source.accounts, source.clients, spark.createDataFrame([], "passport_num string, entry_dt timestamp_ntz"))


def land(folder, name, *operations):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(HEADER + "".join(f"{i};{time};5;c1;PAYMENT;SUCCESS;{terminal}\n" for i, time, terminal in operations))


def test_a_batch_works_out_only_its_operations_and_rules(spark, scratch, monkeypatch):
    landing, store, checkpoint = (os.path.join(scratch, name) for name in ("landing", "store", "checkpoint"))
    os.mkdir(landing)
    reference, written = alerts.AlertInputs.of(tables(spark)), []
    monkeypatch.setattr(fraud, "written", lambda rows, write=fraud.written: written.append(sorted(rows.columns)) or write(rows))

    def found():
        alerts.start_fraud_alerts(spark, landing, store, checkpoint, reference, rules=[CITY_CHANGE]).awaitTermination()
        return sorted((r.trans_id, r.event_dt, r.event_type) for r in alerts.current_alerts(spark, store).collect())

    land(landing, "transactions_05012026.txt", ("a", "2026-01-03 10:00:00", "t1"), ("b", "2026-01-03 10:10:00", "t2"),
         ("c", "2026-01-02 10:00:00", "t1"), ("d", "2026-01-02 10:05:00", "t2"))
    assert found() == [("a", dt.datetime(2026, 1, 3, 10), CITY_CHANGE), ("c", dt.datetime(2026, 1, 2, 10), CITY_CHANGE)]

    # An earlier-dated file gives b another day, where it comes between the operations there.
    land(landing, "transactions_04012026.txt", ("b", "2026-01-02 10:02:00", "t1"))
    assert found() == [("b", dt.datetime(2026, 1, 2, 10, 2), CITY_CHANGE)]

    # A later-dated one does not count, but its day is evaluated again.
    land(landing, "transactions_06012026.txt", ("b", "2026-01-03 10:10:00", "t2"))
    assert found() == [("b", dt.datetime(2026, 1, 2, 10, 2), CITY_CHANGE)]
    # Only operations delivered again are grouped to find their first delivery, also where one batch has both.
    day = alerts.operations_of(spark, store, [dt.date(2026, 1, 2), dt.date(2026, 1, 3)])
    assert "Join LeftAnti" in day._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.trans_id for r in day.collect()) == ["a", "b", "c", "d"]
    assert written == [sorted(fraud.RULE_COLUMNS)] * 3  # the operations of each batch; card holders and terminals only once, before


def test_an_operation_delivered_twice_in_one_batch_keeps_its_first_day(spark, scratch):
    landing, store, checkpoint = (os.path.join(scratch, name) for name in ("landing", "store", "checkpoint"))
    os.mkdir(landing)
    reference = alerts.AlertInputs.of(tables(spark))

    def found():
        alerts.start_fraud_alerts(spark, landing, store, checkpoint, reference, rules=[CITY_CHANGE]).awaitTermination()
        return sorted((r.trans_id, r.event_dt) for r in alerts.current_alerts(spark, store).collect())

    land(landing, "transactions_04012026.txt", ("b", "2026-01-02 10:02:00", "t1"))
    land(landing, "transactions_05012026.txt", ("b", "2026-01-03 10:10:00", "t2"), ("c", "2026-01-02 10:05:00", "t2"))
    assert found() == [("b", dt.datetime(2026, 1, 2, 10, 2))]
    # The next batch touches only the day on which b does not count.
    land(landing, "transactions_06012026.txt", ("a", "2026-01-03 10:00:00", "t1"))
    assert found() == [("b", dt.datetime(2026, 1, 2, 10, 2))]
