"""Splitting busy cards and clients into time buckets gives exactly the one-window results."""

import os

import pytest

from bankwatch.operators import fraud as rules
from bankwatch.operators import sequences
from bankwatch.plans import fraud
from compare import data_root, diff, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("bucket_seconds", [1, 600])
def test_every_group_split_matches_the_sql(spark, root, bucket_seconds):
    con = duck(root)
    inputs = fraud.inputs_from_tables(spark, root)
    # hot_rows=0 sends every card and client through the bucketed path.
    seq = sequences.with_sequences(fraud.enriched(inputs), hot_rows=0, bucket_seconds=bucket_seconds)
    checks = {
        fraud.CARD_NEXT_OPERATION_SQL: seq.select("trans_id", "card_num", "next_trans_id",
                                                  "gap_seconds", "next_city"),
        fraud.CARD_SPAN_OF_FOUR_SQL: seq.select("trans_id", "card_num", "prev3_trans_id", "span_seconds"),
        fraud.CLIENT_DAILY_SEQUENCE_SQL: seq.select("trans_id", "client_id", "day", "seq_no"),
        fraud.FRAUD_REPORT_ALL_DAYS_SQL: rules.report_rows(rules.label_events(seq, rules.rule_hits()),
                                                           fraud.REPORT_RUN_TS),
    }
    for sql, df in checks.items():
        assert diff(df, con, sql) is None


def test_groups_are_counted_only_where_a_range_can_hold_a_busy_one(spark):
    ops = spark.range(1000).selectExpr("CASE WHEN id < 30 THEN 'busy' ELSE string(id) END AS card_num", "date'2026-03-01' AS day")
    busy = sequences.busy_groups(ops, ["day", "card_num"], 20)
    assert [r["card_num"] for r in busy.collect()] == ["busy"]
    plan = busy._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan


def test_events_carry_the_holders_texts_of_their_own_profile(spark):
    profiles = spark.createDataFrame([("c1", "p1", "A", "1"), ("c2", None, "B", "2")], "card_key string, passport_num string, fio string, phone string")
    brief, holders = fraud.numbered(profiles)
    assert brief.columns == ["card_key", "profile"]
    assert sorted(map(tuple, brief.join(holders, "profile").drop("profile").collect())) == [("c1", "p1", "A", "1"), ("c2", None, "B", "2")]


def test_client_rules_order_only_operations_from_the_due_day_on(spark):
    """Two clients, made up for the test: a contract of the first ends before the second day, nothing of the other does."""
    terms = spark.createDataFrame([("c1", "u1", "2026-03-02"), ("c2", "u1", None), ("c3", "u2", None)], "card_num string, client_id string, valid_to string")
    terms = terms.selectExpr("card_num", "client_id", *(f"CAST({c} AS TIMESTAMP_NTZ) {a}" for c, a in (("valid_to", "valid_to"), ("NULL", "entry_dt"), ("NULL", "passport_valid_to"))))
    ops = (spark.range(72).selectExpr("string(id) trans_id", "TIMESTAMP_NTZ'2026-03-01 00:30:00' + make_dt_interval(0, id) trans_date",
                                      "concat('c', 1 + id * 7 % 3) card_num", "10.0 amt", "'SUCCESS' oper_result", "string(id % 2) terminal_city")
           .selectExpr("*", "to_date(trans_date) day").join(fraud.with_due_day(terms), "card_num"))
    events = fraud.rule_events(ops)
    whole = rules.label_events(sequences.with_sequences(ops), rules.rule_hits())
    found = sorted(map(tuple, events.select("trans_id", "event_type").collect()))
    assert found == sorted(map(tuple, whole.select("trans_id", "event_type").collect()))
    assert [e for _, e in found].count("expired_contract") == 2
    assert "due_from" in events._jdf.queryExecution().optimizedPlan().toString()
