"""Edge cases of the parsers, the history operator and the fraud rules, on small made-up rows."""

import contextlib
import datetime as dt
import io
import os
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bankwatch.functions import (
    file_date,
    full_name,
    parse_amount,
    parse_listing_date,
    parse_timestamp,
    ts_lit,
)
from bankwatch.operators import blacklist, fraud, sequences
from bankwatch.operators.history import apply_changes, history_violations
from bankwatch.plans import fraud as fraud_plans
from bankwatch.plans import pipeline
from bankwatch.schemas import OPEN_END
from compare import data_root

D = dt.datetime


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_parse_timestamp_accepts_two_shapes_of_real_times(spark):
    cases = {
        "2026-02-15 10:00:00": D(2026, 2, 15, 10, 0, 0),
        "15.02.2026 23:59:59": D(2026, 2, 15, 23, 59, 59),
        "2026-02-30 10:00:00": None,    # no such day
        "2026-02-15 24:00:00": None,
        "2026-2-15 10:00:00": None,     # one-digit month
        " 2026-02-15 10:00:00": None,   # a blank anywhere
        "2026-02-15 10:00:00\n": None,
        "2026-02-15T10:00:00": None,
        "02/15/2026 10:00:00": None,
        None: None,
    }
    got = one_column(spark, list(cases)).select("v", parse_timestamp("v").alias("t")).collect()
    assert {r["v"]: r["t"] for r in got} == cases


def test_parse_amount_reads_the_separator_as_a_decimal_point(spark):
    cases = {"1046,40": Decimal("1046.40"), "1046.4": Decimal("1046.40"), "500": Decimal("500.00"),
             "12345678,99": Decimal("12345678.99"), "123456789,00": None, "1.046,40": None,
             "12 500,00": None, "n/a": None, "-": None, "": None, "-5,00": None, "1,234": None,
             None: None}
    got = one_column(spark, list(cases)).select("v", parse_amount("v").alias("a")).collect()
    assert {r["v"]: r["a"] for r in got} == cases


def test_file_date_uses_the_first_digit_run_of_the_name(spark):
    cases = {"transactions_15022026_0001.txt": dt.date(2026, 2, 15),
             "terminals_01032026_0000.xlsx": dt.date(2026, 3, 1),
             "transactions_30022026_0000.txt": None, "transactions_.txt": None,
             "transactions_2026_01.txt": None, "x1502202601.txt": None}
    got = one_column(spark, list(cases)).select("v", file_date("v").alias("d")).collect()
    assert {r["v"]: r["d"] for r in got} == cases


def test_listing_dates_in_three_forms(spark):
    cases = {"2026-02-03": D(2026, 2, 3), "03.02.2026": D(2026, 2, 3), "46056": D(2026, 2, 3),
             "02/03/2026": None, "4605": None, "2026-02-30": None, None: None}
    got = one_column(spark, list(cases)).select("v", parse_listing_date("v").alias("d")).collect()
    assert {r["v"]: r["d"] for r in got} == cases


def test_full_name_keeps_the_blank_of_a_missing_part(spark):
    df = spark.createDataFrame([("A", "B", None), (None, None, None), ("A", None, "C")],
                               "last_name string, first_name string, patronymic string")
    assert [r[0] for r in df.select(full_name()).collect()] == ["A B ", "  ", "A  C"]


def test_time_literals_do_not_shift(spark):
    row = spark.range(1).select(ts_lit(D(1, 1, 1)).alias("a"), ts_lit(OPEN_END).alias("b")).first()
    assert row["a"] == D(1, 1, 1) and row["b"] == OPEN_END


# ---- History --------------------------------------------------------------------------------

KEYS, TRACKED = ["k"], ["a"]


def snapshot_rows(spark, rows):
    return spark.createDataFrame(rows, "k string, a string, update_dt timestamp_ntz")


def calendar_of(spark, days):
    return spark.createDataFrame([(d,) for d in days], "snapshot_ts timestamp_ntz")


def simulate(snapshots: dict, revive: bool = True):
    """Brute force: apply full snapshots one date after another, as the rules are worded."""
    versions, state = [], {}
    for day in sorted(snapshots):
        present = snapshots[day]
        for key in sorted(set(state) | set(present)):
            cur = state.get(key)
            if key in present:
                attrs = present[key]
                if cur is None:
                    state[key] = {"from": day, "a": attrs, "flg": "N"}
                elif cur["flg"] == "Y":
                    if revive:
                        versions.append((key, cur["a"], cur["from"], day - dt.timedelta(seconds=1), "Y"))
                        state[key] = {"from": day, "a": attrs, "flg": "N"}
                elif cur["a"] != attrs:
                    versions.append((key, cur["a"], cur["from"], day - dt.timedelta(seconds=1), "N"))
                    state[key] = {"from": day, "a": attrs, "flg": "N"}
            elif cur is not None and cur["flg"] == "N":
                versions.append((key, cur["a"], cur["from"], day - dt.timedelta(seconds=1), "N"))
                state[key] = {"from": day, "a": cur["a"], "flg": "Y"}
    versions += [(k, s["a"], s["from"], OPEN_END, s["flg"]) for k, s in state.items()]
    return sorted(versions, key=repr)


def as_rows(df):
    return sorted((tuple(r) for r in df.select("k", "a", "effective_from", "effective_to",
                                                "deleted_flg").collect()), key=repr)


def test_history_deletes_revives_and_ignores_days_without_files(spark):
    d1, d2, d3 = D(2024, 1, 28), D(2024, 1, 29), D(2024, 1, 30)
    rows = [("same", "x", d1), ("same", "x", d2), ("same", "x", d3),
            ("moved", "x", d1), ("moved", "MOVED", d2), ("moved", "MOVED", d3),
            ("nulled", "x", d1), ("nulled", None, d2), ("nulled", None, d3),
            ("back", "x", d1), ("back", "x", d3)]
    snaps = {d: {k: a for k, a, day in rows if day == d} for d in (d1, d2, d3)}
    update = apply_changes(snapshot_rows(spark, rows), KEYS, TRACKED,
                           calendar=calendar_of(spark, [d1, d2, d3]))
    assert as_rows(update.history) == simulate(snaps)
    back = [r for r in as_rows(update.history) if r[0] == "back"]
    assert back == [("back", "x", d1, D(2024, 1, 28, 23, 59, 59), "N"),
                    ("back", "x", d2, D(2024, 1, 29, 23, 59, 59), "Y"),
                    ("back", "x", d3, OPEN_END, "N")]
    no_revive = apply_changes(snapshot_rows(spark, rows), KEYS, TRACKED,
                              calendar=calendar_of(spark, [d1, d2, d3]), revive=False)
    assert as_rows(no_revive.history) == simulate(snaps, revive=False)
    # A day with no file at all (d2 missing from the calendar) deletes nothing.
    skipped = [r for r in rows if r[2] != d2]
    update = apply_changes(snapshot_rows(spark, skipped), KEYS, TRACKED,
                           calendar=calendar_of(spark, [d1, d3]))
    assert [r for r in as_rows(update.history) if r[0] == "back"] == [("back", "x", d1, OPEN_END, "N")]
    assert history_violations(update.history, KEYS).count() == 0


snapshot_strategy = st.lists(
    st.dictionaries(st.sampled_from(["k1", "k2", "k3", "k4"]),
                    st.sampled_from(["a", "b", None]), max_size=4),
    min_size=1, max_size=5)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(snapshot_strategy, st.booleans())
def test_history_at_once_equals_one_snapshot_at_a_time(spark, snapshots, revive):
    days = [D(2026, 2, 15) + dt.timedelta(days=2 * i) for i in range(len(snapshots))]
    snaps = dict(zip(days, snapshots))
    rows = [(k, a, d) for d, present in snaps.items() for k, a in present.items()]
    at_once = apply_changes(snapshot_rows(spark, rows), KEYS, TRACKED,
                            calendar=calendar_of(spark, days), revive=revive).history
    expected = simulate(snaps, revive)
    assert as_rows(at_once) == expected
    history = None
    for d in days:
        day_rows = [r for r in rows if r[2] == d]
        history = apply_changes(snapshot_rows(spark, day_rows), KEYS, TRACKED, history=history,
                                calendar=calendar_of(spark, [d]), revive=revive).history
        history = spark.createDataFrame(history.collect(), history.schema)
    assert as_rows(history) == expected


# ---- Rules ----------------------------------------------------------------------------------

OPS_SCHEMA = ("trans_id string, trans_date timestamp_ntz, day date, card_num string, client_id string, "
              "amt decimal(10,2), oper_result string, terminal_city string, valid_to timestamp_ntz, "
              "entry_dt timestamp_ntz, passport_valid_to timestamp_ntz")


def ops(spark, rows):
    full = [(r[0], r[1], r[1].date(), *r[2:]) for r in rows]
    return spark.createDataFrame(full, OPS_SCHEMA)


def hits(spark, rows, **kw):
    seq = sequences.with_sequences(ops(spark, rows))
    out = fraud.label_events(seq, fraud.rule_hits(**kw)).select("trans_id", "event_type").collect()
    return sorted((r[0], r[1]) for r in out)


def op(tid, ts, card="c1", client="u1", amt="100", result="SUCCESS", city="A", valid_to=None,
       entry=None, passport_to=None):
    return (tid, ts, card, client, Decimal(amt), result, city, valid_to, entry, passport_to)


def test_limits_are_strict_and_null_never_expires(spark):
    t = D(2026, 3, 1, 10, 0, 0)
    rows = [op("1", t, client="u1", valid_to=t), op("2", t, client="u2", valid_to=t - dt.timedelta(seconds=1)),
            op("3", t, client="u3", passport_to=None), op("4", t, client="u4", entry=t - dt.timedelta(days=1)),
            op("5", t + dt.timedelta(hours=1), client="u2", valid_to=t - dt.timedelta(days=1))]
    assert hits(spark, rows) == [("2", "expired_contract"), ("4", "blocked_passport")]
    assert ("5", "expired_contract") in hits(spark, rows, first_only=False)


def test_city_change_needs_under_an_hour_on_the_same_card_and_day(spark):
    t = D(2026, 3, 1, 10, 0, 0)
    rows = [op("1", t, card="a", city="X"), op("2", t + dt.timedelta(minutes=59, seconds=59), card="a", city="Y"),
            op("3", t, card="b", city="X"), op("4", t + dt.timedelta(hours=1), card="b", city="Y"),
            op("5", t, card="c", city="X"), op("6", t + dt.timedelta(minutes=5), card="c", city=None),
            op("7", D(2026, 3, 1, 23, 50), card="d", city="X"), op("8", D(2026, 3, 2, 0, 10), card="d", city="Y")]
    assert hits(spark, rows) == [("1", "transactions from different cities")]


def test_amount_guessing_needs_a_fourth_operation_within_twenty_minutes(spark):
    t = D(2026, 3, 1, 10, 0, 0)
    m = dt.timedelta(minutes=1)
    chain = [op("2", t + m, amt="300", result="REJECT"), op("3", t + 2 * m, amt="200", result="REJECT"),
             op("4", t + 3 * m, amt="100")]
    assert hits(spark, chain) == []
    with_first = [op("1", t, amt="5")] + chain
    assert hits(spark, with_first) == [("4", "trying to guess the balance")]
    assert hits(spark, with_first, full_chain=True) == []
    full = [op("1", t, amt="400", result="REJECT")] + chain
    assert hits(spark, full, full_chain=True) == [("4", "trying to guess the balance")]
    slow = [op("1", t - 17 * m, amt="5")] + chain
    assert hits(spark, slow) == []


def test_one_operation_can_meet_two_rules(spark):
    t = D(2026, 3, 1, 10, 0, 0)
    rows = [op("1", t, valid_to=t - dt.timedelta(days=1), passport_to=t - dt.timedelta(days=1))]
    assert hits(spark, rows) == [("1", "expired_contract"), ("1", "expired_passport")]



def test_month_rollover_lists_what_the_next_month_first_date_drops(spark):
    d = dt.date
    rows = [("1111111111", D(2026, 2, 3), d(2026, 2, 3)),
            ("1111111111", D(2026, 2, 3), d(2026, 2, 27)),
            ("2222222222", D(2026, 2, 20), d(2026, 2, 27)),  # two batches of the last date
            ("2222222222", D(2026, 2, 21), d(2026, 2, 27)),
            ("3333 333333", D(2026, 2, 25), d(2026, 2, 27)),  # listed with a blank
            ("3333333333", D(2026, 3, 2), d(2026, 3, 2)),     # without it: another passport
            ("1111111111", D(2026, 2, 3), d(2026, 3, 2)),     # kept across the turn
            ("2222222222", D(2026, 3, 1), d(2026, 3, 5)),     # back only after the first date
            ("4444444444", D(2026, 4, 1), d(2026, 4, 1))]     # April has no following month
    listings = spark.createDataFrame(rows, "passport_num string, entry_dt timestamp_ntz, file_date date")
    got = sorted((r["month"], r["last_file_date"], r["next_file_date"], r["passport_num"], r["entry_dt"])
                 for r in blacklist.month_rollover_drops(listings).collect())
    assert got == [
        (d(2026, 2, 1), d(2026, 2, 27), d(2026, 3, 2), "2222222222", D(2026, 2, 20)),
        (d(2026, 2, 1), d(2026, 2, 27), d(2026, 3, 2), "3333 333333", D(2026, 2, 25)),
        (d(2026, 3, 1), d(2026, 3, 5), d(2026, 4, 1), "2222222222", D(2026, 3, 1)),
    ]



def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_plan_has_no_python_no_cartesian_and_a_pruned_scan(spark):
    root = os.path.join(data_root(), "sf0.001")
    plan = plan_text(fraud_plans.fraud_report_latest_day(spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The client scan reads only the columns the report needs.
    client_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "client_id" in line]
    assert client_scan and all("create_dt" not in line for line in client_scan)


def test_load_dates_read_each_file_name_once(spark):
    lines = one_column(spark, ["transactions_01032026.txt"] * 3 + ["transactions_99992026.txt"]).toDF("file_name")
    dates = pipeline.load_dates(pipeline.FeedBatch(lines, lines, lines))
    assert [r["load_date"] for r in dates.collect()] == [dt.date(2026, 3, 1)]
    plan = dates._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract" in plan and "regexp_extract" not in plan[plan.rindex("Aggregate ["):]  # below are the single rows
