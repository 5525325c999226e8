"""Loading states of the source tables one by one, on made-up rows, against the history of all states at once."""

import datetime as dt
import random

import pytest
from bankwatch.plans import pipeline

STATE = "snapshot_at timestamp_ntz, card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz"


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


@pytest.fixture(scope="module")
def states(spark):
    """Cards that change, vanish and return at random; some change without a new change time, some after the load."""
    rng, rows, held = random.Random(8), [], {}
    for load in (5, 10, 15, 20):
        for card in [f"c{i} " for i in range(40)]:
            if rng.random() < 0.25:
                held.pop(card, None)
            elif card not in held or rng.random() < 0.4:
                changed = rng.choice([at(load - 2), at(load - 1, 7), at(load, 1), at(1), None])
                held[card] = (rng.choice(["1", "2", None]), at(1), changed)
        rows += [(at(load), card, *values) for card, values in held.items()]
    return spark.createDataFrame(rows + rows[:5], STATE).cache()


def loaded(spark, warehouse, states, days):
    for day in days:
        state = states.where(states.snapshot_at == at(day))
        pipeline.load_source_states(spark, warehouse, pipeline.Sources(state, None, None, read_at=at(day)))
    return pipeline.Warehouse(spark, warehouse)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_load_rewrites_only_changed_buckets(spark, scratch):
    def state(day, accounts):
        return spark.createDataFrame([(at(day), f"c{i}", a, at(1), at(day - 1) if a == "new" else None) for i, a in enumerate(accounts)], STATE)

    first, second = state(5, ["old"] * 60), state(10, ["new"] + ["old"] * 59)
    wh = loaded(spark, scratch, first.union(second), (5, 10))
    loads = [load_id for load_id, _ in wh.digests()["cards"].values()]
    assert loads.count(max(loads)) == 1 and len(loads) == pipeline.SOURCE_BUCKETS
    assert wh.history("cards").count() == 61


def test_a_report_before_the_first_terminal_file_is_empty(spark, scratch):
    line = ("1", "2026-01-05 10:00:00", "5,00", "c", "PAYMENT", "SUCCESS", "t", "transactions_05012026_1.txt", 1)
    lines = spark.createDataFrame([line], "trans_id string, trans_date string, amount string, card_num string, oper_type string, oper_result string, "
                                  "terminal string, file_name string, line_no bigint")
    none = spark.createDataFrame([], "file_name string, row_no bigint, terminal_id string, terminal_type string, terminal_city string, "
                                 "terminal_address string, entry_dt string, passport_num string")
    batch = pipeline.FeedBatch(lines, none, none)
    pipeline.load_pending(spark, scratch, batch)
    assert pipeline.append_report(spark, scratch, at(6)).count() == 0
    wh = pipeline.Warehouse(spark, scratch)
    assert wh.fact("transactions").count() == 1
    assert [(r.file_name, r.rows_read, r.rows_added) for r in wh.ledger().collect()] == [("transactions_05012026_1.txt", 1, 1)]
