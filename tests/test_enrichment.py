"""Enrichment and its leftovers on small made-up rows: padded cards, version edges, tombstones, broken links."""

import datetime as dt

import pytest

from bankwatch.operators.enrich import card_profiles, enrich_as_of, orphan_reasons
from bankwatch.streaming.alerts import current_alerts

D = dt.datetime
EARLY, EDGE, END = D(2026, 1, 1), D(2026, 2, 1), D(2999, 12, 31, 23, 59, 59)


@pytest.fixture(scope="module")
def tables(spark):
    def cards(*rows):
        return spark.createDataFrame([(c, a, EARLY, None) for c, a in rows],
                                     "card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz")

    return {
        "cards": cards(("1  ", "a"), ("2", "gone"), ("3", "orphan"), ("4", None)),
        "accounts": spark.createDataFrame([("a", END, "c"), ("orphan", END, "nobody")],
                                          "account string, valid_to timestamp_ntz, client string"),
        "clients": spark.createDataFrame(
            [("c", "Last", "First", None, "p", None, "+0")],
            "client_id string, last_name string, first_name string, patronymic string, passport_num string, "
            "passport_valid_to timestamp_ntz, phone string"),
        "terminals": spark.createDataFrame(
            [("T", "Old", EARLY, EDGE - dt.timedelta(seconds=1), "N"), ("T", "New", EDGE, END, "N"),
             ("X", "Shut", EARLY, EDGE - dt.timedelta(seconds=1), "N"), ("X", "Shut", EDGE, END, "Y")],
            "terminal_id string, terminal_city string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"),
    }


def operations(spark, *rows):
    return spark.createDataFrame(list(rows), "trans_id string, trans_date timestamp_ntz, card_num string, terminal string")


def test_the_version_valid_at_the_operation_is_joined(spark, tables):
    fact = operations(spark, ("before", EDGE - dt.timedelta(seconds=1), "1", "T"), ("at", EDGE, "1", "T"),
                      ("deleted", EDGE, "1", "X"), ("live", EARLY, "1", "X"),
                      ("years later", D(2028, 6, 1), "1", "T"), ("far ahead", D(2900, 1, 1), "1", "T"), ("too early", D(2020, 1, 1), "1", "T"))
    profiles = card_profiles(tables["cards"], tables["accounts"], tables["clients"])
    got = {r.trans_id: r.terminal_city for r in enrich_as_of(fact, profiles, tables["terminals"]).collect()}
    assert got == {"before": "Old", "at": "New", "live": "Shut", "years later": "New", "far ahead": "New"}


def test_every_missing_link_has_its_reason(spark, tables):
    fact = operations(spark, ("fine", EDGE, "1", "T"), ("a", EDGE, "9", "T"), ("b", EDGE, "2", "T"), ("c", EDGE, "3", "T"),
                      ("d", EDGE, "1", "?"), ("e", EDGE, "1", "X"), ("f", EDGE, None, "T"), ("g", EDGE, "1", None),
                      ("h", EDGE, "4", "T"), ("i", None, "1", "T"), ("j", EDGE, "9", "?"))
    got = {r.trans_id: r.reason for r in orphan_reasons(fact, **tables).collect()}
    assert got == {"a": "unknown_card", "b": "unknown_account", "c": "unknown_client", "d": "unknown_terminal",
                   "e": "terminal_not_live", "f": "unknown_card", "g": "unknown_terminal", "h": "unknown_account",
                   "i": "terminal_not_live", "j": "unknown_card"}


def test_without_alerts_the_table_is_empty(spark, scratch):
    assert current_alerts(spark, scratch).select("trans_id", "event_type", "event_dt").collect() == []
