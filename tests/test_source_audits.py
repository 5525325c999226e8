"""Operations held against made-up histories of a few cards, accounts and clients."""

import datetime as dt

from bankwatch.operators.source_audits import hidden_by_renewal, operations_after_deletion

END = dt.datetime(9999, 12, 31)
VALID = "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"


def day(n):
    return dt.datetime(2026, 1, n)


def before(n):
    return day(n) - dt.timedelta(seconds=1)


def test_the_first_tombstone_on_the_way_from_card_to_client_is_reported(spark):
    cards = spark.createDataFrame([
        ("1  ", "A", day(1), before(10), "N"), ("1  ", "A", day(10), END, "Y"),
        ("2", "A", day(1), before(10), "N"), ("2", "A", day(10), END, "Y"), ("2 ", "B", day(5), END, "N"),
        ("3", "B", day(1), END, "N"), ("4", None, day(1), END, "N"), ("5", "C", day(1), END, "N"),
    ], f"card_num string, account string, {VALID}")
    accounts = spark.createDataFrame([
        ("A", day(9), "X", day(1), END, "N"), ("B", None, "X", day(1), before(20), "N"), ("B", None, "X", day(20), END, "Y"),
        ("C", None, "Y", day(1), END, "N")], f"account string, valid_to timestamp_ntz, client string, {VALID}")
    clients = spark.createDataFrame([("X", day(1), END, "N"), ("Y", day(1), before(3), "N"), ("Y", day(3), before(6), "Y"),
                                     ("Y", day(6), END, "N")], f"client_id string, {VALID}")
    fact = spark.createDataFrame(
        [(f"{card}-{n}", day(n), card, None, "REJECT") for card in ("1", "2", "3", "4", "5", "6", None) for n in (4, 12, 25)],
        "trans_id string, trans_date timestamp_ntz, card_num string, amt decimal(10,2), oper_result string")
    got = {(r.trans_id, r.deleted_entity, r.source_key, r.deleted_at)
           for r in operations_after_deletion(fact, cards, accounts, clients).collect()}
    assert got == {("1-12", "card", "1  ", day(10)), ("1-25", "card", "1  ", day(10)),
                   ("2-25", "account", "B", day(20)),  # the live copy of the card comes before its tombstone
                   ("3-25", "account", "B", day(20)), ("5-4", "client", "Y", day(3))}


def test_a_renewal_hides_an_operation_made_after_the_old_expiry(spark):
    accounts = spark.createDataFrame([("A", day(5), day(1), before(10), "N"), ("A", None, day(10), END, "N"),
                                      ("B", day(5), day(1), END, "N")], f"account string, valid_to timestamp_ntz, {VALID}")
    clients = spark.createDataFrame([("X", day(6), day(1), before(9), "N"), ("X", day(28), day(9), END, "N")],
                                    f"client_id string, passport_valid_to timestamp_ntz, {VALID}")
    operations = spark.createDataFrame(
        [("a", day(5), "X", "A", None, day(28)), ("b", day(7), "X", "A", None, day(28)), ("c", day(12), "X", "A", None, day(28)),
         ("d", day(7), None, "B", day(5), None)],
        "trans_id string, trans_date timestamp_ntz, client_id string, account string, valid_to timestamp_ntz, passport_valid_to timestamp_ntz")
    got = {(r.trans_id, r.event_type, r.expiry_then, r.expiry_now) for r in hidden_by_renewal(operations, accounts, clients).collect()}
    assert got == {("b", "expired_contract", day(5), None), ("b", "expired_passport", day(6), day(28))}
