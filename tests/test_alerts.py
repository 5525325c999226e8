"""Alerts after several loads of made-up operations, listings and terminal versions, against evaluating all days again."""

import datetime as dt

from bankwatch.plans import pipeline
from bankwatch.schemas import OPEN_END, TERMINALS, history_schema

FACT = ("trans_id string, trans_date timestamp_ntz, amt decimal(10,2), card_num string, oper_type string, oper_result string, "
        "terminal string, file_name string")
CARD = "card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz"
ACCOUNT = "account string, valid_to timestamp_ntz, client string, create_dt timestamp_ntz, update_dt timestamp_ntz"
CLIENT = ("client_id string, last_name string, first_name string, patronymic string, date_of_birth timestamp_ntz, passport_num string, "
          "passport_valid_to timestamp_ntz, phone string, create_dt timestamp_ntz, update_dt timestamp_ntz")


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 1, day, hour, minute)


def operation(name, time, card, terminal):
    return name, time, None, card, "PAYMENT", "SUCCESS", terminal, "f"


def version(terminal, city, start, end=OPEN_END):
    return {"terminal_id": terminal, "terminal_city": city, "effective_from": start, "effective_to": end, "deleted_flg": "N"}


def sources(spark, contract_end):
    created, changed = at(1), at(9) if contract_end else None
    return pipeline.Sources(
        spark.createDataFrame([("c1", "a1", created, None), ("c2", "a2", created, None)], CARD),
        spark.createDataFrame([("a1", contract_end, "k1", created, changed), ("a2", None, "k2", created, None)], ACCOUNT),
        spark.createDataFrame([(k, k, None, None, None, f"p {k}", None, None, created, None) for k in ("k1", "k2")], CLIENT), read_at=at(10))


def load(spark, warehouse, operations=(), listed=(), versions=(), source=None):
    wh = pipeline.Warehouse(spark, warehouse)
    load_id, marks = pipeline._new_load_id(wh), wh.marks()
    pipeline._append_fact(wh, "transactions", spark.createDataFrame(list(operations), FACT), "trans_id", load_id, partition="day")
    pipeline._append_fact(wh, "passport_blacklist", spark.createDataFrame(list(listed), "passport_num string, entry_dt timestamp_ntz, file_name string"),
                          "passport_num", load_id)
    if versions:
        schema = spark.createDataFrame([], history_schema(TERMINALS)).schema
        rows = [tuple(v.get(name) for name in schema.names) for v in versions]
        pipeline._write_history(wh, "terminals", spark.createDataFrame(rows, schema), load_id)
    if source:
        marks |= pipeline.load_sources(wh, source, marks, load_id)
    pipeline._commit(wh, marks, load_id)


def test_a_warehouse_kept_as_it_is_hides_later_loads(spark, scratch):
    load(spark, scratch, [operation("1", at(1), "c1", "t1")])
    kept = pipeline.Warehouse(spark, scratch).as_now()
    load(spark, scratch, [operation("2", at(2), "c1", "t1")])
    assert [r["trans_id"] for r in kept.fact("transactions").collect()] == ["1"]
    assert pipeline.Warehouse(spark, scratch).fact("transactions").count() == 2
