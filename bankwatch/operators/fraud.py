"""The five fraud rules, evaluated together in one projection over sequenced operations.

All comparisons are strict and a NULL never meets a condition. One operation can meet several
rules; each hit is one report row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankwatch.functions import ts_lit
from bankwatch.schemas import (
    AMOUNT_GUESSING,
    BLOCKED_PASSPORT,
    CITY_CHANGE,
    EXPIRED_CONTRACT,
    EXPIRED_PASSPORT,
    REJECT,
    REPORT_COLUMNS,
    SUCCESS,
)

CITY_CHANGE_SECONDS = 3600      # next operation in another city within this many seconds
GUESSING_SPAN_SECONDS = 1200    # four operations within this many seconds


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def declining_rejects(full_chain: bool = False) -> Column:
    """SUCCESS after two REJECTs at strictly falling amounts (three REJECTs with ``full_chain``)."""
    cond = ((F.col("oper_result") == SUCCESS) & (F.col("prev1_result") == REJECT)
            & (F.col("prev2_result") == REJECT) & (F.col("prev1_amt") > F.col("amt"))
            & (F.col("prev2_amt") > F.col("prev1_amt")))
    if full_chain:
        cond = cond & (F.col("prev3_result") == REJECT) & (F.col("prev3_amt") > F.col("prev2_amt"))
    return _true(cond)


def city_change() -> Column:
    return _true((F.col("gap_seconds") < CITY_CHANGE_SECONDS)
                 & (F.col("next_city") != F.col("terminal_city")))


def amount_guessing(full_chain: bool = False) -> Column:
    return declining_rejects(full_chain) & _true(F.col("span_seconds") < GUESSING_SPAN_SECONDS)


def rule_hits(first_only: bool = True, full_chain: bool = False) -> dict[str, Column]:
    """Label -> condition. The contract and passport rules look at the client's first operation
    of the day, as the original report does, unless ``first_only`` is False."""
    first = (F.col("seq_no") == 1) if first_only else F.lit(True)
    return {
        EXPIRED_CONTRACT: _true(first & (F.col("trans_date") > F.col("valid_to"))),
        BLOCKED_PASSPORT: _true(first & F.col("entry_dt").isNotNull()
                                & (F.col("trans_date") > F.col("entry_dt"))),
        EXPIRED_PASSPORT: _true(first & (F.col("trans_date") > F.col("passport_valid_to"))),
        CITY_CHANGE: city_change(),
        AMOUNT_GUESSING: amount_guessing(full_chain),
    }


def label_events(ops: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per operation and rule met, with ``event_type``; a single pass over the rows."""
    labels = F.array(*[F.when(cond, F.lit(label)) for label, cond in rules.items()])
    return ops.withColumn("event_type", F.explode(F.filter(labels, lambda x: x.isNotNull())))


def report_rows(events: DataFrame, run_ts) -> DataFrame:
    """The six report columns."""
    return events.select(F.col("trans_date").alias("event_dt"), "passport_num", "fio", "phone",
                         "event_type", ts_lit(run_ts).alias("report_dt")) \
        .select(*REPORT_COLUMNS)
