"""Fraud report jobs: enrichment, per-day sequences, the five rules and the report variants.

``ReportInputs`` holds the warehouse tables a report reads. The jobs below build them from the
feed and source tables of a folder; the daily pipeline passes its written tables instead.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankwatch.functions import date_lit
from bankwatch.operators import enrich, fraud, sequences
from bankwatch.plans import dimensions, feeds, terminals
from bankwatch.schemas import ACCOUNTS, AMOUNT_GUESSING, CARDS, CITY_CHANGE, CLIENTS, REJECT
from bankwatch.session import scratch_path

# The run time stamped on report rows, and the day a single-day rerun rebuilds.
REPORT_RUN_TS = dt.datetime(2026, 3, 17, 10, 5, 0)
REPORT_DAY = dt.date(2026, 3, 1)


@dataclass
class ReportInputs:
    fact: DataFrame        # trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal
    terminals: DataFrame   # terminal history
    cards: DataFrame       # card_num, account, create_dt, update_dt
    accounts: DataFrame    # account, valid_to, client
    clients: DataFrame     # client_id, names, passport_num, passport_valid_to, phone
    blacklist: DataFrame   # passport_num, entry_dt

    def profiles(self) -> DataFrame:
        return enrich.card_profiles(self.cards, self.accounts, self.clients, self.blacklist)


def inputs_from_tables(spark: SparkSession, root: str) -> ReportInputs:
    return ReportInputs(
        fact=feeds.load_transactions_fact(spark, root),
        terminals=terminals.terminals_history(spark, root),
        cards=dimensions.source(spark, root, CARDS),
        accounts=dimensions.source(spark, root, ACCOUNTS),
        clients=dimensions.source(spark, root, CLIENTS),
        blacklist=feeds.load_blacklist_fact(spark, root),
    )


def latest_day_of(fact: DataFrame) -> DataFrame:
    """One row: the latest calendar day with operations, and how many operations it has."""
    # Counting per day first leaves one row per calendar day for the final, single-task step.
    per_day = fact.groupBy(F.to_date("trans_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return per_day.agg(F.max("day").alias("latest_day"),
                       F.coalesce(F.max_by("n", "day"), F.lit(0)).cast("bigint").alias("operations"))


def on_days(fact: DataFrame, days) -> DataFrame:
    """Operations of the latest day ('latest'), of every day ('all'), of one date or of a (first, last) pair.

    The day is chosen on the whole fact, before enrichment drops anything.
    """
    if days == "all":
        return fact
    day = F.to_date("trans_date")
    if days == "latest":
        latest = fact.select(F.max(F.to_date("trans_date"))).scalar()
        return fact.where(day == latest)
    first, last = days if isinstance(days, tuple) else (days, days)
    return fact.where(day.between(date_lit(first), date_lit(last)))


def enriched(inputs: ReportInputs, days="all", versions: str = "as_of") -> DataFrame:
    ops = on_days(inputs.fact, days)
    if versions == "all":
        return enrich.enrich_all_versions(ops, inputs.profiles(), inputs.terminals)
    return enrich.enrich_as_of(ops, inputs.profiles(), inputs.terminals)


def written(ops: DataFrame) -> DataFrame:
    """The same rows from a table in the shared folder: sequences read their operations several times."""
    path = scratch_path(ops.sparkSession, "bankwatch-operations", uuid.uuid4().hex)
    ops.write.parquet(path)
    return ops.sparkSession.read.schema(ops.schema).parquet(path)


# What the rules read of an enriched operation, and the texts that only their reports show.
TERMS = ("valid_to", "entry_dt", "passport_valid_to")
RULE_COLUMNS = ("trans_id", "trans_date", "day", "card_num", "amt", "oper_result", "terminal_city", "client_id", *TERMS,
                "due_from", "profile")
HOLDER_COLUMNS = ("passport_num", "fio", "phone")


def with_due_day(profiles: DataFrame) -> DataFrame:
    """Adds ``due_from``: the first day on which a contract or the passport of the client may be expired or blocked."""
    first_end = F.least(*(F.to_date(c) for c in TERMS))
    return profiles.withColumn("due_from", F.min(first_end).over(Window.partitionBy("client_id")))


def numbered(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Written card profiles with a number ``profile``: without the holder's texts, and these texts by number.

    Operations carry the number through joins and windows; only fraud events need the texts.
    """
    profiles = written(profiles.withColumn("profile", F.monotonically_increasing_id()))
    return profiles.drop(*HOLDER_COLUMNS), profiles.select("profile", *HOLDER_COLUMNS)


def rule_events(ops: DataFrame, tie: tuple[str, ...] = (), within: tuple[str, ...] = sequences.DAY,
                first_only: bool = True, full_chain: bool = False, labels: Sequence[str] | None = None) -> DataFrame:
    """One row per written operation and rule met, with ``event_type``; of the rules ``labels``, or of all.

    The contract and passport rules need a client's operations in order only from ``due_from`` on, and the
    card rules need no contract or passport, so neither window moves whole operations. Columns that only the
    other rules read are NULL.
    """
    rules = {label: met for label, met in fraud.rule_hits(first_only=first_only, full_chain=full_chain).items() if labels is None or label in labels}
    of_cards = {label: rules.pop(label) for label in (CITY_CHANGE, AMOUNT_GUESSING) if label in rules}
    if not rules:
        return fraud.label_events(sequences.with_card_neighbours(ops.drop(*TERMS, "due_from"), tie, within=within), of_cards)
    due = ops.where(F.col("day") >= F.col("due_from")).drop("due_from")
    on_terms = fraud.label_events(sequences.with_client_sequence(due, tie, within=within), rules)
    if not of_cards:
        return on_terms
    neighbours = sequences.with_card_neighbours(ops.drop(*TERMS, "due_from"), tie, within=within)
    return fraud.label_events(neighbours, of_cards).unionByName(on_terms, allowMissingColumns=True)


def fraud_events(inputs: ReportInputs, days="latest", versions: str = "as_of",
                 first_only: bool = True, full_chain: bool = False) -> DataFrame:
    """Operations with ``event_type``: one row per operation and rule met."""
    profiles, holders = numbered(with_due_day(inputs.profiles()))
    ops, tie = on_days(inputs.fact, days), ()
    if versions == "all":
        ops, tie = enrich.enrich_all_versions(ops, profiles, inputs.terminals), ("version_from",)
    else:
        ops = enrich.enrich_as_of(ops, profiles, inputs.terminals)
    events = rule_events(written(ops.select(*RULE_COLUMNS, *tie)), tie, first_only=first_only, full_chain=full_chain)
    return events.join(holders, "profile").drop("profile")


def fraud_report(inputs: ReportInputs, run_ts=REPORT_RUN_TS, days="latest",
                 versions: str = "as_of", first_only: bool = True,
                 full_chain: bool = False) -> DataFrame:
    """The six report columns for the chosen days."""
    return fraud.report_rows(fraud_events(inputs, days, versions, first_only, full_chain), run_ts)


# ---- Enrichment and its losses -------------------------------------------------------------

ENRICHED_COLUMNS = ("trans_id", "trans_date", "day", "card_num", "amt", "oper_result", "terminal",
                    "terminal_city", "account", "valid_to", "client_id", "passport_num",
                    "passport_valid_to", "phone", "fio")


def enrich_transactions_asof(spark: SparkSession, root: str) -> DataFrame:
    """Operations with card, account, client and the terminal version valid at the operation time."""
    return enriched(inputs_from_tables(spark, root)).select(*ENRICHED_COLUMNS)


def enrich_transactions_all_versions(spark: SparkSession, root: str) -> DataFrame:
    """Operations joined to every version of their terminal, copies kept."""
    return enriched(inputs_from_tables(spark, root), versions="all").select(
        "trans_id", "version_from", "trans_date", "card_num", "oper_result", "amt", "client_id",
        "terminal", "terminal_city", "version_deleted_flg")


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Operations enrichment drops, with the first missing link."""
    i = inputs_from_tables(spark, root)
    return enrich.orphan_reasons(i.fact, i.cards, i.accounts, i.clients, i.terminals)


def latest_day(spark: SparkSession, root: str) -> DataFrame:
    """The latest day with operations in the fact, and its number of operations."""
    return latest_day_of(feeds.load_transactions_fact(spark, root))


def latest_day_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Fact operations of the latest day."""
    return on_days(feeds.load_transactions_fact(spark, root), "latest").select(*feeds.FACT_COLUMNS)


# ---- Sequences -----------------------------------------------------------------------------

def client_daily_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each client's operations of a day numbered across all their cards."""
    ops = sequences.with_client_sequence(written(enriched(inputs_from_tables(spark, root)).select("trans_id", "client_id", "day", "trans_date")))
    return ops.select("trans_id", "client_id", "day", "seq_no")


def first_operation_per_client(spark: SparkSession, root: str) -> DataFrame:
    """Each client's first operation of each day."""
    ops = sequences.with_client_sequence(written(enriched(inputs_from_tables(spark, root)).select("trans_id", "client_id", "day", "trans_date")))
    return ops.where(F.col("seq_no") == 1).select("day", "client_id", "trans_id", "trans_date")


def _card_ops(spark: SparkSession, root: str) -> DataFrame:
    ops = enriched(inputs_from_tables(spark, root)).select("trans_id", "card_num", "day", "trans_date", "amt", "oper_result", "terminal_city")
    return sequences.with_card_neighbours(written(ops))


def card_next_operation(spark: SparkSession, root: str) -> DataFrame:
    """Time to the card's next operation that day, and that operation's city."""
    return _card_ops(spark, root).select("trans_id", "card_num", "next_trans_id", "gap_seconds",
                                         "next_city")


def card_span_of_four(spark: SparkSession, root: str) -> DataFrame:
    """Time since the card's third previous operation that day."""
    return _card_ops(spark, root).select("trans_id", "card_num", "prev3_trans_id", "span_seconds")


def declining_reject_runs(spark: SparkSession, root: str) -> DataFrame:
    """Successes after two rejected attempts at strictly falling amounts, any time apart."""
    return _card_ops(spark, root).where(fraud.declining_rejects()).select(
        "trans_id", "card_num", "trans_date", "amt", "prev1_amt", "prev2_amt")


def city_change_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Both operations of every card pair in different cities within the hour, every day."""
    return _card_ops(spark, root).where(fraud.city_change()).select(
        "trans_id", "next_trans_id", "card_num", "day", F.col("terminal_city").alias("city"),
        "next_city", "gap_seconds")


def guessing_chains(spark: SparkSession, root: str) -> DataFrame:
    """The four operations behind every balance-guessing hit, every day."""
    full = ((F.col("prev3_result") == REJECT) & (F.col("prev3_amt") > F.col("prev2_amt")))
    return _card_ops(spark, root).where(fraud.amount_guessing()).select(
        "trans_id", "card_num", "day", "prev1_trans_id", "prev2_trans_id", "prev3_trans_id",
        "span_seconds", F.coalesce(full, F.lit(False)).alias("full_chain"))


def same_second_operations(spark: SparkSession, root: str) -> DataFrame:
    """Card operations sharing one second, whose order only the id tie-break decides."""
    fact = feeds.load_transactions_fact(spark, root).where(F.col("card_num").isNotNull())
    return (fact.groupBy("card_num", "trans_date")
            .agg(F.count(F.lit(1)).alias("operations"),
                 F.sort_array(F.collect_list("trans_id")).alias("trans_ids"))
            .where(F.col("operations") >= 2))


# ---- Single rules on the latest day --------------------------------------------------------

def _latest_events(spark: SparkSession, root: str, full_chain: bool = False) -> DataFrame:
    return fraud_events(inputs_from_tables(spark, root), "latest", full_chain=full_chain)


def _rule(spark: SparkSession, root: str, label: str, full_chain: bool = False) -> DataFrame:
    return _latest_events(spark, root, full_chain).where(F.col("event_type") == label)


def fraud_expired_contract(spark: SparkSession, root: str) -> DataFrame:
    """Clients whose first operation of the latest day came after their contract ended."""
    return _rule(spark, root, "expired_contract").select(
        "trans_id", F.col("trans_date").alias("event_dt"), "client_id", "passport_num", "fio", "phone")


def fraud_blocked_passport(spark: SparkSession, root: str) -> DataFrame:
    """Clients whose first operation of the latest day came after their passport was blacklisted."""
    return _rule(spark, root, "blocked_passport").select(
        "trans_id", F.col("trans_date").alias("event_dt"), "client_id", "passport_num", "entry_dt")


def fraud_expired_passport(spark: SparkSession, root: str) -> DataFrame:
    """Clients whose first operation of the latest day came after their passport expired."""
    return _rule(spark, root, "expired_passport").select(
        "trans_id", F.col("trans_date").alias("event_dt"), "client_id", "passport_num",
        "passport_valid_to")


def fraud_city_change(spark: SparkSession, root: str) -> DataFrame:
    """Latest-day operations followed within the hour by the card's next one in another city."""
    return _rule(spark, root, CITY_CHANGE).select(
        "trans_id", F.col("trans_date").alias("event_dt"), "card_num", "next_trans_id",
        "client_id", "passport_num")


def fraud_amount_guessing(spark: SparkSession, root: str) -> DataFrame:
    """Latest-day successes ending a short run of rejected attempts at falling amounts."""
    return _rule(spark, root, AMOUNT_GUESSING).select(
        "trans_id", F.col("trans_date").alias("event_dt"), "card_num", "client_id", "passport_num")


def fraud_amount_guessing_full_chain(spark: SparkSession, root: str) -> DataFrame:
    """Balance guessing as the requirements word it: three rejects at falling amounts, then success."""
    return _rule(spark, root, AMOUNT_GUESSING, full_chain=True).select(
        "trans_id", F.col("trans_date").alias("event_dt"), "card_num", "client_id", "passport_num")


# ---- Report variants -----------------------------------------------------------------------

def fraud_report_latest_day(spark: SparkSession, root: str) -> DataFrame:
    """The five rules over the latest day, as the six report columns."""
    return fraud_report(inputs_from_tables(spark, root))


def fraud_report_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: every day evaluated on its own."""
    return fraud_report(inputs_from_tables(spark, root), days="all")


def fraud_report_for_day(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """The report of one chosen past day."""
    return fraud_report(inputs_from_tables(spark, root), days=day)


def fraud_report_all_versions(spark: SparkSession, root: str) -> DataFrame:
    """The latest-day report with the original join against every terminal version."""
    return fraud_report(inputs_from_tables(spark, root), versions="all")


def fraud_report_prose_rules(spark: SparkSession, root: str) -> DataFrame:
    """The latest-day report with the rules as the written requirements state them."""
    return fraud_report(inputs_from_tables(spark, root), first_only=False, full_chain=True)


EVENT_KEY = ("event_dt", "passport_num", "fio", "phone", "event_type")


def multiset_excess(more: DataFrame, less: DataFrame, name: str) -> DataFrame:
    """Rows (ignoring report_dt) occurring more often in ``more`` than in ``less``; NULL = NULL."""
    tagged = (more.select(*EVENT_KEY, F.lit(1).alias("_d"))
              .unionByName(less.select(*EVENT_KEY, F.lit(-1).alias("_d"))))
    return (tagged.groupBy(*EVENT_KEY).agg(F.sum("_d").alias(name))
            .where(F.col(name) > 0))


def all_versions_extra_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Report rows the all-versions join adds or multiplies compared with the as-of report."""
    i = inputs_from_tables(spark, root)
    return multiset_excess(fraud_report(i, versions="all"), fraud_report(i), "extra")


def report_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Monitoring: per day and rule, how many operations and distinct clients the report flags.

    Every day is evaluated on its own, as in the backfill. The two counts are exact; Spark
    aggregates the distinct ids map-side per (day, rule, id) before the final count, so no id list
    is gathered in one task.
    """
    events = fraud_events(inputs_from_tables(spark, root), days="all")
    return (events.groupBy("day", "event_type")
            .agg(F.count_distinct("trans_id").alias("operations"),
                 F.count_distinct("client_id").alias("clients")))


# ---- Reference SQL (DuckDB), used to test the jobs above -----------------------------------

_BASE_CTES = (feeds.TRANSACTION_LINES_SQL + "," + feeds.BLACKLIST_ROWS_SQL + ","
              + terminals.TERMINAL_HISTORY_CTE_SQL)

_PROFILE_CTES = """
chosen_cards AS (
  SELECT card_key, account FROM (
    SELECT rtrim(card_num) AS card_key, account,
           row_number() OVER (PARTITION BY rtrim(card_num)
                              ORDER BY coalesce(update_dt, create_dt) DESC, card_num) AS rn
    FROM card_src) WHERE rn = 1
),
ops_profiled AS (
  SELECT f.trans_id, f.trans_date, CAST(f.trans_date AS DATE) AS day, f.card_num, f.amt,
         f.oper_result, f.terminal, a.account, a.valid_to, c.client_id, c.passport_num,
         c.passport_valid_to, c.phone,
         coalesce(c.last_name, '') || ' ' || coalesce(c.first_name, '') || ' ' || coalesce(c.patronymic, '') AS fio,
         b.entry_dt
  FROM fact f
  JOIN chosen_cards k ON f.card_num = k.card_key
  JOIN account_src a ON a.account = k.account
  JOIN client_src c ON c.client_id = a.client
  LEFT JOIN blacklist_fact b ON b.passport_num = c.passport_num
)"""


def _enriched_sql(days: str, versions: str = "as_of") -> str:
    """CTEs ending in ``seq``: enriched operations of the chosen days with their neighbours."""
    if days == "latest":
        day_filter = "WHERE day = (SELECT max(CAST(trans_date AS DATE)) FROM fact)"
    elif days == "all":
        day_filter = ""
    else:
        day_filter = f"WHERE day = DATE '{days}'"
    if versions == "all":
        term_join = """JOIN terminal_history t ON t.terminal_id = o.terminal"""
        tie = ", t.effective_from"
        tie_out = ", version_from"
    else:
        term_join = """JOIN terminal_history t ON t.terminal_id = o.terminal AND t.deleted_flg = 'N'
                        AND o.trans_date BETWEEN t.effective_from AND t.effective_to"""
        tie = tie_out = ""
    return f"""{_BASE_CTES},{_PROFILE_CTES},
enriched AS (
  SELECT o.*, t.terminal_city, t.effective_from AS version_from, t.deleted_flg AS version_deleted_flg
  FROM ops_profiled o {term_join}
),
chosen AS (SELECT * FROM enriched {day_filter}),
seq AS (
  SELECT *,
    row_number() OVER (PARTITION BY day, client_id ORDER BY trans_date, trans_id{tie_out}) AS seq_no,
    lead(trans_id) OVER c AS next_trans_id,
    lead(trans_date) OVER c AS next_trans_date,
    lead(terminal_city) OVER c AS next_city,
    lag(trans_id, 1) OVER c AS prev1_trans_id, lag(trans_id, 2) OVER c AS prev2_trans_id,
    lag(trans_id, 3) OVER c AS prev3_trans_id,
    lag(oper_result, 1) OVER c AS prev1_result, lag(oper_result, 2) OVER c AS prev2_result,
    lag(oper_result, 3) OVER c AS prev3_result,
    lag(amt, 1) OVER c AS prev1_amt, lag(amt, 2) OVER c AS prev2_amt, lag(amt, 3) OVER c AS prev3_amt,
    date_diff('second', trans_date, lead(trans_date) OVER c) AS gap_seconds,
    date_diff('second', lag(trans_date, 3) OVER c, trans_date) AS span_seconds
  FROM chosen
  WINDOW c AS (PARTITION BY day, card_num ORDER BY trans_date, trans_id{tie_out})
)""".replace("{tie}", tie)


_DECLINING = ("oper_result = 'SUCCESS' AND prev1_result = 'REJECT' AND prev2_result = 'REJECT' "
              "AND prev1_amt > amt AND prev2_amt > prev1_amt")
_FULL_CHAIN = "prev3_result = 'REJECT' AND prev3_amt > prev2_amt"
_GUESSING = f"{_DECLINING} AND span_seconds < 1200"
_CITY = "gap_seconds < 3600 AND next_city <> terminal_city"


def _report_sql(days: str = "latest", versions: str = "as_of", first_only: bool = True,
                full_chain: bool = False, run_ts: str = "2026-03-17 10:05:00",
                with_trans_id: bool = False, extra: str = "") -> str:
    first = "seq_no = 1 AND " if first_only else ""
    guess = _GUESSING + (f" AND {_FULL_CHAIN}" if full_chain else "")
    rules = [
        ("expired_contract", f"{first}trans_date > valid_to"),
        ("blocked_passport", f"{first}entry_dt IS NOT NULL AND trans_date > entry_dt"),
        ("expired_passport", f"{first}trans_date > passport_valid_to"),
        ("transactions from different cities", _CITY),
        ("trying to guess the balance", guess),
    ]
    extra = ("trans_id, " if with_trans_id else "") + extra
    branches = "\nUNION ALL\n".join(
        f"SELECT {extra}trans_date AS event_dt, passport_num, fio, phone, '{label}' AS event_type, "
        f"TIMESTAMP '{run_ts}' AS report_dt FROM seq WHERE {cond}" for label, cond in rules)
    return f"WITH {_enriched_sql(days, versions)}\n{branches}"


ENRICH_ASOF_SQL = f"""WITH {_enriched_sql('all')}
SELECT trans_id, trans_date, day, card_num, amt, oper_result, terminal, terminal_city, account,
       valid_to, client_id, passport_num, passport_valid_to, phone, fio FROM chosen"""

ENRICH_ALL_VERSIONS_SQL = f"""WITH {_enriched_sql('all', 'all')}
SELECT trans_id, version_from, trans_date, card_num, oper_result, amt, client_id, terminal,
       terminal_city, version_deleted_flg FROM chosen"""

ORPHAN_TRANSACTIONS_SQL = f"""WITH {_BASE_CTES},{_PROFILE_CTES}
SELECT f.trans_id, f.trans_date, f.card_num, f.terminal,
  CASE WHEN k.card_key IS NULL THEN 'unknown_card'
       WHEN a.account IS NULL THEN 'unknown_account'
       WHEN c.client_id IS NULL THEN 'unknown_client'
       WHEN NOT EXISTS (SELECT 1 FROM terminal_history t WHERE t.terminal_id = f.terminal) THEN 'unknown_terminal'
       ELSE 'terminal_not_live' END AS reason
FROM fact f
LEFT JOIN chosen_cards k ON f.card_num = k.card_key
LEFT JOIN account_src a ON a.account = k.account
LEFT JOIN client_src c ON c.client_id = a.client
WHERE k.card_key IS NULL OR a.account IS NULL OR c.client_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM terminal_history t WHERE t.terminal_id = f.terminal AND t.deleted_flg = 'N'
                  AND f.trans_date BETWEEN t.effective_from AND t.effective_to)"""

LATEST_DAY_SQL = f"""WITH {feeds.TRANSACTION_LINES_SQL}
SELECT max(CAST(trans_date AS DATE)) AS latest_day,
       count(*) FILTER (WHERE CAST(trans_date AS DATE) = (SELECT max(CAST(trans_date AS DATE)) FROM fact)) AS operations
FROM fact"""

LATEST_DAY_TRANSACTIONS_SQL = f"""WITH {feeds.TRANSACTION_LINES_SQL}
SELECT * FROM fact WHERE CAST(trans_date AS DATE) = (SELECT max(CAST(trans_date AS DATE)) FROM fact)"""

CLIENT_DAILY_SEQUENCE_SQL = f"""WITH {_enriched_sql('all')}
SELECT trans_id, client_id, day, CAST(seq_no AS INTEGER) AS seq_no FROM seq"""

FIRST_OPERATION_SQL = f"""WITH {_enriched_sql('all')}
SELECT day, client_id, trans_id, trans_date FROM seq WHERE seq_no = 1"""

CARD_NEXT_OPERATION_SQL = f"""WITH {_enriched_sql('all')}
SELECT trans_id, card_num, next_trans_id, gap_seconds, next_city FROM seq"""

CARD_SPAN_OF_FOUR_SQL = f"""WITH {_enriched_sql('all')}
SELECT trans_id, card_num, prev3_trans_id, span_seconds FROM seq"""

DECLINING_REJECT_RUNS_SQL = f"""WITH {_enriched_sql('all')}
SELECT trans_id, card_num, trans_date, amt, prev1_amt, prev2_amt FROM seq WHERE {_DECLINING}"""

CITY_CHANGE_PAIRS_SQL = f"""WITH {_enriched_sql('all')}
SELECT trans_id, next_trans_id, card_num, day, terminal_city AS city, next_city, gap_seconds
FROM seq WHERE {_CITY}"""

GUESSING_CHAINS_SQL = f"""WITH {_enriched_sql('all')}
SELECT trans_id, card_num, day, prev1_trans_id, prev2_trans_id, prev3_trans_id, span_seconds,
       coalesce({_FULL_CHAIN}, false) AS full_chain
FROM seq WHERE {_GUESSING}"""

SAME_SECOND_OPERATIONS_SQL = f"""WITH {feeds.TRANSACTION_LINES_SQL}
SELECT card_num, trans_date, count(*) AS operations, list_sort(list(trans_id)) AS trans_ids
FROM fact WHERE card_num IS NOT NULL GROUP BY card_num, trans_date HAVING count(*) >= 2"""

FRAUD_EXPIRED_CONTRACT_SQL = f"""WITH {_enriched_sql('latest')}
SELECT trans_id, trans_date AS event_dt, client_id, passport_num, fio, phone
FROM seq WHERE seq_no = 1 AND trans_date > valid_to"""

FRAUD_BLOCKED_PASSPORT_SQL = f"""WITH {_enriched_sql('latest')}
SELECT trans_id, trans_date AS event_dt, client_id, passport_num, entry_dt
FROM seq WHERE seq_no = 1 AND trans_date > entry_dt"""

FRAUD_EXPIRED_PASSPORT_SQL = f"""WITH {_enriched_sql('latest')}
SELECT trans_id, trans_date AS event_dt, client_id, passport_num, passport_valid_to
FROM seq WHERE seq_no = 1 AND trans_date > passport_valid_to"""

FRAUD_CITY_CHANGE_SQL = f"""WITH {_enriched_sql('latest')}
SELECT trans_id, trans_date AS event_dt, card_num, next_trans_id, client_id, passport_num
FROM seq WHERE {_CITY}"""

FRAUD_AMOUNT_GUESSING_SQL = f"""WITH {_enriched_sql('latest')}
SELECT trans_id, trans_date AS event_dt, card_num, client_id, passport_num FROM seq WHERE {_GUESSING}"""

FRAUD_AMOUNT_GUESSING_FULL_CHAIN_SQL = f"""WITH {_enriched_sql('latest')}
SELECT trans_id, trans_date AS event_dt, card_num, client_id, passport_num
FROM seq WHERE {_GUESSING} AND {_FULL_CHAIN}"""

FRAUD_REPORT_LATEST_DAY_SQL = _report_sql()
FRAUD_REPORT_ALL_DAYS_SQL = _report_sql(days="all")
FRAUD_REPORT_FOR_DAY_SQL = _report_sql(days="2026-03-01")
FRAUD_REPORT_ALL_VERSIONS_SQL = _report_sql(versions="all")
FRAUD_REPORT_PROSE_RULES_SQL = _report_sql(first_only=False, full_chain=True)

REPORT_RULE_COUNTS_SQL = f"""WITH events AS (
{_report_sql(days="all", with_trans_id=True, extra="client_id, day, ")})
SELECT day, event_type, count(DISTINCT trans_id) AS operations,
       count(DISTINCT client_id) AS clients
FROM events GROUP BY day, event_type"""

ALL_VERSIONS_EXTRA_ALERTS_SQL = f"""WITH
more AS ({_report_sql(versions="all")}),
less AS ({_report_sql()}),
tagged AS (SELECT event_dt, passport_num, fio, phone, event_type, 1 AS d FROM more
           UNION ALL SELECT event_dt, passport_num, fio, phone, event_type, -1 FROM less)
SELECT event_dt, passport_num, fio, phone, event_type, sum(d) AS extra
FROM tagged GROUP BY ALL HAVING sum(d) > 0"""
