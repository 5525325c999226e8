"""Jobs over the source tables (cards, accounts, clients): delta extracts, first-load histories
and the client lookups the fraud report depends on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.functions import full_name
from bankwatch.operators.history import apply_changes
from bankwatch.operators.incremental import changed_since
from bankwatch.operators.source_history import source_history
from bankwatch.plans import feeds
from bankwatch.schemas import ACCOUNTS, CARDS, CLIENTS, WATERMARK_START, DimensionSpec
from bankwatch.sources.tables import ACCOUNT_SRC, CARD_SRC, CLIENT_SRC, read_table

# The mark the delta extract jobs start from.
DELTA_MARK = dt.datetime(2026, 3, 1, 0, 0, 0)

SOURCE_TABLES = {CARDS.name: CARD_SRC, ACCOUNTS.name: ACCOUNT_SRC, CLIENTS.name: CLIENT_SRC}


def source(spark: SparkSession, root: str, spec: DimensionSpec) -> DataFrame:
    return read_table(spark, root, SOURCE_TABLES[spec.name])


def delta_extract(spark: SparkSession, root: str, spec: DimensionSpec, mark=DELTA_MARK) -> DataFrame:
    return changed_since(source(spark, root, spec), spec.columns, mark)


def delta_extract_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards changed strictly after the mark, stamped with their change time."""
    return delta_extract(spark, root, CARDS)


def delta_extract_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts changed strictly after the mark, stamped with their change time."""
    return delta_extract(spark, root, ACCOUNTS)


def delta_extract_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients changed strictly after the mark, stamped with their change time."""
    return delta_extract(spark, root, CLIENTS)


def first_load(spark: SparkSession, root: str, spec: DimensionSpec) -> DataFrame:
    """A dimension history loaded from an empty start: one version per changed source row."""
    batch = changed_since(source(spark, root, spec), spec.columns, WATERMARK_START)
    update = apply_changes(batch, spec.keys, spec.tracked, at="update_dt")
    return update.history.select(*spec.columns, "effective_from", "effective_to", "deleted_flg")


def cards_history(spark: SparkSession, root: str) -> DataFrame:
    """First load of the card history; card numbers are kept exactly as stored."""
    return first_load(spark, root, CARDS)


def accounts_history(spark: SparkSession, root: str) -> DataFrame:
    """First load of the account history."""
    return first_load(spark, root, ACCOUNTS)


def clients_history(spark: SparkSession, root: str) -> DataFrame:
    """First load of the client history."""
    return first_load(spark, root, CLIENTS)


SNAPSHOT_TABLES = {"cards": "card_snapshots", "accounts": "account_snapshots", "clients": "client_snapshots"}


def history_over_loads(spark: SparkSession, root: str, spec: DimensionSpec) -> DataFrame:
    """The history of one source table over its successive states."""
    return source_history(read_table(spark, root, SNAPSHOT_TABLES[spec.name]), spec)


def client_full_names(spark: SparkSession, root: str) -> DataFrame:
    """Each client's report name: last, first and middle name joined by blanks, NULL as empty."""
    return source(spark, root, CLIENTS).select("client_id", full_name().alias("fio"))


def blacklisted_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients whose passport (exact text) is in the blacklist fact, with its entry date."""
    clients = source(spark, root, CLIENTS).select("client_id", "passport_num")
    listed = feeds.load_blacklist_fact(spark, root)
    return clients.join(listed, "passport_num", "inner").select("client_id", "passport_num", "entry_dt")


def clients_sharing_passport(spark: SparkSession, root: str) -> DataFrame:
    """Passports held by two or more clients, with the sorted client ids."""
    clients = source(spark, root, CLIENTS).where(F.col("passport_num").isNotNull())
    return (clients.groupBy("passport_num")
            .agg(F.count(F.lit(1)).alias("clients"),
                 F.sort_array(F.collect_list("client_id")).alias("client_ids"))
            .where(F.col("clients") >= 2))


def blacklist_unmatched_passports(spark: SparkSession, root: str) -> DataFrame:
    """Blacklisted passports matching no client exactly, with the client they match without blanks."""
    listed = feeds.load_blacklist_fact(spark, root)
    clients = source(spark, root, CLIENTS).select("client_id", "passport_num") \
        .where(F.col("passport_num").isNotNull())
    unmatched = listed.join(clients, "passport_num", "left_anti")
    squeezed = clients.groupBy(F.regexp_replace("passport_num", " ", "").alias("_bare")) \
        .agg(F.min("client_id").alias("blank_variant_client"))
    return (unmatched.withColumn("_bare", F.regexp_replace("passport_num", " ", ""))
            .join(squeezed, "_bare", "left")
            .select("passport_num", "entry_dt", "blank_variant_client"))


# ---- Reference SQL (DuckDB), used to test the jobs above -----------------------------------

def _delta_sql(table: str, columns: tuple[str, ...], mark: str) -> str:
    return (f"SELECT {', '.join(columns)}, coalesce(update_dt, create_dt) AS update_dt FROM {table} "
            f"WHERE coalesce(update_dt, create_dt) > TIMESTAMP '{mark}'")


def _first_load_sql(table: str, columns: tuple[str, ...]) -> str:
    return (f"SELECT {', '.join(columns)}, coalesce(update_dt, create_dt) AS effective_from, "
            f"TIMESTAMP '9999-12-31 00:00:00' AS effective_to, 'N' AS deleted_flg FROM {table} "
            f"WHERE coalesce(update_dt, create_dt) > TIMESTAMP '1890-01-01 00:00:00'")


DELTA_CARDS_SQL = _delta_sql("card_src", CARDS.columns, "2026-03-01 00:00:00")
DELTA_ACCOUNTS_SQL = _delta_sql("account_src", ACCOUNTS.columns, "2026-03-01 00:00:00")
DELTA_CLIENTS_SQL = _delta_sql("client_src", CLIENTS.columns, "2026-03-01 00:00:00")
CARDS_HISTORY_SQL = _first_load_sql("card_src", CARDS.columns)
ACCOUNTS_HISTORY_SQL = _first_load_sql("account_src", ACCOUNTS.columns)
CLIENTS_HISTORY_SQL = _first_load_sql("client_src", CLIENTS.columns)

CLIENT_FULL_NAMES_SQL = """SELECT client_id,
  coalesce(last_name, '') || ' ' || coalesce(first_name, '') || ' ' || coalesce(patronymic, '') AS fio
FROM client_src"""

BLACKLISTED_CLIENTS_SQL = f"""WITH {feeds.BLACKLIST_ROWS_SQL}
SELECT c.client_id, c.passport_num, b.entry_dt
FROM client_src c JOIN blacklist_fact b ON b.passport_num = c.passport_num"""

CLIENTS_SHARING_PASSPORT_SQL = """SELECT passport_num, count(*) AS clients, list_sort(list(client_id)) AS client_ids
FROM client_src WHERE passport_num IS NOT NULL GROUP BY passport_num HAVING count(*) >= 2"""

BLACKLIST_UNMATCHED_SQL = f"""WITH {feeds.BLACKLIST_ROWS_SQL}
SELECT b.passport_num, b.entry_dt,
       (SELECT min(c.client_id) FROM client_src c
        WHERE replace(c.passport_num, ' ', '') = replace(b.passport_num, ' ', '')) AS blank_variant_client
FROM blacklist_fact b
WHERE NOT EXISTS (SELECT 1 FROM client_src c WHERE c.passport_num = b.passport_num)"""
