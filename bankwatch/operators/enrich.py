"""Enriching operations with their card, account, client and terminal.

Card, account and client (and the blacklist entry of the client's passport) are joined into one
*card profile* first. Those joins run on the dimension side, so the large fact is shuffled for a
single join on the card number instead of one per dimension. The terminal is matched either
as of the operation time (one undeleted version whose validity covers it) or, as the original
report did, against every version of the terminal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankwatch.functions import change_time, full_name, ts_lit
from bankwatch.operators.dedup import first_per_key

EPOCH = dt.datetime(1970, 1, 1)

PROFILE_COLUMNS = ("card_key", "account", "valid_to", "client_id", "passport_num",
                   "passport_valid_to", "phone", "fio", "entry_dt")


def chosen_cards(cards: DataFrame) -> DataFrame:
    """One card per card number without trailing blanks: the latest changed, then the smallest number."""
    keyed = cards.select(
        F.rtrim("card_num").alias("card_key"),
        (-F.timestamp_diff("MICROSECOND", ts_lit(EPOCH), change_time())).alias("_newest_first"),
        "card_num", "account")
    return first_per_key(keyed, ["card_key"], ["_newest_first", "card_num"], ["account"]) \
        .select("card_key", F.col("card_num").alias("source_card_num"), "account")


def card_profiles(cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                  blacklist: DataFrame | None = None) -> DataFrame:
    """Card, its account, the account's client and the client's blacklist entry (if any)."""
    prof = (chosen_cards(cards)
            .join(accounts.select("account", "valid_to", F.col("client").alias("client_id")),
                  "account", "inner")
            .join(clients.select("client_id", "passport_num", "passport_valid_to", "phone",
                                 full_name().alias("fio")), "client_id", "inner"))
    if blacklist is not None:
        prof = prof.join(blacklist.select("passport_num", "entry_dt"), "passport_num", "left")
    else:
        prof = prof.withColumn("entry_dt", F.lit(None).cast("timestamp_ntz"))
    return prof.select(*PROFILE_COLUMNS)


def _year(time: Column) -> Column:
    """A time's calendar year; all times after the current year count as in it."""
    return F.least(F.year(time), F.year(F.current_date()))


def enrich_as_of(fact: DataFrame, profiles: DataFrame, terminals: DataFrame) -> DataFrame:
    """Operations with their profile and the undeleted terminal version valid at ``trans_date``.

    The join is on the terminal and the year, with a version listed under each year that it touches. An
    operation so meets the versions of one year, however long the history grows. It stays a hash or
    sort-merge join (broadcast at run time when the history is small; AQE splits the partition of a
    very busy terminal).
    """
    versions = terminals.where(F.col("deleted_flg") == "N").select(
        F.col("terminal_id").alias("_tid"), "terminal_city",
        F.col("effective_from").alias("_from"), F.col("effective_to").alias("_to"),
        F.explode(F.sequence(_year(F.col("effective_from")), _year(F.col("effective_to")))).alias("_in"))
    ops = fact.join(profiles, fact["card_num"] == profiles["card_key"], "inner").drop("card_key")
    cond = ((ops["terminal"] == versions["_tid"]) & (_year(ops["trans_date"]) == versions["_in"])
            & (versions["_from"] <= ops["trans_date"]) & (ops["trans_date"] <= versions["_to"]))
    return (ops.join(versions, cond, "inner").drop("_tid", "_from", "_to", "_in")
            .withColumn("day", F.to_date("trans_date")))


def enrich_all_versions(fact: DataFrame, profiles: DataFrame, terminals: DataFrame) -> DataFrame:
    """Operations joined to every version of their terminal, whatever its dates or deletion flag."""
    versions = terminals.select(
        F.col("terminal_id").alias("_tid"), "terminal_city",
        F.col("effective_from").alias("version_from"),
        F.col("deleted_flg").alias("version_deleted_flg"))
    ops = fact.join(profiles, fact["card_num"] == profiles["card_key"], "inner").drop("card_key")
    return (ops.join(versions, ops["terminal"] == versions["_tid"], "inner").drop("_tid")
            .withColumn("day", F.to_date("trans_date")))


def orphan_reasons(fact: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                   terminals: DataFrame) -> DataFrame:
    """Operations that enrichment drops, with the first missing link as ``reason``.

    Cards are followed to their client, and terminals reduced to one row with their live intervals,
    before the fact is joined, so each operation takes part in one join by card and one by terminal.
    """
    acc = accounts.select("account", "client")
    cli = clients.select(F.col("client_id").alias("client"), F.lit(True).alias("_has_client"))
    cards_to_clients = (
        chosen_cards(cards).select("card_key", "account")
        .join(acc.withColumn("_has_account", F.lit(True)), "account", "left").join(cli, "client", "left")
        .select("card_key", F.when(F.col("_has_account").isNull(), "unknown_account")
                .when(F.col("_has_client").isNull(), "unknown_client").alias("_broken")))
    live = F.when(F.col("deleted_flg") == "N", F.struct("effective_from", "effective_to"))
    known = terminals.groupBy(F.col("terminal_id").alias("_known")).agg(F.collect_list(live).alias("_live"))
    j = fact.join(cards_to_clients, fact["card_num"] == cards_to_clients["card_key"], "left")
    j = j.join(known, j["terminal"] == known["_known"], "left")
    covered = F.exists("_live", lambda v: (v["effective_from"] <= F.col("trans_date"))
                       & (F.col("trans_date") <= v["effective_to"]))
    reason = (F.when(F.col("card_key").isNull(), "unknown_card")
              .when(F.col("_broken").isNotNull(), F.col("_broken"))
              .when(F.col("_known").isNull(), "unknown_terminal")
              .when(~F.coalesce(covered, F.lit(False)), "terminal_not_live"))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("trans_id", "trans_date", "card_num", "terminal", "reason"))
