"""Operations seen against what the source tables said when they were made, not what they say now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankwatch.functions import seconds_between, ts_lit
from bankwatch.schemas import EXPIRED_CONTRACT, EXPIRED_PASSPORT, OPEN_END


def _versions(history: DataFrame, key: str, link: str | None = None, linked: DataFrame | None = None) -> DataFrame:
    """One row per key: its versions, preferred first, each with the versions of the key it links to.

    A live version comes before a tombstone, then the latest start, then the smallest stored key.
    ``gone`` tells whether a tombstone can be reached at all.
    """
    rows = history.withColumn("source_key", F.col(key)).withColumn("_key", F.rtrim(key) if key == "card_num" else F.col(key))
    parts = ["effective_from", "effective_to"]
    gone = F.col("deleted_flg") == "Y"
    if linked is not None:
        rows = rows.join(linked.select(F.col("_key").alias("_link"), F.col("versions").alias("linked"), F.col("gone").alias("_gone")),
                         F.col(link) == F.col("_link"), "left")
        parts.append("linked")
        gone = gone | F.coalesce("_gone", F.lit(False))
    version = F.struct("deleted_flg", seconds_between("effective_from", ts_lit(OPEN_END)).alias("age"), "source_key", *parts)
    return rows.groupBy("_key").agg(F.array_sort(F.collect_list(version)).alias("versions"), F.bool_or(gone).alias("gone"))


def _valid(versions: str) -> Column:
    at = F.col("trans_date")
    return F.get(F.filter(versions, lambda v: (v["effective_from"] <= at) & (at <= v["effective_to"])), F.lit(0))


def operations_after_deletion(fact: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Operations whose card, account or client was deleted in the source at that moment.

    The histories are linked first, so the fact is joined once, and only to cards that can reach a
    tombstone. A link that is NULL or has no valid version ends the search without a row.
    """
    chains = _versions(cards, "card_num", "account", _versions(accounts, "account", "client", _versions(clients, "client_id")))
    found = (fact.join(chains.where("gone"), F.col("card_num") == F.col("_key"))
             .withColumn("_card", _valid("versions"))
             .withColumn("_account", _valid("_card.linked"))
             .withColumn("_client", _valid("_account.linked")))
    hit = F.coalesce(*[
        F.when(F.col(f"_{name}.deleted_flg") == "Y", F.struct(
            F.lit(name).alias("deleted_entity"), F.col(f"_{name}.source_key").alias("source_key"),
            F.col(f"_{name}.effective_from").alias("deleted_at")))
        for name in ("card", "account", "client")])
    return (found.withColumn("_hit", hit).where(F.col("_hit").isNotNull())
            .select("trans_id", "trans_date", "card_num", "amt", "oper_result", "_hit.*"))


def hidden_by_renewal(operations: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Operations after a contract or passport had expired, which a later renewal in the source hides.

    ``operations`` carry the current ``valid_to`` and ``passport_valid_to``; ``accounts`` and ``clients``
    are histories, whose version at the operation's time tells the expiry known then.
    """
    rules = F.inline(F.array(*[
        F.struct(F.lit(rule).alias("event_type"), F.col(key).alias("_key"), F.col(expiry).alias("expiry_now"))
        for rule, key, expiry in ((EXPIRED_CONTRACT, "account", "valid_to"), (EXPIRED_PASSPORT, "client_id", "passport_valid_to"))]))
    now = (operations.select("trans_id", F.col("trans_date").alias("event_dt"), "client_id", rules)
           .where(F.col("expiry_now").isNull() | (F.col("event_dt") <= F.col("expiry_now"))))

    def live(history: DataFrame, rule: str, key: str, expiry: str) -> DataFrame:
        return history.where((F.col("deleted_flg") == "N") & (F.col(expiry) < F.col("effective_to"))).select(
            F.lit(rule).alias("event_type"), F.col(key).alias("_key"), F.col(expiry).alias("expiry_then"),
            "effective_from", "effective_to")

    then = live(accounts, EXPIRED_CONTRACT, "account", "valid_to").union(
        live(clients, EXPIRED_PASSPORT, "client_id", "passport_valid_to"))
    return (now.join(then, ["event_type", "_key"])
            .where((F.col("effective_from") <= F.col("event_dt")) & (F.col("event_dt") <= F.col("effective_to"))
                   & (F.col("event_dt") > F.col("expiry_then")))
            .select("trans_id", "event_dt", "client_id", "event_type", "expiry_then", "expiry_now"))
