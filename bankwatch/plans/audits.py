"""Jobs that hold operations against the source tables' own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.operators import sequences, source_audits
from bankwatch.plans import dimensions, feeds, fraud
from bankwatch.schemas import ACCOUNTS, CARDS, CLIENTS


def operations_after_deletion(spark: SparkSession, root: str) -> DataFrame:
    """Operations on a card, account or client that the source had deleted at that moment."""
    return source_audits.operations_after_deletion(
        feeds.load_transactions_fact(spark, root),
        *(dimensions.history_over_loads(spark, root, spec) for spec in (CARDS, ACCOUNTS, CLIENTS)))


def violations_hidden_by_renewal(spark: SparkSession, root: str) -> DataFrame:
    """First operations of a client's day after an expiry that a later renewal hides from the report."""
    enriched = fraud.enriched(fraud.inputs_from_tables(spark, root)).select(
        "trans_id", "trans_date", "day", "client_id", "account", "valid_to", "passport_valid_to")
    operations = sequences.with_client_sequence(fraud.written(enriched))
    return source_audits.hidden_by_renewal(
        operations.where(F.col("seq_no") == 1),
        *(dimensions.history_over_loads(spark, root, spec) for spec in (ACCOUNTS, CLIENTS)))
