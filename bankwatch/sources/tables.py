"""Reading the feed and source tables by name from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Tables of the daily feeds and the source systems, as landed in the table folder.
TXN_FEED = "txn_feed"
TERMINAL_FEED = "terminal_feed"
BLACKLIST_FEED = "blacklist_feed"
CARD_SRC = "card_src"
ACCOUNT_SRC = "account_src"
CLIENT_SRC = "client_src"
LANDING_LOG = "landing_log"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the folder; pruning and pushdown happen at this scan."""
    return spark.read.parquet(table_path(root, name))


def read_if_there(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A Parquet table, or None where nothing was written yet; any other failure is raised.

    With its schema given, no file is opened before the table is used.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
