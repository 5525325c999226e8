"""Table layouts, sentinel times and the fraud labels shared by all jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

# The end of an open type-2 version, and the watermark of a table never loaded.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)
WATERMARK_START = dt.datetime(1890, 1, 1, 0, 0, 0)

# Feed name prefixes and the file extension each feed is delivered in.
FEED_EXTENSIONS = {
    "transactions": ".txt",
    "terminals": ".xlsx",
    "passport_blacklist": ".xlsx",
}
FEEDS = tuple(FEED_EXTENSIONS)

# The exact event_type labels written to the fraud report.
EXPIRED_CONTRACT = "expired_contract"
BLOCKED_PASSPORT = "blocked_passport"
EXPIRED_PASSPORT = "expired_passport"
CITY_CHANGE = "transactions from different cities"
AMOUNT_GUESSING = "trying to guess the balance"
FRAUD_LABELS = (EXPIRED_CONTRACT, BLOCKED_PASSPORT, EXPIRED_PASSPORT, CITY_CHANGE, AMOUNT_GUESSING)

# The two operation results the rules recognise.
SUCCESS = "SUCCESS"
REJECT = "REJECT"

# Column order of a transaction file; columns bind by position, not by header name.
TRANSACTION_FILE_COLUMNS = (
    "trans_id", "trans_date", "amount", "card_num", "oper_type", "oper_result", "terminal",
)
TERMINAL_FILE_COLUMNS = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")
BLACKLIST_FILE_COLUMNS = ("entry_dt", "passport_num")

TRANSACTION_FILE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in TRANSACTION_FILE_COLUMNS]
)

AMOUNT_TYPE = T.DecimalType(10, 2)


@dataclass(frozen=True)
class DimensionSpec:
    """A type-2 dimension: its name, key columns and the attributes whose change opens a version."""

    name: str
    keys: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.keys + self.tracked


TERMINALS = DimensionSpec("terminals", ("terminal_id",),
                          ("terminal_type", "terminal_city", "terminal_address"))
CARDS = DimensionSpec("cards", ("card_num",), ("account",))
ACCOUNTS = DimensionSpec("accounts", ("account",), ("valid_to", "client"))
CLIENTS = DimensionSpec("clients", ("client_id",),
                        ("last_name", "first_name", "patronymic", "date_of_birth",
                         "passport_num", "passport_valid_to", "phone"))
SOURCE_DIMENSIONS = (CARDS, ACCOUNTS, CLIENTS)
DIMENSIONS = (TERMINALS,) + SOURCE_DIMENSIONS

# The attributes that are not text.
TIME_ATTRIBUTES = ("valid_to", "date_of_birth", "passport_valid_to")


def history_schema(spec: DimensionSpec) -> str:
    """The columns of a dimension's history."""
    attributes = [f"{c} {'timestamp_ntz' if c in TIME_ATTRIBUTES else 'string'}" for c in spec.columns]
    return ", ".join([*attributes, "effective_from timestamp_ntz", "effective_to timestamp_ntz", "deleted_flg string"])


HISTORY_COLUMNS = ("effective_from", "effective_to", "deleted_flg")
REPORT_COLUMNS = ("event_dt", "passport_num", "fio", "phone", "event_type", "report_dt")
