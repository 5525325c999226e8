"""Column expressions used by the loaders and the fraud rules.

All parsers are strict and total: a value that does not have the exact expected shape, or names
an impossible calendar time, becomes NULL instead of raising under ANSI mode. None of them depends
on the session time zone: text is cast straight to ``timestamp_ntz`` or ``date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankwatch.schemas import AMOUNT_TYPE

ColumnOrName = Column | str

# Whole-text shapes accepted by the feeds (\z anchors at the very end of the text).
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DOTTED_TIMESTAMP = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DOTTED_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"
SPREADSHEET_SERIAL = r"^[0-9]{5}\z"
AMOUNT_TEXT = r"^[0-9]{1,8}([.,][0-9]{1,2})?\z"

# Day zero of spreadsheet serial dates.
SPREADSHEET_EPOCH = dt.date(1899, 12, 30)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal. Built from text, so neither the session time zone nor the
    calendar rebasing of very old dates can shift it (a plain ``F.lit(datetime)`` is zoned)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        text = (f"{value.year:04d}-{value.month:02d}-{value.day:02d} "
                f"{value.hour:02d}:{value.minute:02d}:{value.second:02d}.{value.microsecond:06d}")
        return F.lit(text).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(f"{value.year:04d}-{value.month:02d}-{value.day:02d}").cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A ``date`` literal built from text."""
    if isinstance(value, Column):
        return value
    return F.lit(f"{value.year:04d}-{value.month:02d}-{value.day:02d}").cast("date")


def file_date(name: ColumnOrName) -> Column:
    """Date named by the first run of digits of a file name, read as ddMMyyyy; NULL if not real."""
    run = F.regexp_extract(_col(name), r"([0-9]+)", 1)
    iso = F.concat_ws("-", F.substring(run, 5, 4), F.substring(run, 3, 2), F.substring(run, 1, 2))
    return F.when(F.length(run) == 8, iso.try_cast("date"))


def _dotted_to_iso(text: Column) -> Column:
    # dd.MM.yyyy[ HH:mm:ss] -> yyyy-MM-dd[ HH:mm:ss]
    return F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"),
                    F.substring(text, 1, 2), F.substring(text, 11, 9))


def parse_timestamp(text: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``dd.MM.yyyy HH:mm:ss`` as the whole text, naming a real time."""
    t = _col(text)
    return (F.when(t.rlike(ISO_TIMESTAMP), t.try_cast("timestamp_ntz"))
            .when(t.rlike(DOTTED_TIMESTAMP), _dotted_to_iso(t).try_cast("timestamp_ntz")))


def parse_listing_date(text: ColumnOrName) -> Column:
    """``yyyy-MM-dd``, ``dd.MM.yyyy`` or a five-digit spreadsheet serial, as midnight of that day."""
    t = _col(text)
    day = (F.when(t.rlike(ISO_DATE), t.try_cast("date"))
           .when(t.rlike(DOTTED_DATE), _dotted_to_iso(t).try_cast("date"))
           .when(t.rlike(SPREADSHEET_SERIAL),
                 F.date_add(date_lit(SPREADSHEET_EPOCH), t.cast("int"))))
    return day.cast("timestamp_ntz")


def parse_amount(text: ColumnOrName) -> Column:
    """1 to 8 digits with an optional ',' or '.' and 1 or 2 decimals; the separator is a point."""
    t = _col(text)
    return F.when(t.rlike(AMOUNT_TEXT), F.translate(t, ",", ".").try_cast(AMOUNT_TYPE))


def is_blank(c: ColumnOrName) -> Column:
    """NULL or the empty text (a text of blanks is not empty)."""
    x = _col(c)
    return x.isNull() | (x == "")


def change_time(update_dt: ColumnOrName = "update_dt", create_dt: ColumnOrName = "create_dt") -> Column:
    """When a source row last changed: its update time, or its creation time if never updated."""
    return F.coalesce(_col(update_dt), _col(create_dt))


def changed_after(mark, update_dt: ColumnOrName = "update_dt",
                  create_dt: ColumnOrName = "create_dt") -> Column:
    """``change_time > mark`` in a form a source can evaluate itself (pushed to JDBC and Parquet)."""
    u, c, m = _col(update_dt), _col(create_dt), ts_lit(mark)
    return (u > m) | (u.isNull() & (c > m))


def full_name(last: ColumnOrName = "last_name", first: ColumnOrName = "first_name",
              middle: ColumnOrName = "patronymic") -> Column:
    """Last, first and middle name joined by single blanks; a NULL part is empty, its blank stays."""
    return F.concat_ws(" ", *[F.coalesce(_col(p), F.lit("")) for p in (last, first, middle)])


def differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs; NULL equals only NULL."""
    out = F.lit(False)
    for a, b in zip(left, right, strict=True):
        out = out | ~a.eqNullSafe(b)
    return out


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from start to end (NULL if either is NULL)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def minus_one_second(ts: ColumnOrName) -> Column:
    """The instant one second earlier: where a superseded version ends."""
    return _col(ts) - F.expr("INTERVAL 1 SECOND")


def day_start(day: ColumnOrName) -> Column:
    """Midnight of a date, as ``timestamp_ntz``."""
    return _col(day).cast("timestamp_ntz")
