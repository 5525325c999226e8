"""Scalar column expressions: strict parsers, null-safe comparisons and name formatting."""

from bankwatch.functions.columns import (
    change_time,
    changed_after,
    date_lit,
    day_start,
    differs,
    file_date,
    full_name,
    is_blank,
    minus_one_second,
    parse_amount,
    parse_listing_date,
    parse_timestamp,
    seconds_between,
    ts_lit,
)

__all__ = [
    "change_time", "changed_after", "date_lit", "day_start", "differs", "file_date", "full_name",
    "is_blank", "minus_one_second", "parse_amount", "parse_listing_date", "parse_timestamp",
    "seconds_between", "ts_lit",
]
