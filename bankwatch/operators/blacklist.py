"""Monthly blacklist files: what each restart of the cumulative list leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_rollover_drops(listings: DataFrame) -> DataFrame:
    """Passports in a month's last file date that the next month's first file date does not list.

    ``listings`` holds valid blacklist rows: ``passport_num``, ``entry_dt``, ``file_date``. The
    batches of a date are taken together; passports are compared as written. A month with no
    following month in the data has no turn.
    """
    rows = listings.select("passport_num", "entry_dt", "file_date",
                           F.trunc("file_date", "month").alias("month"))
    bounds = rows.groupBy("month").agg(F.min("file_date").alias("first_date"),
                                      F.max("file_date").alias("last_date"))
    turns = (bounds.alias("m")
             .join(bounds.alias("n"), F.col("n.month") == F.add_months("m.month", 1))
             .select(F.col("m.last_date").alias("last_file_date"),
                     F.col("n.first_date").alias("next_file_date")))
    # Each turn gives two dates to look at: its last date and the next month's first date. That is
    # two rows per calendar month, so broadcasting them is bounded by the calendar. One equi-join
    # tags every row of those dates, and one shuffle (partially aggregated) decides each passport.
    looked_at = turns.select("last_file_date", "next_file_date", F.explode(F.array(
        F.struct(F.col("last_file_date").alias("_date"), F.lit(False).alias("_next")),
        F.struct(F.col("next_file_date").alias("_date"), F.lit(True).alias("_next")))).alias("_look"))
    tagged = rows.join(F.broadcast(looked_at.select("last_file_date", "next_file_date", "_look.*")),
                       F.col("file_date") == F.col("_date")) \
        .select("passport_num", "last_file_date", "next_file_date", "_next",
                F.when(~F.col("_next"), F.col("entry_dt")).alias("entry_dt"))
    return (tagged
            .groupBy("passport_num", "last_file_date", "next_file_date")
            .agg(F.max("_next").alias("_kept"), F.min("entry_dt").alias("entry_dt"))
            .where(~F.col("_kept"))
            .select(F.trunc("last_file_date", "month").alias("month"), "last_file_date",
                    "next_file_date", "passport_num", "entry_dt"))
