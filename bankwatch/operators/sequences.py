"""Per-day operation sequences of a card and of a client.

Every window is bounded by the calendar day: a card's (or client's) operations of one day, ordered
by time and then operation id, so operations in the same second have a fixed order.

A window partition is processed by one task, so a card or client holding a large share of a day's
operations would load one task with all of them. Groups above ``hot_rows`` operations (counted
with a map-side-combined aggregate) are therefore split into time buckets of ``bucket_seconds``.
The window runs per bucket, and the rows at bucket edges are repaired from a small per-bucket
summary: the last three operations before the bucket, the first one after it, and the number of
operations in earlier buckets. The result is exactly that of one window over the whole group.
Ordinary groups form a single bucket and take the plain window.

The counts and summaries read the operations again, a few columns of all and the rest of busy groups
only. Pass a written table, so that this repeats a scan and not the joins before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.functions import seconds_between

# Groups with more operations in one day than this are split into time buckets.
HOT_GROUP_ROWS = 1_000_000
BUCKET_SECONDS = 60
# Groups are counted one by one only in those of this many hash ranges that hold more than a busy group's rows.
GROUP_RANGES = 4096

DAY = ("day",)
CARD, CLIENT = "card_num", "client_id"
# Values of the previous operations, and of the next one, that the rules read.
PREV_FIELDS = {"trans_id": "trans_id", "trans_date": "trans_date", "result": "oper_result", "amt": "amt"}
NEXT_FIELDS = {"trans_id": "trans_id", "trans_date": "trans_date", "city": "terminal_city"}
LAGS = 3


def busy_groups(ops: DataFrame, group: Sequence[str], hot_rows: int) -> DataFrame:
    """The groups with more than ``hot_rows`` rows.

    A card has about one operation a day, so counting every group would shuffle the whole table. Ranges of
    groups are counted first; one without that many rows cannot hold a busy group.
    """
    ranged = ops.select(*group, F.pmod(F.xxhash64(*group), F.lit(GROUP_RANGES)).alias("_range"))
    full = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows).select("_range")
    counts = ranged.join(F.broadcast(full), "_range", "left_semi").groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > hot_rows).select(*group)


def bucketed(ops: DataFrame, group: Sequence[str], hot_rows: int, bucket_seconds: int,
             base: DataFrame | None = None) -> DataFrame:
    """Adds ``_hot`` (the group has more than ``hot_rows`` rows) and ``_bucket`` (0 unless hot).

    Buckets follow ``trans_date``, so their order agrees with the operations' order. The hot
    groups are few (at most rows / ``hot_rows``), which bounds the broadcast list. ``base`` has the same
    rows as ``ops`` and is what the counts read.
    """
    hot = busy_groups(ops if base is None else base, group, hot_rows).withColumn("_hot", F.lit(True))
    flagged = ops.join(F.broadcast(hot), list(group), "left").withColumn(
        "_hot", F.coalesce(F.col("_hot"), F.lit(False)))
    since_midnight = F.timestamp_diff("SECOND", F.col("day").cast("timestamp_ntz"), F.col("trans_date"))
    bucket = F.when(F.col("_hot"), F.floor(since_midnight / bucket_seconds)).otherwise(F.lit(0))
    return flagged.withColumn("_bucket", bucket.cast("bigint"))


def _in_bucket(group: Sequence[str], tie: Sequence[str]):
    # _hot depends on the group alone, so partitioning by it changes nothing but lets a filter
    # on it move below the window. Joins on the same keys need no further shuffle.
    keys = [*group, "_hot", "_bucket"]
    return (Window.partitionBy(*keys).orderBy("trans_date", "trans_id", *tie),
            Window.partitionBy(*keys))


def with_client_sequence(ops: DataFrame, tie: Sequence[str] = (), hot_rows: int = HOT_GROUP_ROWS,
                         bucket_seconds: int = BUCKET_SECONDS, within: Sequence[str] = DAY) -> DataFrame:
    """Adds ``seq_no``: the operation's place among its client's operations of the day.

    ``within`` has the columns that a sequence stays within, ``day`` among them.
    """
    columns, group = ops.columns, [*within, CLIENT]
    w, _ = _in_bucket(group, tie)
    x = bucketed(ops, group, hot_rows, bucket_seconds)
    sizes = (x.where(F.col("_hot")).groupBy(*group, "_hot", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
             .withColumn("_offset", F.sum("_size").over(
                 Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
             .drop("_size"))
    x = x.withColumn("_rn", F.row_number().over(w)).join(sizes, [*group, "_hot", "_bucket"], "left")
    seq = (F.col("_rn") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int")
    return x.select(*columns, seq.alias("seq_no"))


def with_card_neighbours(ops: DataFrame, tie: Sequence[str] = (), hot_rows: int = HOT_GROUP_ROWS,
                         bucket_seconds: int = BUCKET_SECONDS, within: Sequence[str] = DAY,
                         base: DataFrame | None = None) -> DataFrame:
    """Adds the card's next operation and its three previous ones within the day.

    Columns: ``next_trans_id``, ``next_trans_date``, ``next_city``, ``gap_seconds`` and, for
    i = 1..3, ``prev{i}_trans_id``, ``prev{i}_trans_date``, ``prev{i}_result``, ``prev{i}_amt``;
    ``span_seconds`` is the time since the third previous operation. ``base`` has the same operations
    as ``ops``, before columns were added to them; the counts and summaries read it.
    """
    columns, group = ops.columns, [*within, CARD]
    base = ops if base is None else base
    w, whole = _in_bucket(group, tie)
    local = [F.lead(src).over(w).alias(f"_next_{name}") for name, src in NEXT_FIELDS.items()]
    for i in range(1, LAGS + 1):
        local += [F.lag(src, i).over(w).alias(f"_prev{i}_{name}") for name, src in PREV_FIELDS.items()]
    places = [F.row_number().over(w).alias("_rn"), F.count(F.lit(1)).over(whole).alias("_cnt")]
    x = bucketed(ops, group, hot_rows, bucket_seconds, base).select("*", *local, *places)

    # Edges of the hot groups' buckets: the first row, and the last LAGS rows.
    rn, cnt = F.col("_rn"), F.col("_cnt")
    head = F.struct(*[F.col(src).alias(name) for name, src in NEXT_FIELDS.items()])
    tail = F.struct(rn.alias("_rn"), *[F.col(src).alias(name) for name, src in PREV_FIELDS.items()])
    edges = (bucketed(base, group, hot_rows, bucket_seconds).where(F.col("_hot")).select("*", *places)
             .where((rn == 1) | (rn > cnt - LAGS))
             .groupBy(*group, "_hot", "_bucket")
             .agg(F.max(F.when(rn == 1, head)).alias("_head"),
                  F.sort_array(F.collect_list(F.when(rn > cnt - LAGS, tail))).alias("_tail")))
    by_bucket = Window.partitionBy(*group).orderBy("_bucket")
    # Every bucket holds at least one row, so the LAGS rows before a bucket lie in the LAGS
    # buckets before it.
    edges = edges.select(*group, "_hot", "_bucket",
                         F.lead("_head").over(by_bucket).alias("_after"),
                         F.flatten(F.collect_list("_tail").over(by_bucket.rowsBetween(-LAGS, -1)))
                         .alias("_before"))
    x = x.join(edges, [*group, "_hot", "_bucket"], "left")

    def prev(i: int, name: str) -> Column:
        # Counted from the end of the rows before the bucket: -1 is the one just before it.
        earlier = F.try_element_at(F.col("_before"), F.least(rn - i - 1, F.lit(-1)).cast("int"))
        return F.when(rn > i, F.col(f"_prev{i}_{name}")).otherwise(earlier[name])

    def nxt(name: str) -> Column:
        return F.when(rn < cnt, F.col(f"_next_{name}")).otherwise(F.col("_after")[name])

    out = [nxt(name).alias(f"next_{name}") for name in NEXT_FIELDS]
    for i in range(1, LAGS + 1):
        out += [prev(i, name).alias(f"prev{i}_{name}") for name in PREV_FIELDS]
    return (x.select(*columns, *out)
            .withColumn("gap_seconds", seconds_between("trans_date", "next_trans_date"))
            .withColumn("span_seconds", seconds_between("prev3_trans_date", "trans_date")))


def with_sequences(ops: DataFrame, tie: Sequence[str] = (), hot_rows: int = HOT_GROUP_ROWS,
                   bucket_seconds: int = BUCKET_SECONDS, within: Sequence[str] = DAY) -> DataFrame:
    numbered = with_client_sequence(ops, tie, hot_rows, bucket_seconds, within)
    return with_card_neighbours(numbered, tie, hot_rows, bucket_seconds, within, base=ops)
