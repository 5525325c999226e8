"""Type-2 slowly changing dimensions without MERGE: many loads applied in one pass.

A history row is a version of a key: its attributes, ``effective_from``, ``effective_to`` (closed
at both ends, in whole seconds) and ``deleted_flg``. The open version ends at ``OPEN_END``. A
deletion is an open *tombstone*: the last attributes with ``deleted_flg = 'Y'``.

``apply_changes`` applies any number of staged loads at once. The staged rows of every load, and
the open versions already in the history, form one time-ordered event stream per key. A window
over each key finds the change points, and a calendar of full snapshots reveals where a key went
missing. Applying the loads one after another gives the same history, but this way a backlog of
days costs one shuffle of the open versions, not one per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.functions import differs, minus_one_second, ts_lit
from bankwatch.schemas import OPEN_END

# Join key given to the open versions of the existing history when looking up the next snapshot:
# it sorts before every real snapshot, so its successor in the calendar is the first snapshot.
BEFORE_ALL = dt.datetime(1, 1, 1)

NEW, CHANGED, UNCHANGED, REVIVED = "new", "changed", "unchanged", "revived"


@dataclass
class HistoryUpdate:
    """What one application of staged loads produced."""

    history: DataFrame       # the complete new history
    touched: DataFrame       # versions of keys that had an open version or a staged row
    staged: DataFrame        # each staged row with change_kind and the attributes it replaces
    deletions: DataFrame     # keys deleted by a snapshot: keys, deleted_at (the snapshot time)


def _next_snapshot(calendar: DataFrame) -> DataFrame:
    """Each snapshot time with the following one. One row per snapshot day, so it is broadcast."""
    spark = calendar.sparkSession
    before = spark.createDataFrame([(BEFORE_ALL,)], "snapshot_ts timestamp_ntz")
    # The calendar holds one row per day; ordering it in a single task is cheap and bounded.
    ordered = Window.orderBy("snapshot_ts")
    cal = calendar.select("snapshot_ts").unionByName(before).distinct()
    return F.broadcast(cal.withColumn("_nxt", F.lead("snapshot_ts").over(ordered))
                       .withColumnRenamed("snapshot_ts", "_cal"))


def apply_changes(changes: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                  at: str = "update_dt", history: DataFrame | None = None,
                  calendar: DataFrame | None = None, revive: bool = True) -> HistoryUpdate:
    """Apply staged rows to a history.

    ``changes`` holds ``keys + tracked + at``, at most one row per key and time; every time must be
    later than the existing history's versions. When ``calendar`` (column ``snapshot_ts``) lists
    the loads that were *full snapshots*, a live key missing from one of them is deleted there;
    without it nothing is deleted (an unknown snapshot must not delete everything).

    Per key and staged row: no version yet opens one; differing attributes close the open
    version one second earlier and open a new one; equal attributes change nothing; a tombstone
    followed by a row is revived, unless ``revive`` is False, in which case a deleted key stays
    deleted for good.
    """
    keys, tracked = list(keys), list(tracked)
    present = changes.select(*keys, *tracked, F.col(at).alias("_ts"),
                             F.lit("P").alias("_kind"), F.col(at).alias("_cal"))
    events = present
    if history is not None:
        prior = history.where(F.col("effective_to") == ts_lit(OPEN_END)).select(
            *keys, *tracked, F.col("effective_from").alias("_ts"),
            F.when(F.col("deleted_flg") == "Y", "T").otherwise("L").alias("_kind"),
            ts_lit(BEFORE_ALL).alias("_cal"))
        events = prior.unionByName(present)
    if calendar is not None:
        events = events.join(_next_snapshot(calendar), "_cal", "left")
    else:
        events = events.withColumn("_nxt", F.lit(None).cast("timestamp_ntz"))

    by_key = Window.partitionBy(*keys).orderBy("_ts", F.col("_kind") == "P")
    prev_kind = F.lag("_kind").over(by_key)
    prev_nxt = F.lag("_nxt").over(by_key)
    prev_attrs = [F.lag(c).over(by_key) for c in tracked]
    next_ts = F.lead("_ts").over(by_key)
    ev = events.select(
        "*",
        *[p.alias(f"_old_{c}") for p, c in zip(prev_attrs, tracked)],
        prev_kind.alias("_prev_kind"), prev_nxt.alias("_prev_nxt"), next_ts.alias("_next_ts"))

    kind = (F.when(F.col("_kind") != "P", None)
            .when(F.col("_prev_kind").isNull(), NEW)
            .when(F.col("_prev_kind") == "T", REVIVED)
            .when(F.col("_prev_nxt").isNotNull() & (F.col("_prev_nxt") < F.col("_ts")), REVIVED)
            .when(differs([F.col(c) for c in tracked], [F.col(f"_old_{c}") for c in tracked]), CHANGED)
            .otherwise(UNCHANGED))
    deleted_at = F.when(F.col("_kind").isin("P", "L") & F.col("_nxt").isNotNull()
                        & (F.col("_next_ts").isNull() | (F.col("_next_ts") > F.col("_nxt"))),
                        F.col("_nxt"))
    ev = ev.withColumn("change_kind", kind).withColumn("_deleted_at", deleted_at)

    # Each event opens at most two versions: its own (a staged change, or an existing open
    # version kept as it is) and a tombstone where the key next went missing.
    def version(start: Column, flag: Column, cond: Column) -> Column:
        return F.when(cond, F.struct(start.alias("effective_from"), *[F.col(c) for c in tracked],
                                     flag.alias("deleted_flg")))

    own = version(F.col("_ts"), F.when(F.col("_kind") == "T", "Y").otherwise("N"),
                  (F.col("_kind") != "P") | F.col("change_kind").isin(NEW, CHANGED, REVIVED))
    tomb = version(F.col("_deleted_at"), F.lit("Y"), F.col("_deleted_at").isNotNull())
    starts = ev.select(*keys, F.inline(F.filter(F.array(own, tomb), lambda v: v.isNotNull())))

    # Same partitioning as above, so Spark sorts again but does not shuffle again.
    by_start = Window.partitionBy(*keys).orderBy("effective_from")
    if not revive:
        dead_from = F.min(F.when(F.col("deleted_flg") == "Y", F.col("effective_from"))).over(
            Window.partitionBy(*keys))
        starts = (starts.withColumn("_dead_from", dead_from)
                  .where(F.col("_dead_from").isNull() | (F.col("effective_from") <= F.col("_dead_from"))))
        ev = ev.withColumn("_dead_from", F.min(F.coalesce(
            F.when(F.col("_kind") == "T", F.col("_ts")), F.col("_deleted_at"))).over(
            Window.partitionBy(*keys)))
    versions = starts.withColumn("effective_to", F.coalesce(
        minus_one_second(F.lead("effective_from").over(by_start)), ts_lit(OPEN_END)))
    touched = versions.select(*keys, *tracked, "effective_from", "effective_to", "deleted_flg")
    versions = touched
    if history is not None:
        # Closed versions never change again; they pass through without being shuffled.
        closed = history.where(F.col("effective_to") != ts_lit(OPEN_END)).select(*touched.columns)
        versions = closed.unionByName(touched)

    staged = ev.where(F.col("_kind") == "P").select(
        *keys, *tracked, F.col("_ts").alias(at), "change_kind",
        *[F.col(f"_old_{c}").alias(f"old_{c}") for c in tracked])
    deletions = ev.where(F.col("_deleted_at").isNotNull())
    if not revive:
        deletions = deletions.where(F.col("_dead_from").isNull()
                                    | (F.col("_deleted_at") <= F.col("_dead_from")))
    deletions = deletions.select(*keys, F.col("_deleted_at").alias("deleted_at"))
    return HistoryUpdate(history=versions, touched=touched, staged=staged, deletions=deletions)


def live_versions(history: DataFrame) -> DataFrame:
    """Open, undeleted versions: the current state of each key."""
    return history.where((F.col("effective_to") == ts_lit(OPEN_END)) & (F.col("deleted_flg") == "N"))


def versions_as_of(history: DataFrame, at) -> DataFrame:
    """Undeleted versions valid at an instant, both ends inclusive."""
    ts = ts_lit(at)
    return history.where((F.col("deleted_flg") == "N") & (F.col("effective_from") <= ts)
                         & (ts <= F.col("effective_to")))


def history_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Versions breaking the history's invariants: keys, effective_from, violation.

    ``reversed`` (ends before it starts), ``two_open`` (on each open version of a key that has
    more than one), ``not_contiguous`` (does not end one second before the next version starts)
    and ``last_not_open`` (a key's last version is closed). A correct history gives no rows.
    """
    keys = list(keys)
    ordered = Window.partitionBy(*keys).orderBy("effective_from")
    whole = Window.partitionBy(*keys)
    is_open = F.col("effective_to") == ts_lit(OPEN_END)
    history = history.select(*keys, "effective_from", "effective_to",
                             F.lead("effective_from").over(ordered).alias("_next_from"),
                             F.sum(is_open.cast("int")).over(whole).alias("_opens"))
    nxt, opens = F.col("_next_from"), F.col("_opens")
    checks = F.array(
        F.when(F.col("effective_to") < F.col("effective_from"), F.lit("reversed")),
        F.when(is_open & (opens > 1), F.lit("two_open")),
        F.when(nxt.isNotNull() & (F.col("effective_to") != minus_one_second(nxt)), F.lit("not_contiguous")),
        F.when(nxt.isNull() & ~is_open, F.lit("last_not_open")),
    )
    return history.select(*keys, "effective_from",
                          F.explode(F.filter(checks, lambda v: v.isNotNull())).alias("violation"))
