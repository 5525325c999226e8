"""Terminal history jobs: the type-2 history built from the daily full terminal snapshots.

Snapshot dates are applied in date order (never landing order), each at its midnight. A date
without any terminal file deletes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.functions import minus_one_second
from bankwatch.operators import parsing
from bankwatch.operators.history import (
    CHANGED,
    HistoryUpdate,
    apply_changes,
    history_violations,
    live_versions,
    versions_as_of,
)
from bankwatch.plans import feeds
from bankwatch.schemas import TERMINALS

# The instant of the point-in-time view of terminals.
TERMINALS_AS_OF = dt.datetime(2026, 3, 4, 12, 0, 0)

HISTORY_COLUMNS = (*TERMINALS.columns, "effective_from", "effective_to", "deleted_flg")


def terminal_update(staged: DataFrame, calendar: DataFrame, history: DataFrame | None = None,
                    revive: bool = True) -> HistoryUpdate:
    """Apply staged snapshot rows (``update_dt`` = snapshot midnight) to a terminal history."""
    return apply_changes(staged.select(*TERMINALS.columns, "update_dt"), TERMINALS.keys,
                         TERMINALS.tracked, at="update_dt", history=history,
                         calendar=calendar, revive=revive)


def build_terminal_history(spark: SparkSession, root: str, revive: bool = True) -> HistoryUpdate:
    rows = feeds.terminal_rows(spark, root)
    return terminal_update(parsing.latest_terminals(rows), parsing.snapshot_calendar(rows), revive=revive)


def terminals_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 terminal history with deletions as tombstones and returning terminals revived."""
    return build_terminal_history(spark, root).history.select(*HISTORY_COLUMNS)


def terminals_history_no_revive(spark: SparkSession, root: str) -> DataFrame:
    """The terminal history where a deleted terminal that returns is never restored."""
    return build_terminal_history(spark, root, revive=False).history.select(*HISTORY_COLUMNS)


def classify_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each staged terminal row as new, changed, unchanged or revived against the history so far."""
    staged = build_terminal_history(spark, root).staged
    return staged.select(F.to_date("update_dt").alias("snapshot_date"), "terminal_id", "change_kind")


def terminal_changes(spark: SparkSession, root: str) -> DataFrame:
    """Old and new attributes of every terminal version a snapshot replaced."""
    staged = build_terminal_history(spark, root).staged
    return staged.where(F.col("change_kind") == CHANGED).select(
        F.to_date("update_dt").alias("snapshot_date"), "terminal_id",
        F.col("old_terminal_type").alias("old_type"), F.col("terminal_type").alias("new_type"),
        F.col("old_terminal_city").alias("old_city"), F.col("terminal_city").alias("new_city"),
        F.col("old_terminal_address").alias("old_address"),
        F.col("terminal_address").alias("new_address"))


_CHANGE_PAIRS = (("type", "old_type", "new_type"), ("city", "old_city", "new_city"),
                 ("address", "old_address", "new_address"))


def terminal_blank_variants(spark: SparkSession, root: str) -> DataFrame:
    """Terminal versions opened only because an attribute gained or lost leading or trailing blanks.

    The history compares attributes exactly, so 'City' and 'City ' make a new version, and the
    city-change rule then sees two cities. ``blank_only_columns`` names the attributes that differ
    only in blanks; every other attribute is unchanged.
    """
    same = [F.trim(F.col(old)).eqNullSafe(F.trim(F.col(new))) for _, old, new in _CHANGE_PAIRS]
    blank_only = F.array(*[F.when(~F.col(old).eqNullSafe(F.col(new)), F.lit(name))
                           for name, old, new in _CHANGE_PAIRS])
    changes = terminal_changes(spark, root)
    return (changes.where(same[0] & same[1] & same[2])
            .withColumn("blank_only_columns", F.filter(blank_only, lambda c: c.isNotNull())))


def deleted_terminals(spark: SparkSession, root: str) -> DataFrame:
    """Terminals each snapshot deletes: live before the date, missing from that day's snapshot."""
    gone = build_terminal_history(spark, root).deletions
    return gone.select(F.to_date("deleted_at").alias("snapshot_date"), "terminal_id",
                       minus_one_second("deleted_at").alias("closed_at"))


def live_terminals(spark: SparkSession, root: str) -> DataFrame:
    """Each terminal's open, undeleted version."""
    return live_versions(terminals_history(spark, root)).select(
        *TERMINALS.columns, "effective_from")


def terminals_as_of(spark: SparkSession, root: str, at: dt.datetime = TERMINALS_AS_OF) -> DataFrame:
    """Terminal versions valid and undeleted at an instant."""
    return versions_as_of(terminals_history(spark, root), at).select(
        *TERMINALS.columns, "effective_from", "effective_to")


def history_integrity_violations(spark: SparkSession, root: str) -> DataFrame:
    """Broken invariants of the terminal history; a correct history gives no rows."""
    return history_violations(terminals_history(spark, root), TERMINALS.keys)


# ---- Reference SQL (DuckDB), used to test the jobs above -----------------------------------
# A different formulation from the job: every terminal gets one cell per snapshot date since its
# first appearance, holding its attributes or "absent"; a version starts wherever a cell differs
# from the one before it (gaps and islands).

TERMINAL_STATES_SQL = feeds.TERMINAL_ROWS_SQL + """,
calendar AS (SELECT DISTINCT snapshot_date AS d FROM term_rows WHERE snapshot_date IS NOT NULL),
first_seen AS (SELECT terminal_id, min(snapshot_date) AS d0 FROM term_staged GROUP BY terminal_id),
cells AS (
  SELECT f.terminal_id, c.d, s.terminal_id IS NOT NULL AS present,
         s.terminal_type, s.terminal_city, s.terminal_address
  FROM first_seen f JOIN calendar c ON c.d >= f.d0
  LEFT JOIN term_staged s ON s.terminal_id = f.terminal_id AND s.snapshot_date = c.d
),
cells_prev AS (
  SELECT *, lag(present) OVER w AS p_present, lag(terminal_type) OVER w AS p_type,
         lag(terminal_city) OVER w AS p_city, lag(terminal_address) OVER w AS p_address
  FROM cells WINDOW w AS (PARTITION BY terminal_id ORDER BY d)
),
cell_kinds AS (
  SELECT *, CASE WHEN NOT present AND p_present THEN 'deleted'
                 WHEN NOT present THEN NULL
                 WHEN p_present IS NULL THEN 'new'
                 WHEN NOT p_present THEN 'revived'
                 WHEN terminal_type IS DISTINCT FROM p_type OR terminal_city IS DISTINCT FROM p_city
                      OR terminal_address IS DISTINCT FROM p_address THEN 'changed'
                 ELSE 'unchanged' END AS kind
  FROM cells_prev
),
version_starts AS (
  SELECT terminal_id, d,
         CASE WHEN present THEN terminal_type ELSE p_type END AS terminal_type,
         CASE WHEN present THEN terminal_city ELSE p_city END AS terminal_city,
         CASE WHEN present THEN terminal_address ELSE p_address END AS terminal_address,
         CASE WHEN present THEN 'N' ELSE 'Y' END AS deleted_flg
  FROM cell_kinds WHERE kind IN ('new', 'revived', 'changed', 'deleted')
)"""


def _history_sql(starts: str) -> str:
    return f"""
SELECT terminal_id, terminal_type, terminal_city, terminal_address,
       CAST(d AS TIMESTAMP) AS effective_from,
       COALESCE(CAST(lead(d) OVER (PARTITION BY terminal_id ORDER BY d) AS TIMESTAMP) - INTERVAL 1 SECOND,
                TIMESTAMP '9999-12-31 00:00:00') AS effective_to,
       deleted_flg
FROM {starts}"""


TERMINALS_HISTORY_SQL = f"WITH {TERMINAL_STATES_SQL}\n{_history_sql('version_starts')}"

TERMINALS_HISTORY_NO_REVIVE_SQL = f"""WITH {TERMINAL_STATES_SQL},
first_death AS (SELECT terminal_id, min(d) AS dead FROM version_starts WHERE deleted_flg = 'Y' GROUP BY terminal_id),
kept_starts AS (
  SELECT v.* FROM version_starts v LEFT JOIN first_death x USING (terminal_id)
  WHERE x.dead IS NULL OR v.d <= x.dead
)
{_history_sql('kept_starts')}"""

TERMINAL_HISTORY_CTE_SQL = f"""{TERMINAL_STATES_SQL},
terminal_history AS ({_history_sql('version_starts')})"""

CLASSIFY_SNAPSHOT_ROWS_SQL = f"""WITH {TERMINAL_STATES_SQL}
SELECT d AS snapshot_date, terminal_id, kind AS change_kind FROM cell_kinds WHERE present"""

TERMINAL_CHANGES_SQL = f"""WITH {TERMINAL_STATES_SQL}
SELECT d AS snapshot_date, terminal_id, p_type AS old_type, terminal_type AS new_type,
       p_city AS old_city, terminal_city AS new_city, p_address AS old_address,
       terminal_address AS new_address
FROM cell_kinds WHERE kind = 'changed'"""

DELETED_TERMINALS_SQL = f"""WITH {TERMINAL_STATES_SQL}
SELECT d AS snapshot_date, terminal_id, CAST(d AS TIMESTAMP) - INTERVAL 1 SECOND AS closed_at
FROM cell_kinds WHERE kind = 'deleted'"""

LIVE_TERMINALS_SQL = f"""WITH {TERMINAL_HISTORY_CTE_SQL}
SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from
FROM terminal_history WHERE effective_to = TIMESTAMP '9999-12-31 00:00:00' AND deleted_flg = 'N'"""

TERMINALS_AS_OF_SQL = f"""WITH {TERMINAL_HISTORY_CTE_SQL}
SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from, effective_to
FROM terminal_history
WHERE deleted_flg = 'N' AND effective_from <= TIMESTAMP '2026-03-04 12:00:00'
  AND TIMESTAMP '2026-03-04 12:00:00' <= effective_to"""

HISTORY_VIOLATIONS_SQL = f"""WITH {TERMINAL_HISTORY_CTE_SQL},
h AS (
  SELECT *, lead(effective_from) OVER (PARTITION BY terminal_id ORDER BY effective_from) AS nxt,
         count(*) FILTER (WHERE effective_to = TIMESTAMP '9999-12-31 00:00:00')
           OVER (PARTITION BY terminal_id) AS opens
  FROM terminal_history
)
SELECT terminal_id, effective_from, 'reversed' AS violation FROM h WHERE effective_to < effective_from
UNION ALL
SELECT terminal_id, effective_from, 'two_open' FROM h
WHERE effective_to = TIMESTAMP '9999-12-31 00:00:00' AND opens > 1
UNION ALL
SELECT terminal_id, effective_from, 'not_contiguous' FROM h
WHERE nxt IS NOT NULL AND effective_to <> nxt - INTERVAL 1 SECOND
UNION ALL
SELECT terminal_id, effective_from, 'last_not_open' FROM h
WHERE nxt IS NULL AND effective_to <> TIMESTAMP '9999-12-31 00:00:00'"""

TERMINAL_BLANK_VARIANTS_SQL = f"""WITH changes AS ({TERMINAL_CHANGES_SQL})
SELECT *, list_filter([CASE WHEN old_type IS DISTINCT FROM new_type THEN 'type' END,
                       CASE WHEN old_city IS DISTINCT FROM new_city THEN 'city' END,
                       CASE WHEN old_address IS DISTINCT FROM new_address THEN 'address' END],
                      lambda x: x IS NOT NULL) AS blank_only_columns
FROM changes
WHERE trim(old_type) IS NOT DISTINCT FROM trim(new_type)
  AND trim(old_city) IS NOT DISTINCT FROM trim(new_city)
  AND trim(old_address) IS NOT DISTINCT FROM trim(new_address)"""
