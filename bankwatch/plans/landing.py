"""Jobs over the landing log: the load queue and its gaps and disorder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankwatch.sources import landing
from bankwatch.sources.tables import LANDING_LOG, read_table


def landings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDING_LOG)


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed files, dated from their names, once each, in load order."""
    return landing.pending_files(landings(spark, root))


def reference_file_pick(spark: SparkSession, root: str) -> DataFrame:
    """The file per feed that choosing by name (not by date) would load next."""
    return landing.reference_file_pick(landings(spark, root))


def missing_feed_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a feed delivered no file."""
    return landing.missing_feed_days(pending_files(spark, root))


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed after a later-dated file of their feed."""
    return landing.late_landings(pending_files(spark, root))


def landing_size_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Feed files that landed more than once with different reported sizes."""
    return landing.size_anomalies(landings(spark, root))


# ---- Reference SQL (DuckDB), used to test the jobs above -----------------------------------

def _file_date_sql(col: str) -> str:
    run = f"regexp_extract({col}, '[0-9]+')"
    return f"CASE WHEN length({run}) = 8 THEN CAST(try_strptime({run}, '%d%m%Y') AS DATE) END"


PENDING_FILES_CTE_SQL = f"""
named AS (
  SELECT file_name, landed_at,
    CASE WHEN starts_with(file_name, 'transactions_') AND ends_with(file_name, '.txt') THEN 'transactions'
         WHEN starts_with(file_name, 'terminals_') AND ends_with(file_name, '.xlsx') THEN 'terminals'
         WHEN starts_with(file_name, 'passport_blacklist_') AND ends_with(file_name, '.xlsx')
              THEN 'passport_blacklist' END AS feed,
    {_file_date_sql('file_name')} AS file_date
  FROM landing_log
),
pending AS (
  SELECT file_name, feed, file_date, min(landed_at) AS first_landed_at, count(*) AS landings
  FROM named WHERE feed IS NOT NULL AND file_date IS NOT NULL GROUP BY file_name, feed, file_date
)"""

PENDING_FILES_SQL = f"""WITH {PENDING_FILES_CTE_SQL}
SELECT *, CAST(row_number() OVER (PARTITION BY feed ORDER BY file_date, file_name) AS INTEGER) AS load_order
FROM pending"""

REFERENCE_FILE_PICK_SQL = f"""WITH named AS (
  SELECT DISTINCT file_name,
    CASE WHEN starts_with(file_name, 'transactions') THEN 'transactions'
         WHEN starts_with(file_name, 'terminals') THEN 'terminals'
         WHEN starts_with(file_name, 'passport_blacklist') THEN 'passport_blacklist' END AS feed,
    {_file_date_sql('file_name')} AS file_date
  FROM landing_log
)
SELECT feed, min(file_name) AS file_name, arg_min(file_date, file_name) AS file_date
FROM named WHERE feed IS NOT NULL AND file_date IS NOT NULL GROUP BY feed"""

MISSING_FEED_DAYS_SQL = f"""WITH {PENDING_FILES_CTE_SQL},
feeds(feed) AS (VALUES ('transactions'), ('terminals'), ('passport_blacklist')),
days AS (SELECT CAST(unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY)) AS DATE) AS d
         FROM pending)
SELECT f.feed, d.d AS missing_date FROM feeds f, days d
WHERE NOT EXISTS (SELECT 1 FROM pending p WHERE p.feed = f.feed AND p.file_date = d.d)"""

LATE_LANDINGS_SQL = f"""WITH {PENDING_FILES_CTE_SQL}
SELECT a.file_name, a.feed, a.file_date, a.first_landed_at, count(*) AS overtaken_by
FROM pending a JOIN pending b ON a.feed = b.feed AND b.file_date > a.file_date
                              AND a.first_landed_at > b.first_landed_at
GROUP BY a.file_name, a.feed, a.file_date, a.first_landed_at"""

LANDING_SIZE_ANOMALIES_SQL = f"""WITH {PENDING_FILES_CTE_SQL}
SELECT l.file_name, n.feed, n.file_date, count(*) AS landings, count(DISTINCT l.size_bytes) AS sizes,
       min(l.landed_at) AS first_landed_at, arg_min(l.size_bytes, (l.landed_at, l.size_bytes)) AS first_size,
       max(l.landed_at) AS last_landed_at, arg_max(l.size_bytes, (l.landed_at, l.size_bytes)) AS last_size
FROM landing_log l
JOIN (SELECT DISTINCT file_name, feed, file_date FROM named
      WHERE feed IS NOT NULL AND file_date IS NOT NULL) n USING (file_name)
GROUP BY l.file_name, n.feed, n.file_date
HAVING count(DISTINCT l.size_bytes) > 1"""
