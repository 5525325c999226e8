"""Jobs over the raw feed rows: typed rows, quarantine, and the two insert-only fact tables.

Each job takes a SparkSession and the folder holding the feed tables (``txn_feed``,
``terminal_feed``, ``blacklist_feed``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.operators import blacklist, parsing
from bankwatch.operators.dedup import first_per_key
from bankwatch.sources.tables import BLACKLIST_FEED, TERMINAL_FEED, TXN_FEED, read_table

FACT_COLUMNS = ("trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal")
# Which delivery of an operation (or listing of a passport) is kept: the earliest file date,
# then the smallest file name, then the smallest line.
DELIVERY_ORDER = ("file_date", "file_name", "line_no")
LISTING_ORDER = ("file_date", "file_name", "row_no")


def transaction_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TXN_FEED)


def classified_transactions(spark: SparkSession, root: str) -> DataFrame:
    return parsing.classify_transaction_lines(transaction_lines(spark, root))


def parse_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction lines typed by position; only lines with a valid id, time and amount."""
    return parsing.valid_transactions(classified_transactions(spark, root))


def transaction_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Transaction lines that cannot be loaded, with the first failing check as ``reason``."""
    return parsing.transaction_rejects(classified_transactions(spark, root))


def transactions_fact_from(valid: DataFrame, with_source: bool = False, order: tuple[str, ...] = DELIVERY_ORDER) -> DataFrame:
    """One row per operation id: its first valid delivery in ``order``."""
    keep = [c for c in FACT_COLUMNS if c != "trans_id"]
    first = first_per_key(valid, ["trans_id"], order, keep)
    cols = list(FACT_COLUMNS) + (list(DELIVERY_ORDER) if with_source else [])
    return first.select(*cols)


def load_transactions_fact(spark: SparkSession, root: str) -> DataFrame:
    """The insert-only transaction fact: the first valid delivery of each operation."""
    return transactions_fact_from(parse_transactions(spark, root))


def transactions_with_source(spark: SparkSession, root: str) -> DataFrame:
    """The fact with the file date, file name and line each operation was kept from."""
    return transactions_fact_from(parse_transactions(spark, root), with_source=True)


def classified_blacklist(spark: SparkSession, root: str) -> DataFrame:
    return parsing.classify_blacklist_rows(read_table(spark, root, BLACKLIST_FEED))


def parse_blacklist(spark: SparkSession, root: str) -> DataFrame:
    """Blacklist rows with ISO, day-first or spreadsheet-serial listing dates, repeats kept."""
    return parsing.valid_blacklist(classified_blacklist(spark, root))


def blacklist_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Blacklist rows that cannot be loaded, with the first failing check as ``reason``."""
    return parsing.blacklist_rejects(classified_blacklist(spark, root))


def blacklist_fact_from(valid: DataFrame, with_source: bool = False, order: tuple[str, ...] = LISTING_ORDER) -> DataFrame:
    """One row per passport (exact text): the entry date of its first listing."""
    first = first_per_key(valid, ["passport_num"], order, ["entry_dt"])
    return first.select("passport_num", "entry_dt", *(LISTING_ORDER if with_source else ()))


def load_blacklist_fact(spark: SparkSession, root: str) -> DataFrame:
    """The insert-only blacklist fact: each passport once, with the date of its first listing."""
    return blacklist_fact_from(parse_blacklist(spark, root))


def blacklist_with_source(spark: SparkSession, root: str) -> DataFrame:
    return blacklist_fact_from(parse_blacklist(spark, root), with_source=True)


def terminal_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TERMINAL_FEED)


def classified_terminals(spark: SparkSession, root: str) -> DataFrame:
    return parsing.classify_terminal_rows(terminal_rows(spark, root))


def parse_terminal_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One row per terminal and snapshot date, dated from the file name."""
    return parsing.latest_terminals(terminal_rows(spark, root))


def terminal_snapshot_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Terminal rows that are not staged: ``bad_file_date``, ``no_id`` or ``duplicate``."""
    return parsing.terminal_rejects(classified_terminals(spark, root))


def duplicate_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    """Operation ids on two or more valid lines, how many files carried them, and whether they disagree."""
    valid = parse_transactions(spark, root)
    payload = F.struct(*[F.col(c) for c in FACT_COLUMNS if c != "trans_id"])
    # Two deliveries disagree exactly when the smallest and greatest payloads differ; struct
    # ordering treats NULL fields as equal to each other, as the comparison requires.
    return (valid.groupBy("trans_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("file_name").alias("files"),
                 F.min(payload).alias("_lo"), F.max(payload).alias("_hi"))
            .where(F.col("lines") >= 2)
            .select("trans_id", "lines", "files",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting")))


def late_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Operations kept from a file dated after the operation's own day."""
    fact = transactions_with_source(spark, root)
    return (fact.where(F.to_date("trans_date") < F.col("file_date"))
            .select("trans_id", "trans_date", "file_name", "file_date",
                    F.datediff("file_date", F.to_date("trans_date")).alias("days_late")))


def blacklist_relisted(spark: SparkSession, root: str) -> DataFrame:
    """Passports listed with more than one entry date; only the first listing's date is kept."""
    valid = parse_blacklist(spark, root)
    # The kept date comes from the same aggregate as the first-listing rule of the fact.
    packed = F.min(F.struct(*[F.col(c) for c in LISTING_ORDER], F.col("entry_dt")))
    return (valid.groupBy("passport_num")
            .agg(packed.alias("_first"),
                 F.min("entry_dt").alias("first_entry_dt"),
                 F.max("entry_dt").alias("last_entry_dt"),
                 F.count_distinct("entry_dt").alias("dates"))
            .where(F.col("dates") >= 2)
            .select("passport_num", F.col("_first.entry_dt").alias("kept_entry_dt"),
                    "first_entry_dt", "last_entry_dt", "dates"))


def blacklist_month_rollover(spark: SparkSession, root: str) -> DataFrame:
    """Passports in a month's last blacklist file that the next month's first file no longer lists.

    The files are cumulative from the 1st of the month, so the first file of a month restarts the
    list; this shows what each restart dropped. The fact keeps a passport once listed, so these
    passports stay blacklisted. Dates are file dates that have valid rows, the batches of a date
    taken together, and passports are compared as written.
    """
    return blacklist.month_rollover_drops(parse_blacklist(spark, root))


# ---- Reference SQL (DuckDB) over the feed tables, used to test the jobs above ---------------

def _file_date_sql(col: str) -> str:
    run = f"regexp_extract({col}, '[0-9]+')"
    return f"CASE WHEN length({run}) = 8 THEN CAST(try_strptime({run}, '%d%m%Y') AS DATE) END"


TRANSACTION_LINES_SQL = f"""
txn_lines AS (
  SELECT *,
    {_file_date_sql('file_name')} AS file_date,
    CASE WHEN regexp_full_match(trans_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(trans_date, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(trans_date, '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(trans_date, '%d.%m.%Y %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(amount, '[0-9]{{1,8}}([.,][0-9]{{1,2}})?')
         THEN CAST(replace(amount, ',', '.') AS DECIMAL(10,2)) END AS amt
  FROM txn_feed
),
txn_checked AS (
  SELECT *, CASE WHEN file_date IS NULL THEN 'bad_file_date'
                 WHEN trans_id IS NULL OR trans_id = '' THEN 'no_id'
                 WHEN ts IS NULL THEN 'bad_time'
                 WHEN amt IS NULL THEN 'bad_amount' END AS reason
  FROM txn_lines
),
txn_valid AS (SELECT * FROM txn_checked WHERE reason IS NULL),
txn_kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY file_date, file_name, line_no) AS rn
    FROM txn_valid) WHERE rn = 1
),
fact AS (
  SELECT trans_id, ts AS trans_date, amt, card_num, oper_type, oper_result, terminal FROM txn_kept
)"""

BLACKLIST_ROWS_SQL = f"""
bl_rows AS (
  SELECT *,
    {_file_date_sql('file_name')} AS file_date,
    CASE WHEN regexp_full_match(entry_dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(entry_dt, '%Y-%m-%d')
         WHEN regexp_full_match(entry_dt, '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}') THEN try_strptime(entry_dt, '%d.%m.%Y')
         WHEN regexp_full_match(entry_dt, '[0-9]{{5}}')
              THEN CAST(DATE '1899-12-30' + CAST(entry_dt AS INTEGER) AS TIMESTAMP) END AS entry_ts
  FROM blacklist_feed
),
bl_checked AS (
  SELECT *, CASE WHEN file_date IS NULL THEN 'bad_file_date'
                 WHEN passport_num IS NULL OR passport_num = '' THEN 'no_passport'
                 WHEN entry_ts IS NULL THEN 'bad_date' END AS reason
  FROM bl_rows
),
bl_valid AS (SELECT * FROM bl_checked WHERE reason IS NULL),
blacklist_fact AS (
  SELECT passport_num, entry_ts AS entry_dt FROM (
    SELECT *, row_number() OVER (PARTITION BY passport_num ORDER BY file_date, file_name, row_no) AS rn
    FROM bl_valid) WHERE rn = 1
)"""

TERMINAL_ROWS_SQL = f"""
term_rows AS (SELECT *, {_file_date_sql('file_name')} AS snapshot_date FROM terminal_feed),
term_ranked AS (
  SELECT *, CASE WHEN snapshot_date IS NOT NULL AND terminal_id IS NOT NULL AND terminal_id <> ''
                 THEN row_number() OVER (PARTITION BY snapshot_date IS NOT NULL AND terminal_id IS NOT NULL
                                         AND terminal_id <> '', terminal_id, snapshot_date
                                         ORDER BY file_name DESC, row_no DESC) END AS rn
  FROM term_rows
),
term_staged AS (SELECT * FROM term_ranked WHERE rn = 1)"""

PARSE_TRANSACTIONS_SQL = f"""WITH {TRANSACTION_LINES_SQL}
SELECT file_name, line_no, file_date, trans_id, ts AS trans_date, amt, card_num, oper_type,
       oper_result, terminal
FROM txn_valid"""

TRANSACTION_REJECTS_SQL = f"""WITH {TRANSACTION_LINES_SQL}
SELECT file_name, line_no, trans_id, trans_date, amount, reason FROM txn_checked WHERE reason IS NOT NULL"""

TRANSACTIONS_FACT_SQL = f"""WITH {TRANSACTION_LINES_SQL}
SELECT * FROM fact"""

PARSE_BLACKLIST_SQL = f"""WITH {BLACKLIST_ROWS_SQL}
SELECT file_name, row_no, file_date, passport_num, entry_ts AS entry_dt FROM bl_valid"""

BLACKLIST_REJECTS_SQL = f"""WITH {BLACKLIST_ROWS_SQL}
SELECT file_name, row_no, entry_dt, passport_num, reason FROM bl_checked WHERE reason IS NOT NULL"""

BLACKLIST_FACT_SQL = f"""WITH {BLACKLIST_ROWS_SQL}
SELECT * FROM blacklist_fact"""

TERMINAL_SNAPSHOTS_SQL = f"""WITH {TERMINAL_ROWS_SQL}
SELECT terminal_id, CAST(snapshot_date AS TIMESTAMP) AS update_dt, terminal_type, terminal_city,
       terminal_address, file_name, row_no
FROM term_staged"""

TERMINAL_REJECTS_SQL = f"""WITH {TERMINAL_ROWS_SQL}
SELECT file_name, row_no, terminal_id,
       CASE WHEN snapshot_date IS NULL THEN 'bad_file_date'
            WHEN terminal_id IS NULL OR terminal_id = '' THEN 'no_id'
            ELSE 'duplicate' END AS reason
FROM term_ranked WHERE rn IS NULL OR rn > 1"""

DUPLICATE_IDS_SQL = f"""WITH {TRANSACTION_LINES_SQL}
SELECT trans_id, count(*) AS lines, count(DISTINCT file_name) AS files,
       count(DISTINCT (ts, amt, card_num, oper_type, oper_result, terminal)) > 1 AS conflicting
FROM txn_valid GROUP BY trans_id HAVING count(*) >= 2"""

LATE_TRANSACTIONS_SQL = f"""WITH {TRANSACTION_LINES_SQL}
SELECT trans_id, ts AS trans_date, file_name, file_date,
       CAST(date_diff('day', CAST(ts AS DATE), file_date) AS INTEGER) AS days_late
FROM txn_kept WHERE CAST(ts AS DATE) < file_date"""

BLACKLIST_RELISTED_SQL = f"""WITH {BLACKLIST_ROWS_SQL}
SELECT v.passport_num, f.entry_dt AS kept_entry_dt, min(v.entry_ts) AS first_entry_dt,
       max(v.entry_ts) AS last_entry_dt, count(DISTINCT v.entry_ts) AS dates
FROM bl_valid v JOIN blacklist_fact f USING (passport_num)
GROUP BY v.passport_num, f.entry_dt HAVING count(DISTINCT v.entry_ts) >= 2"""

BLACKLIST_MONTH_ROLLOVER_SQL = f"""WITH {BLACKLIST_ROWS_SQL},
v AS (SELECT passport_num, entry_ts AS entry_dt, file_date FROM bl_valid),
bounds AS (SELECT date_trunc('month', file_date) AS month, min(file_date) AS first_date,
                  max(file_date) AS last_date FROM v GROUP BY 1),
turns AS (SELECT m.month, m.last_date, n.first_date AS next_date
          FROM bounds m JOIN bounds n ON n.month = m.month + INTERVAL 1 MONTH)
SELECT CAST(t.month AS DATE) AS month, t.last_date AS last_file_date, t.next_date AS next_file_date,
       v.passport_num, min(v.entry_dt) AS entry_dt
FROM turns t JOIN v ON v.file_date = t.last_date
WHERE NOT EXISTS (SELECT 1 FROM v w WHERE w.file_date = t.next_date AND w.passport_num = v.passport_num)
GROUP BY ALL"""
