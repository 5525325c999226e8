"""The daily load and the cumulative fraud report, as jobs that write a warehouse folder.

Layout under the warehouse folder (every table is Parquet):

    staging/<dim>/load_id=              the source state that a load read, in buckets of keys; the latest counts
    facts/transactions/day=...          insert-only, appended, each row with the load that wrote it
    facts/passport_blacklist/           insert-only, appended, as above
    history/<dim>/part=closed/load_id=  versions closed by a load; never rewritten
    history/<dim>/part=open/load_id=    the open versions after a load (one row per key); of a source table, only
                                        the buckets of keys that the load changed
    digests/load_id=...                 a digest of each bucket of a source table that a load changed
    rejects/<feed>/load_id=...          quarantined rows with their reason
    ledger/load_id=...                  the files a load consumed, with their rows read, rejected and added
    control/load_id=...                 per-table watermarks; written last, it commits the load
    mart/rep_fraud/event_day=...        the cumulative fraud report, each row with the run that wrote it
    mart_backfills/                     the days a backfill replaced; written last, it commits the backfill
    control_report/run_id=...           the report watermark, written after the append

A load is visible only once its control rows exist. Readers of facts, histories, rejects and the
ledger keep only committed load ids, so a run that fails half-way leaves nothing that counts, and its
retry loads the same files again. Fact appends skip keys already present. One run loads every pending
date at once; the result equals loading them one by one in date order.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankwatch.functions import change_time, date_lit, file_date, ts_lit
from bankwatch.operators import enrich, parsing
from bankwatch.operators.incremental import new_rows
from bankwatch.operators.source_history import apply_state
from bankwatch.plans import dimensions, feeds, fraud, terminals
from bankwatch.plans.ledger import load_ledger, run_after
from bankwatch.schemas import DIMENSIONS, OPEN_END, SOURCE_DIMENSIONS, TERMINALS, WATERMARK_START, DimensionSpec, history_schema
from bankwatch.session import scratch_path
from bankwatch.sources.landing import feed_of, pending_files
from bankwatch.sources.tables import (
    BLACKLIST_FEED,
    LANDING_LOG,
    TERMINAL_FEED,
    TXN_FEED,
    read_if_there,
    read_table,
)

MARK_TABLES = ("terminals", "cards", "accounts", "clients")
REPORT_TABLE = "rep_fraud"
# The open versions of a source table lie in this many buckets of keys, and a load rewrites only the changed ones.
# The number stays the same for the life of a warehouse.
SOURCE_BUCKETS = 16
# The first and last day that the backfill job evaluates again.
BACKFILL_DAYS = (dt.date(2026, 3, 1), dt.date(2026, 3, 10))
CONTROL_SCHEMA = "table_name string, last_update_dt timestamp_ntz, load_id string"
DIGEST_SCHEMA = "table_name string, bucket int, digest bigint, load_id string"
FACT_SCHEMAS = {
    "transactions": "trans_id string, trans_date timestamp_ntz, amt decimal(10,2), card_num string, oper_type string, oper_result string, "
                    "terminal string, file_name string, load_id string, day date",
    "passport_blacklist": "passport_num string, entry_dt timestamp_ntz, file_name string, load_id string"}
REPORT_SCHEMA = ("event_dt timestamp_ntz, passport_num string, fio string, phone string, event_type string, "
                 "report_dt timestamp_ntz")


@dataclass
class FeedBatch:
    """Rows of landed feed files: transaction lines, terminal rows, blacklist rows (all text).

    ``files`` lists the landed files (``file_name``), so that those without rows count as loaded too.
    """

    txn_lines: DataFrame
    terminal_rows: DataFrame
    blacklist_rows: DataFrame
    files: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> "FeedBatch":
        return cls(read_table(spark, root, TXN_FEED), read_table(spark, root, TERMINAL_FEED),
                   read_table(spark, root, BLACKLIST_FEED), read_table(spark, root, LANDING_LOG))

    def restricted(self, files: DataFrame) -> "FeedBatch":
        """Only the rows of the given files (column ``file_name``)."""
        keep = files.select("file_name").distinct()
        return FeedBatch(*(df.join(keep, "file_name", "left_semi")
                           for df in (self.txn_lines, self.terminal_rows, self.blacklist_rows)), files=keep)


@dataclass
class Sources:
    """The whole source tables as one load reads them; a table that could not be read is None.

    ``read_at`` is the time of the load, from which deletions count; without it, one second after the
    latest change.
    """

    cards: DataFrame | None
    accounts: DataFrame | None
    clients: DataFrame | None
    read_at: dt.datetime | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> "Sources":
        return cls(*(dimensions.source(spark, root, spec) for spec in SOURCE_DIMENSIONS))

    def of(self, name: str) -> DataFrame | None:
        return {"cards": self.cards, "accounts": self.accounts, "clients": self.clients}[name]


class Warehouse:
    """Paths and committed state of one warehouse folder.

    The loads committed at the time of a call count, or only those of ``loads`` (rows of ``control``).
    """

    def __init__(self, spark: SparkSession, root: str, loads: list | None = None):
        self.spark, self.root, self._loads = spark, root.rstrip("/"), loads
        self._digests: dict[str, dict[int, tuple[str, int]]] | None = None

    def as_now(self) -> "Warehouse":
        """The warehouse as it is now: loads committed later stay hidden, so it can be read while they run."""
        return Warehouse(self.spark, self.root, self.control())

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, *parts: str, schema: str | None = None) -> DataFrame | None:
        return read_if_there(self.spark, self.path(*parts), schema)

    def control(self) -> list:
        """Committed watermark rows of every load (a few rows per load)."""
        if self._loads is not None:
            return self._loads
        df = self._read("control", schema=CONTROL_SCHEMA)
        return [] if df is None else df.collect()

    def committed(self) -> list[str]:
        return sorted({r["load_id"] for r in self.control()})

    def marks(self) -> dict[str, dt.datetime]:
        rows = self.control()
        out = {t: WATERMARK_START for t in MARK_TABLES}
        for r in sorted(rows, key=lambda r: r["load_id"]):
            out[r["table_name"]] = r["last_update_dt"]
        return out

    def _committed_rows(self, *parts: str) -> DataFrame | None:
        df = self._read(*parts)
        ids = self.committed()
        if df is None or not ids:
            return None
        return df.where(F.col("load_id").isin(ids)).drop("load_id")

    def history(self, name: str) -> DataFrame | None:
        """The full history: every committed closed version plus the latest open set."""
        ids = self.committed()
        spec = next(spec for spec in DIMENSIONS if spec.name == name)
        places = "part string, load_id string" + ("" if spec is TERMINALS else ", bucket int")
        df = self._read("history", name, schema=f"{history_schema(spec)}, {places}") if ids else None
        if df is None:
            return None
        df = df.where(F.col("load_id").isin(ids))
        if spec is not TERMINALS:
            closed = df.where(F.col("part") == "closed").drop("part", "load_id", "bucket")
            return closed.unionByName(self.open_versions(spec, self.digests()[name]))
        latest_open = df.where(F.col("part") == "open").agg(F.max("load_id")).scalar()
        current = (F.col("part") == "closed") | (F.col("load_id") == latest_open)
        return df.where(current).drop("part", "load_id")

    def digests(self) -> dict[str, dict[int, tuple[str, int]]]:
        """For each source table and bucket, the load that last changed it and the digest of what it read."""
        if self._digests is not None:
            return self._digests
        df = self._read("digests", schema=DIGEST_SCHEMA)
        found: dict[str, dict[int, tuple[str, int]]] = {spec.name: {} for spec in SOURCE_DIMENSIONS}
        if df is not None:
            latest = (df.where(F.col("load_id").isin(self.committed())).groupBy("table_name", "bucket")
                      .agg(F.max(F.struct("load_id", "digest")).alias("last")))
            for row in latest.collect():  # at most SOURCE_BUCKETS rows for each table
                found[row["table_name"]][row["bucket"]] = tuple(row["last"])
        if self._loads is not None:
            self._digests = found
        return found

    def open_versions(self, spec: DimensionSpec, held: dict[int, tuple[str, int]]) -> DataFrame:
        """The open version of each key of a source table, tombstones included, in the buckets given.

        Reads only these buckets' folders, each from the load that last changed it.
        """
        folders = [self.path("history", spec.name, "part=open", f"load_id={load_id}", f"bucket={b}") for b, (load_id, _) in held.items()]
        read = self.spark.read.schema(history_schema(spec))
        return read.parquet(*folders) if folders else self.spark.createDataFrame([], history_schema(spec))

    def facts(self, name: str) -> DataFrame | None:
        """The rows of a fact with the file each came from and its load; None before the first load."""
        df = self._read("facts", name, schema=FACT_SCHEMAS[name])
        ids = self.committed()
        return None if df is None or not ids else df.where(F.col("load_id").isin(ids))

    def fact(self, name: str) -> DataFrame | None:
        df = self.facts(name)
        return None if df is None else df.drop("day", "file_name", "load_id")

    def days(self, first: dt.date, last: dt.date) -> DataFrame:
        """The transactions of a range of days; only their partitions are read."""
        return self.facts("transactions").where(F.col("day").between(date_lit(first), date_lit(last))).drop("day", "file_name", "load_id")

    def latest_day(self) -> DataFrame | None:
        """The transactions of the latest day; only that day's partition is read."""
        df = self.facts("transactions")
        if df is None:
            return None
        latest = df.agg(F.max("day")).first()[0]
        return df.where(F.col("day") == F.lit(latest)).drop("day", "file_name", "load_id")

    def ledger(self) -> DataFrame | None:
        return self._committed_rows("ledger")

    def rejects(self, feed: str) -> DataFrame | None:
        return self._committed_rows("rejects", feed)

    def mart(self) -> DataFrame | None:
        """The report: a committed backfill hides what earlier runs wrote for its days."""
        df = self._read("mart", REPORT_TABLE, schema=f"{REPORT_SCHEMA}, run_id string, backfill boolean, event_day date")
        if df is None:
            return None
        backfills = self._read("mart_backfills")
        done = [] if backfills is None else backfills.collect()  # one row per backfill
        shown = ~F.col("backfill") | F.col("run_id").isin([b["run_id"] for b in done])
        for b in done:
            days = F.col("event_day").between(date_lit(b["first_day"]), date_lit(b["last_day"]))
            shown = shown & ~(days & (F.col("run_id") < b["run_id"]))
        return df.where(shown).drop("event_day", "run_id", "backfill")

    def report_mark(self) -> dt.datetime:
        df = self._read("control_report", schema="table_name string, last_update_dt timestamp_ntz, run_id string")
        if df is None:
            return WATERMARK_START
        row = df.agg(F.max("last_update_dt")).first()
        return row[0] or WATERMARK_START


def _new_run_id() -> str:
    return f"{dt.datetime.now():%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _new_load_id(wh: Warehouse) -> str:
    seq = len(wh.committed()) + 1
    return f"{seq:08d}-{uuid.uuid4().hex[:8]}"


def _append_fact(wh: Warehouse, name: str, batch: DataFrame, key: str, load_id: str, partition: str | None = None):
    existing = wh.fact(name)
    new = (batch if existing is None else new_rows(batch, existing, [key])).withColumn("load_id", F.lit(load_id))
    if partition:
        new.withColumn(partition, F.to_date("trans_date")).write.mode("append") \
            .partitionBy(partition).parquet(wh.path("facts", name))
    else:
        new.write.mode("append").parquet(wh.path("facts", name))


def _write_history(wh: Warehouse, name: str, touched: DataFrame, load_id: str):
    part = F.when(F.col("effective_to") == ts_lit(OPEN_END), "open").otherwise("closed")
    (touched.withColumn("part", part).withColumn("load_id", F.lit(load_id))
     .write.mode("append").partitionBy("part", "load_id").parquet(wh.path("history", name)))


def _max_ts(df: DataFrame, column: str):
    return df.agg(F.max(column)).first()[0]


def load_sources(wh: Warehouse, sources: Sources, marks: dict[str, dt.datetime], load_id: str) -> dict[str, dt.datetime]:
    """Bring the histories of the source tables to the states read; returns the new marks.

    A state is staged first, so that the history and the mark come from one reading of a live source. Its
    digest tells which buckets of keys differ from the last state: only their open versions are read and
    written again. Nothing counts before the load's control rows are written.
    """
    held = wh.digests()

    def load(spec: DimensionSpec) -> tuple[dt.datetime, list[tuple]]:
        state, (key,) = sources.of(spec.name), spec.keys
        if state is None:
            return marks[spec.name], []
        bucket = F.pmod(F.xxhash64(key), F.lit(SOURCE_BUCKETS)).cast("int").alias("bucket")
        staged = state.where(F.col(key).isNotNull()).select(*spec.columns, change_time().alias("update_dt"), bucket).distinct()
        staging = wh.path("staging", spec.name, f"load_id={load_id}")
        staged.write.partitionBy("bucket").parquet(staging)
        staged = wh.spark.read.schema(staged.schema).parquet(staging)

        read = {r["bucket"]: r for r in staged.groupBy("bucket").agg(
            F.bit_xor(F.xxhash64(*spec.columns, "update_dt")).alias("digest"), F.max("update_dt").alias("latest")).collect()}
        before = {b: digest for b, (_, digest) in held[spec.name].items()}
        after = {b: r["digest"] for b, r in read.items()}
        changed = {b for b in before.keys() | after.keys() if before.get(b, 0) != after.get(b, 0)}
        mark = max([marks[spec.name], *(r["latest"] for r in read.values())])
        if changed:
            versions = apply_state(wh.open_versions(spec, {b: held[spec.name][b] for b in changed & before.keys()}), staged.where(F.col("bucket").isin(changed)), spec,
                                   sources.read_at or mark + dt.timedelta(seconds=1), marks[spec.name])
            is_open = F.col("effective_to") == ts_lit(OPEN_END)
            (versions.withColumns({"part": F.when(is_open, "open").otherwise("closed"), "load_id": F.lit(load_id),
                                   "bucket": F.when(is_open, bucket).otherwise(-1)})
             .write.mode("append").partitionBy("part", "load_id", "bucket").parquet(wh.path("history", spec.name)))
        return mark, [(spec.name, b, after.get(b, 0), load_id) for b in changed]

    with ThreadPoolExecutor(len(SOURCE_DIMENSIONS)) as pool:
        loaded = list(pool.map(load, SOURCE_DIMENSIONS))
    digests = [row for _, rows in loaded for row in rows]
    if digests:
        wh.spark.createDataFrame(digests, DIGEST_SCHEMA) \
            .write.mode("append").partitionBy("load_id").parquet(wh.path("digests"))
    return {spec.name: mark for spec, (mark, _) in zip(SOURCE_DIMENSIONS, loaded)}


def _commit(wh: Warehouse, marks: dict[str, dt.datetime], load_id: str) -> DataFrame:
    """Write the marks of a load, which makes all that it wrote count; returns them."""
    control = wh.spark.createDataFrame(list(marks.items()), "table_name string, last_update_dt timestamp_ntz")
    control.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy("load_id").parquet(wh.path("control"))
    return control


def load_source_states(spark: SparkSession, warehouse: str, sources: Sources) -> DataFrame:
    """Load one state of the source tables, deletions included; loading it again changes nothing."""
    wh = Warehouse(spark, warehouse).as_now()
    load_id = _new_load_id(wh)
    return _commit(wh, load_sources(wh, sources, wh.marks(), load_id), load_id)


def _files_to_load(wh: Warehouse, batch: FeedBatch, landed_only: bool) -> DataFrame:
    """``file_name``, ``feed``, ``file_date`` and ``loaded_at`` (the daily run, for landed files) of files not in the ledger."""
    ledger = wh.ledger()
    if landed_only:
        return pending_files(batch.files, ledger).select("file_name", "feed", "file_date", run_after(F.col("first_landed_at")).alias("loaded_at"))
    names = None
    for feed, rows in (("transactions", batch.txn_lines), ("terminals", batch.terminal_rows), ("passport_blacklist", batch.blacklist_rows)):
        own = rows.select("file_name", F.lit(feed).alias("feed"))
        names = own if names is None else names.union(own)
    if batch.files is not None:
        names = names.union(batch.files.select("file_name", feed_of(F.col("file_name")).alias("feed")).where("feed IS NOT NULL"))
    files = names.distinct().select("*", file_date("file_name").alias("file_date"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
    return files if ledger is None else files.join(ledger.select("file_name").distinct(), "file_name", "left_anti")


def load_pending(spark: SparkSession, warehouse: str, batch: FeedBatch, sources: Sources | None = None, landed_only: bool = False) -> DataFrame:
    """Load every pending file of ``batch`` and the state of the source tables; returns the control rows.

    A file is pending until a committed load lists it in the ledger. With ``landed_only``, files must also be
    in the landing log ``batch.files``, and belong to the first daily run after they landed; of an
    operation or passport delivered twice, the delivery of the earlier run counts. Snapshot dates at or
    before the terminals mark are quarantined as ``stale_snapshot`` (a history cannot be rewritten
    backwards). Watermarks never move back.
    """
    wh = Warehouse(spark, warehouse).as_now()
    marks = wh.marks()
    load_id = _new_load_id(wh)

    def tag(df: DataFrame) -> DataFrame:
        return df.withColumn("load_id", F.lit(load_id))

    # The files of this load, few beside their rows; staged, so that each step sees the same ones.
    tag(_files_to_load(wh, batch, landed_only)).write.mode("append").partitionBy("load_id").parquet(wh.path("staging", "files"))
    files = spark.read.parquet(wh.path("staging", "files")).where(F.col("load_id") == load_id).drop("load_id")
    runs = files.select("file_name", "loaded_at").distinct()
    batch = batch.restricted(runs)

    def quarantine(feed: str, rejects: DataFrame):
        tag(rejects).write.mode("append").partitionBy("load_id").parquet(wh.path("rejects", feed))

    txn = parsing.classify_transaction_lines(batch.txn_lines)
    bl = parsing.classify_blacklist_rows(batch.blacklist_rows)
    classified = parsing.classify_terminal_rows(batch.terminal_rows)
    tmark = marks["terminals"]

    def load_transactions():
        """Append first deliveries the fact lacks."""
        first = feeds.transactions_fact_from(parsing.valid_transactions(txn).join(runs, "file_name"), True, ("loaded_at", *feeds.DELIVERY_ORDER))
        _append_fact(wh, "transactions", first.select(*feeds.FACT_COLUMNS, "file_name"), "trans_id", load_id, partition="day")

    def load_blacklist():
        """Append the first listing of each passport the fact lacks."""
        first = feeds.blacklist_fact_from(parsing.valid_blacklist(bl).join(runs, "file_name"), True, ("loaded_at", *feeds.LISTING_ORDER))
        _append_fact(wh, "passport_blacklist", first.select("passport_num", "entry_dt", "file_name"), "passport_num", load_id)

    stale = F.col("reason").isNull() & (F.col("snapshot_date").cast("timestamp_ntz") <= ts_lit(tmark))
    term = classified.withColumn("reason", F.when(stale, F.lit("stale_snapshot")).otherwise(F.col("reason")))

    def load_terminals() -> dict:
        """Apply the pending full snapshots, in date order, to the committed history."""
        calendar = parsing.snapshot_calendar(batch.terminal_rows).where(F.col("snapshot_ts") > ts_lit(tmark))
        latest = _max_ts(calendar, "snapshot_ts")
        if latest is None:
            return {}
        update = terminals.terminal_update(parsing.staged_terminals(term), calendar, history=wh.history(TERMINALS.name))
        _write_history(wh, TERMINALS.name, update.touched, load_id)
        return {"terminals": max(tmark, latest)}

    def write_ledger():
        """List the files with their rows read, rejected and added; the facts must be appended."""
        added = None
        for feed in ("transactions", "passport_blacklist"):
            fact = read_if_there(spark, wh.path("facts", feed), FACT_SCHEMAS[feed])
            if fact is not None:
                counts = fact.where(F.col("load_id") == load_id).groupBy(F.lit(feed).alias("feed"), "file_name").agg(F.count("*").alias("rows_added"))
                added = counts if added is None else added.union(counts)
        if added is None:
            added = spark.createDataFrame([], "feed string, file_name string, rows_added bigint")
        tag(load_ledger(files, txn, bl, classified, added)).write.mode("append").partitionBy("load_id").parquet(wh.path("ledger"))

    facts = [load_transactions, load_blacklist]
    others = [load_terminals,
              lambda: quarantine("terminals", parsing.terminal_rejects(term)),
              lambda: quarantine("transactions", parsing.transaction_rejects(txn)),
              lambda: quarantine("passport_blacklist", parsing.blacklist_rejects(bl))]
    if sources is not None:
        before = dict(marks)
        others.append(lambda: load_sources(wh, sources, before, load_id))
    # The steps write different tables, so they run side by side; only the ledger waits for the facts. The first
    # failure ends the load. The control rows, written last, commit all of it.
    with ThreadPoolExecutor(len(facts) + len(others)) as pool:
        appended, rest = [pool.submit(step) for step in facts], [pool.submit(step) for step in others]
        for step in appended:
            step.result()
        write_ledger()
        for step in rest:
            marks |= step.result() or {}
    return _commit(wh, marks, load_id)


def report_inputs(wh: Warehouse, days: tuple[dt.date, dt.date] | None = None) -> fraud.ReportInputs:
    """What the report reads: the transactions of the latest day or of a range of days, and the rest whole."""
    spark = wh.spark
    blacklist = wh.fact("passport_blacklist")
    if blacklist is None:
        blacklist = spark.createDataFrame([], "passport_num string, entry_dt timestamp_ntz")
    return fraud.ReportInputs(
        fact=wh.days(*days) if days else wh.latest_day(), terminals=_history(wh, TERMINALS.name),
        cards=_current(wh, "cards"), accounts=_current(wh, "accounts"),
        clients=_current(wh, "clients"), blacklist=blacklist)


def _history(wh: Warehouse, name: str) -> DataFrame:
    """A history, empty before anything was loaded into it."""
    history = wh.history(name)
    if history is None:
        history = wh.spark.createDataFrame([], history_schema(next(spec for spec in DIMENSIONS if spec.name == name)))
    return history


def _current(wh: Warehouse, name: str) -> DataFrame:
    """The current state of a source dimension as the report reads it, from its history.

    The card's change time is kept as ``update_dt`` so that the card choice can prefer the
    latest changed row, as it does on the source table.
    """
    live = _history(wh, name).where((F.col("effective_to") == ts_lit(OPEN_END))
                                  & (F.col("deleted_flg") == "N"))
    if name == "cards":
        return live.select("card_num", "account", F.col("effective_from").alias("update_dt"),
                           F.col("effective_from").alias("create_dt"))
    return live


def _write_mart(wh: Warehouse, rows: DataFrame, run_id: str, backfill: bool = False):
    columns = {"event_day": F.to_date("event_dt"), "run_id": F.lit(run_id), "backfill": F.lit(backfill)}
    rows.withColumns(columns).write.mode("append").partitionBy("event_day").parquet(wh.path("mart", REPORT_TABLE))


def replace_days(wh: Warehouse, rows: DataFrame, first: dt.date, last: dt.date):
    """Let ``rows`` stand for the days from ``first`` to ``last`` in the mart; other days stay as they are.

    Old rows are hidden, not deleted, so a backfill that fails half-way changes nothing.
    """
    run_id = _new_run_id()
    _write_mart(wh, rows, run_id, backfill=True)
    wh.spark.createDataFrame([(run_id, first, last)], "run_id string, first_day date, last_day date") \
        .write.mode("append").parquet(wh.path("mart_backfills"))


def backfill_report(spark: SparkSession, warehouse: str, first: dt.date, last: dt.date, run_ts: dt.datetime):
    """Evaluate a range of past days again, late operations included, and replace them in the mart."""
    wh = Warehouse(spark, warehouse).as_now()
    if wh.fact("transactions") is not None and wh.committed():
        replace_days(wh, fraud.fraud_report(report_inputs(wh, (first, last)), run_ts, days="all"), first, last)


def append_report(spark: SparkSession, warehouse: str, run_ts: dt.datetime) -> DataFrame:
    """Append the latest-day report rows later than the report mark, then advance the mark.

    The mark is the latest event in the mart, so a crash between the append and the mark write
    cannot make a rerun append the same rows again. Returns the rows appended; a warehouse without a
    load gives none.
    """
    return report_on(Warehouse(spark, warehouse).as_now(), run_ts)


def report_on(wh: Warehouse, run_ts: dt.datetime) -> DataFrame:
    """``append_report`` for the loads that ``wh`` counts; one report runs at a time, but loads may go on."""
    spark = wh.spark
    mart = wh.mart()
    mark = wh.report_mark()
    if mart is not None:
        mart_max = _max_ts(mart, "event_dt")
        mark = max(mark, mart_max) if mart_max else mark
    if wh.fact("transactions") is None or not wh.committed():
        return spark.createDataFrame([], REPORT_SCHEMA)
    rows = fraud.fraud_report(report_inputs(wh), run_ts=run_ts).where(F.col("event_dt") > ts_lit(mark))
    run_id = _new_run_id()
    _write_mart(wh, rows, run_id)
    mart = wh.mart()  # still without files if no report ever had rows
    new_mark = None if mart is None else _max_ts(mart, "event_dt")
    new_mark = max(mark, new_mark) if new_mark else mark
    spark.createDataFrame([(REPORT_TABLE, new_mark, run_id)],
                          "table_name string, last_update_dt timestamp_ntz, run_id string") \
        .write.mode("append").partitionBy("run_id").parquet(wh.path("control_report"))
    return rows


# ---- Jobs over the feed and source tables --------------------------------------------------

def load_dates(batch: FeedBatch) -> DataFrame:
    """The distinct real file dates of the three feeds: the dates a daily load runs for."""
    names = (batch.txn_lines.select("file_name").unionByName(batch.terminal_rows.select("file_name"))
             .unionByName(batch.blacklist_rows.select("file_name")))
    # A file has many rows, but its name is read as a date once: no filter on the date moves below the generator.
    dates = names.distinct().select(F.explode(F.array(file_date("file_name"))).alias("load_date"))
    return dates.where(F.col("load_date").isNotNull()).distinct()


def daily_increment(spark: SparkSession, root: str) -> DataFrame:
    """Load all pending days into a new warehouse under the shared checkpoint folder.

    Returns the control table: one row per table with its watermark after the load.
    """
    warehouse = scratch_path(spark, "bankwatch-warehouse", uuid.uuid4().hex)
    return load_pending(spark, warehouse, FeedBatch.from_tables(spark, root),
                        Sources.from_tables(spark, root))


def load_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed file into a new warehouse, as the daily runs would; returns the load ledger."""
    warehouse = scratch_path(spark, "bankwatch-warehouse", uuid.uuid4().hex)
    load_pending(spark, warehouse, FeedBatch.from_tables(spark, root), landed_only=True)
    return Warehouse(spark, warehouse).ledger()


def watermark_history(batch: FeedBatch, sources: Sources) -> DataFrame:
    """The per-table watermarks after each load date, computed without running the loads.

    Terminals advance to each date that has a terminal file; a source table advances, at the
    first load, to its latest change time and then stays, since later loads find nothing newer.
    """
    dates = load_dates(batch)
    term_days = parsing.snapshot_calendar(batch.terminal_rows).select(
        F.to_date("snapshot_ts").alias("load_date"), F.lit(True).alias("_has_terminals"))
    per_date = dates.join(F.broadcast(term_days), "load_date", "left")
    # One row per load date: a bounded calendar, ordered in one task.
    so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    terminals_mark = F.max(F.when(F.col("_has_terminals"), F.col("load_date").cast("timestamp_ntz"))).over(so_far)
    cols = [F.greatest(ts_lit(WATERMARK_START), F.coalesce(terminals_mark, ts_lit(WATERMARK_START))).alias("terminals")]
    for spec in SOURCE_DIMENSIONS:
        latest = sources.of(spec.name).select(F.max(change_time())).scalar()
        cols.append(F.greatest(ts_lit(WATERMARK_START), F.coalesce(latest, ts_lit(WATERMARK_START))).alias(spec.name))
    wide = per_date.select("load_date", *cols)
    return wide.select("load_date", F.inline(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.col(t).alias("last_update_dt")) for t in MARK_TABLES])))


def advance_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Per load date and table, the watermark after that day's load."""
    return watermark_history(FeedBatch.from_tables(spark, root), Sources.from_tables(spark, root))


def report_replay(spark: SparkSession, root: str) -> DataFrame:
    """The rows the daily report appends to the mart when run after each load date, in order.

    Computed in one plan instead of one run per date. The state after load date D is the fact,
    blacklist and terminal history restricted to files dated D or earlier; because every choice
    ranks file dates first, those are the full tables filtered by the date of the file each row
    was kept from. Each operation is evaluated only for the load dates whose latest day is its
    own day (a bounded fan-out). The report mark before D is the running maximum of the events
    of earlier dates, and a date appends only its events later than that mark.
    """
    batch = FeedBatch.from_tables(spark, root)
    fact = feeds.transactions_with_source(spark, root).withColumnRenamed("file_date", "_fact_file_date")
    blacklist = feeds.blacklist_with_source(spark, root).select(
        "passport_num", "entry_dt", F.col("file_date").alias("_bl_file_date"))
    history = terminals.terminals_history(spark, root)
    src = Sources.from_tables(spark, root)

    dates = load_dates(batch)
    # Latest day of the fact after each load date: a running maximum over the calendar.
    by_file = fact.groupBy(F.col("_fact_file_date").alias("load_date")).agg(
        F.max(F.to_date("trans_date")).alias("_latest_of_files"))
    so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    cal = (dates.join(F.broadcast(by_file), "load_date", "left")
           .withColumn("latest_day", F.max("_latest_of_files").over(so_far))
           .where(F.col("latest_day").isNotNull())
           .select("load_date", "latest_day"))

    ops = fact.withColumn("_day", F.to_date("trans_date")).join(
        F.broadcast(cal), (F.col("_day") == F.col("latest_day"))
        & (F.col("_fact_file_date") <= F.col("load_date")), "inner")
    # The blacklist joins on the dimension side; whether a listing existed by D is checked after.
    profiles = (enrich.card_profiles(src.cards, src.accounts, src.clients, None).drop("entry_dt")
                .join(blacklist, "passport_num", "left"))
    profiles, holders = fraud.numbered(fraud.with_due_day(profiles))
    ops = ops.join(profiles, ops["card_num"] == profiles["card_key"], "inner").drop("card_key")
    ops = ops.withColumn(
        "entry_dt", F.when(F.col("_bl_file_date") <= F.col("load_date"), F.col("entry_dt")))
    load_ts = F.col("load_date").cast("timestamp_ntz")
    versions = history.where(F.col("deleted_flg") == "N").select(
        F.col("terminal_id").alias("_tid"), "terminal_city", F.col("effective_from").alias("_from"),
        F.col("effective_to").alias("_to"))
    # A version closed by a snapshot after D is still open in the history as of D.
    to_as_of = F.when(F.col("_to") >= load_ts, ts_lit(OPEN_END)).otherwise(F.col("_to"))
    ops = ops.join(versions, (ops["terminal"] == versions["_tid"]) & (F.col("_from") <= load_ts)
                   & (F.col("_from") <= F.col("trans_date")) & (F.col("trans_date") <= to_as_of), "inner")
    # Sequences per load date as well as per day, card or client.
    ops = ops.withColumn("day", F.col("_day")).select("load_date", *fraud.RULE_COLUMNS)
    events = fraud.rule_events(fraud.written(ops), within=("load_date", "day")).join(holders, "profile")
    run_ts = (F.col("load_date") + F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz") + F.expr("INTERVAL 10 HOURS 5 MINUTES")
    # Written, as the marks and the result both read them.
    events = fraud.written(events.select(F.col("trans_date").alias("event_dt"), "passport_num", "fio", "phone",
                                         "event_type", run_ts.alias("report_dt"), "load_date"))
    per_date = events.groupBy("load_date").agg(F.max("event_dt").alias("_max_event"))
    before = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    marks = (dates.join(F.broadcast(per_date), "load_date", "left")
             .withColumn("_mark", F.greatest(ts_lit(WATERMARK_START),
                                             F.coalesce(F.max("_max_event").over(before),
                                                        ts_lit(WATERMARK_START))))
             .select("load_date", "_mark"))
    return (events.join(F.broadcast(marks), "load_date", "inner")
            .where(F.col("event_dt") > F.col("_mark"))
            .select("event_dt", "passport_num", "fio", "phone", "event_type", "report_dt"))


def incremental_report(spark: SparkSession, root: str) -> DataFrame:
    """Every row the daily report appends when run after each load date."""
    return report_replay(spark, root)


def backfill_fraud_mart(spark: SparkSession, root: str) -> DataFrame:
    """The mart of the daily reports after a backfill of ``BACKFILL_DAYS``, in a new warehouse."""
    wh = Warehouse(spark, scratch_path(spark, "bankwatch-warehouse", uuid.uuid4().hex))
    _write_mart(wh, incremental_report(spark, root), _new_run_id())
    again = fraud.fraud_report(fraud.inputs_from_tables(spark, root), fraud.REPORT_RUN_TS, days=BACKFILL_DAYS)
    replace_days(wh, again, *BACKFILL_DAYS)
    mart = wh.mart()
    return spark.createDataFrame([], REPORT_SCHEMA) if mart is None else mart


def report_watermark(spark: SparkSession, root: str) -> DataFrame:
    """The report watermark after the last daily report: the latest event in the mart."""
    rows = report_replay(spark, root)
    return rows.agg(F.greatest(ts_lit(WATERMARK_START),
                               F.coalesce(F.max("event_dt"), ts_lit(WATERMARK_START))).alias("last_update_dt")) \
        .select(F.lit(REPORT_TABLE).alias("table_name"), "last_update_dt")


def missed_fraud_events(spark: SparkSession, root: str) -> DataFrame:
    """Events the per-day backfill finds that the daily incremental report never emitted."""
    return fraud.multiset_excess(fraud.fraud_report_all_days(spark, root), report_replay(spark, root),
                                 "missed")


# ---- Reference SQL (DuckDB), used to test the jobs above -----------------------------------

def _file_date_sql(col: str) -> str:
    run = f"regexp_extract({col}, '[0-9]+')"
    return f"CASE WHEN length({run}) = 8 THEN CAST(try_strptime({run}, '%d%m%Y') AS DATE) END"


_LOAD_DATES_SQL = f"""
all_names AS (SELECT file_name FROM txn_feed UNION ALL SELECT file_name FROM terminal_feed
              UNION ALL SELECT file_name FROM blacklist_feed),
load_dates AS (SELECT DISTINCT {_file_date_sql('file_name')} AS load_date FROM all_names
               WHERE {_file_date_sql('file_name')} IS NOT NULL),
terminal_dates AS (SELECT DISTINCT {_file_date_sql('file_name')} AS d FROM terminal_feed
                   WHERE {_file_date_sql('file_name')} IS NOT NULL),
source_marks AS (
  SELECT 'cards' AS table_name, max(coalesce(update_dt, create_dt)) AS m FROM card_src
  UNION ALL SELECT 'accounts', max(coalesce(update_dt, create_dt)) FROM account_src
  UNION ALL SELECT 'clients', max(coalesce(update_dt, create_dt)) FROM client_src
),
marks AS (
  SELECT l.load_date, 'terminals' AS table_name,
         greatest(TIMESTAMP '1890-01-01 00:00:00',
                  coalesce((SELECT CAST(max(d) AS TIMESTAMP) FROM terminal_dates t WHERE t.d <= l.load_date),
                           TIMESTAMP '1890-01-01 00:00:00')) AS last_update_dt
  FROM load_dates l
  UNION ALL
  SELECT l.load_date, s.table_name,
         greatest(TIMESTAMP '1890-01-01 00:00:00', coalesce(s.m, TIMESTAMP '1890-01-01 00:00:00'))
  FROM load_dates l, source_marks s
)"""

ADVANCE_WATERMARKS_SQL = f"WITH {_LOAD_DATES_SQL}\nSELECT load_date, table_name, last_update_dt FROM marks"

DAILY_INCREMENT_SQL = f"""WITH {_LOAD_DATES_SQL}
SELECT table_name, last_update_dt FROM marks WHERE load_date = (SELECT max(load_date) FROM load_dates)"""

_REPLAY_CTES = (feeds.TRANSACTION_LINES_SQL + "," + feeds.BLACKLIST_ROWS_SQL + ","
                + terminals.TERMINAL_HISTORY_CTE_SQL + "," + _LOAD_DATES_SQL + """,
kept AS (SELECT trans_id, ts AS trans_date, amt, card_num, oper_result, terminal, file_date AS kept_date
         FROM txn_kept),
listed AS (
  SELECT passport_num, entry_ts AS entry_dt, file_date AS listed_date FROM (
    SELECT *, row_number() OVER (PARTITION BY passport_num ORDER BY file_date, file_name, row_no) AS rn
    FROM bl_valid) WHERE rn = 1
),
day_of_load AS (
  SELECT l.load_date,
         (SELECT max(CAST(k.trans_date AS DATE)) FROM kept k WHERE k.kept_date <= l.load_date) AS latest_day
  FROM load_dates l
),
picked_cards AS (
  SELECT card_key, account FROM (
    SELECT rtrim(card_num) AS card_key, account,
           row_number() OVER (PARTITION BY rtrim(card_num)
                              ORDER BY coalesce(update_dt, create_dt) DESC, card_num) AS rn
    FROM card_src) WHERE rn = 1
),
state_rows AS (
  SELECT d.load_date, k.trans_id, k.trans_date, CAST(k.trans_date AS DATE) AS day, k.card_num, k.amt,
         k.oper_result, a.valid_to, c.client_id, c.passport_num, c.passport_valid_to, c.phone,
         coalesce(c.last_name, '') || ' ' || coalesce(c.first_name, '') || ' ' || coalesce(c.patronymic, '') AS fio,
         CASE WHEN b.listed_date <= d.load_date THEN b.entry_dt END AS entry_dt, t.terminal_city
  FROM day_of_load d
  JOIN kept k ON CAST(k.trans_date AS DATE) = d.latest_day AND k.kept_date <= d.load_date
  JOIN picked_cards pc ON k.card_num = pc.card_key
  JOIN account_src a ON a.account = pc.account
  JOIN client_src c ON c.client_id = a.client
  LEFT JOIN listed b ON b.passport_num = c.passport_num
  JOIN terminal_history t ON t.terminal_id = k.terminal AND t.deleted_flg = 'N'
       AND CAST(t.effective_from AS DATE) <= d.load_date AND t.effective_from <= k.trans_date
       AND k.trans_date <= CASE WHEN t.effective_to >= CAST(d.load_date AS TIMESTAMP)
                                THEN TIMESTAMP '9999-12-31 00:00:00' ELSE t.effective_to END
),
state_seq AS (
  SELECT *,
    row_number() OVER (PARTITION BY load_date, day, client_id ORDER BY trans_date, trans_id) AS seq_no,
    lead(terminal_city) OVER c AS next_city,
    date_diff('second', trans_date, lead(trans_date) OVER c) AS gap_seconds,
    date_diff('second', lag(trans_date, 3) OVER c, trans_date) AS span_seconds,
    lag(oper_result, 1) OVER c AS prev1_result, lag(oper_result, 2) OVER c AS prev2_result,
    lag(amt, 1) OVER c AS prev1_amt, lag(amt, 2) OVER c AS prev2_amt
  FROM state_rows
  WINDOW c AS (PARTITION BY load_date, day, card_num ORDER BY trans_date, trans_id)
),
replay_events AS (
  SELECT load_date, trans_date AS event_dt, passport_num, fio, phone, e.event_type,
         CAST(load_date + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 10 HOUR + INTERVAL 5 MINUTE AS report_dt
  FROM state_seq, (VALUES ('expired_contract'), ('blocked_passport'), ('expired_passport'),
                          ('transactions from different cities'), ('trying to guess the balance')) e(event_type)
  WHERE CASE e.event_type
    WHEN 'expired_contract' THEN seq_no = 1 AND trans_date > valid_to
    WHEN 'blocked_passport' THEN seq_no = 1 AND trans_date > entry_dt
    WHEN 'expired_passport' THEN seq_no = 1 AND trans_date > passport_valid_to
    WHEN 'transactions from different cities' THEN gap_seconds < 3600 AND next_city <> terminal_city
    ELSE oper_result = 'SUCCESS' AND prev1_result = 'REJECT' AND prev2_result = 'REJECT'
         AND prev1_amt > amt AND prev2_amt > prev1_amt AND span_seconds < 1200 END
),
replay_marks AS (
  SELECT l.load_date,
         greatest(TIMESTAMP '1890-01-01 00:00:00',
                  coalesce((SELECT max(e.event_dt) FROM replay_events e WHERE e.load_date < l.load_date),
                           TIMESTAMP '1890-01-01 00:00:00')) AS mark
  FROM load_dates l
),
appended AS (
  SELECT e.event_dt, e.passport_num, e.fio, e.phone, e.event_type, e.report_dt
  FROM replay_events e JOIN replay_marks m USING (load_date) WHERE e.event_dt > m.mark
)""")

INCREMENTAL_REPORT_SQL = f"WITH {_REPLAY_CTES}\nSELECT * FROM appended"

REPORT_WATERMARK_SQL = f"""WITH {_REPLAY_CTES}
SELECT 'rep_fraud' AS table_name,
       greatest(TIMESTAMP '1890-01-01 00:00:00', coalesce(max(event_dt), TIMESTAMP '1890-01-01 00:00:00')) AS last_update_dt
FROM appended"""

MISSED_FRAUD_EVENTS_SQL = f"""WITH
backfill AS ({fraud._report_sql(days="all")}),
daily AS ({INCREMENTAL_REPORT_SQL}),
tagged AS (SELECT event_dt, passport_num, fio, phone, event_type, 1 AS d FROM backfill
           UNION ALL SELECT event_dt, passport_num, fio, phone, event_type, -1 FROM daily)
SELECT event_dt, passport_num, fio, phone, event_type, sum(d) AS missed
FROM tagged GROUP BY ALL HAVING sum(d) > 0"""

BACKFILL_FRAUD_MART_SQL = f"""SELECT * FROM ({INCREMENTAL_REPORT_SQL})
WHERE CAST(event_dt AS DATE) NOT BETWEEN DATE '2026-03-01' AND DATE '2026-03-10'
UNION ALL
SELECT * REPLACE (TIMESTAMP '2026-03-17 10:05:00' AS report_dt) FROM ({fraud.FRAUD_REPORT_ALL_DAYS_SQL})
WHERE CAST(event_dt AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-10'"""
