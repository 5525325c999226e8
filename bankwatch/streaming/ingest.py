"""Ingesting feed files as they land, with Structured Streaming.

Each stream reads a landing folder with the file source, which picks up every new file once (a
file landing again under the same name is not read twice) in modification-time order, and
remembers what it has read in its checkpoint, so a restart resumes where it stopped.

Every micro-batch appends to *delivery logs* instead of updating tables in place: the rows that
count, or the best candidate per passport within the batch, and the quarantined rows. The current table is then a
map-side-combinable aggregate over its log (the first delivery of each operation, the first
listing of each passport, the latest row of each terminal and snapshot date). Appending the same
batch twice, as a replay after a failure does, changes none of these results, and files arriving
out of date order still give the same tables as a batch load of all files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankwatch.operators import parsing
from bankwatch.operators.dedup import first_per_key
from bankwatch.plans import feeds
from bankwatch.schemas import BLACKLIST_FILE_COLUMNS, TERMINAL_FILE_COLUMNS
from bankwatch.sources.delimited import csv_options, number_lines, with_file_position
from bankwatch.sources.tables import read_if_there
from bankwatch.sources.workbooks import read_workbooks_from

# The file source skips files older than this against the newest one; by default none are.
ANY_AGE = "36500d"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    return read_if_there(spark, path)


def _append(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(path)


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool = True, name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _limits(reader, max_files_per_trigger: int | None, max_file_age: str):
    # A late file older than ``max_file_age`` (relative to the newest file seen) is skipped by
    # the file source; raise it when files can land long after their neighbours.
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("maxFileAge", max_file_age)


def reading_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings whose streams look up the files of a batch in a few tasks.

    By default Spark starts a task for each file, which takes longer than reading it when files are small.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))
    return own


def transaction_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                       max_file_age: str = ANY_AGE) -> DataFrame:
    reader = _limits(csv_options(reading_session(spark).readStream), max_files_per_trigger, max_file_age)
    return with_file_position(reader.csv(folder))


def workbook_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                    max_file_age: str = ANY_AGE) -> DataFrame:
    reader = (reading_session(spark).readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.xlsx"))
    return _limits(reader, max_files_per_trigger, max_file_age).load(folder)


# ---- Transactions -------------------------------------------------------------------------

def ingest_transaction_batch(batch: DataFrame, batch_id: int, store: str) -> DataFrame:
    """Quarantine and log one micro-batch of transaction files.

    Returns the classified lines, cached; the caller unpersists them when done.
    """
    classified = parsing.classify_transaction_lines(number_lines(batch)).cache()
    _append(parsing.transaction_rejects(classified), f"{store}/transaction_rejects", batch_id)
    # Few operations are delivered twice, so logging every delivery takes less than a shuffle to drop some.
    _append(parsing.valid_transactions(classified), f"{store}/transaction_deliveries", batch_id)
    return classified


def start_transaction_ingest(spark: SparkSession, folder: str, store: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True, max_file_age: str = ANY_AGE) -> StreamingQuery:
    """Stream transaction files from ``folder`` into the delivery log under ``store``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_transaction_batch(batch, batch_id, store).unpersist()
    return _start(transaction_stream(spark, folder, max_files_per_trigger, max_file_age), handle, checkpoint,
                  available_now)


def streamed_transactions_fact(spark: SparkSession, store: str, with_source: bool = False) -> DataFrame:
    """The transaction fact as of everything ingested: the first delivery of each operation."""
    log = _read(spark, f"{store}/transaction_deliveries")
    if log is None:
        return spark.createDataFrame([], "trans_id string, trans_date timestamp_ntz, amt decimal(10,2), "
                                         "card_num string, oper_type string, oper_result string, terminal string")
    return feeds.transactions_fact_from(log, with_source=with_source)


def streamed_transaction_rejects(spark: SparkSession, store: str) -> DataFrame:
    log = _read(spark, f"{store}/transaction_rejects")
    return log.drop("batch_id").distinct() if log is not None else None


# ---- Passport blacklist -------------------------------------------------------------------

def start_blacklist_ingest(spark: SparkSession, folder: str, store: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True, max_file_age: str = ANY_AGE) -> StreamingQuery:
    """Stream blacklist workbooks from ``folder`` into the listing log under ``store``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = read_workbooks_from(batch, BLACKLIST_FILE_COLUMNS)
        classified = parsing.classify_blacklist_rows(rows).cache()
        _append(parsing.blacklist_rejects(classified), f"{store}/blacklist_rejects", batch_id)
        best = first_per_key(parsing.valid_blacklist(classified), ["passport_num"],
                             feeds.LISTING_ORDER, ["entry_dt"])
        _append(best, f"{store}/blacklist_listings", batch_id)
        classified.unpersist()
    return _start(workbook_stream(spark, folder, max_files_per_trigger, max_file_age), handle, checkpoint,
                  available_now)


def streamed_blacklist_fact(spark: SparkSession, store: str) -> DataFrame:
    """Each passport once, with the entry date of its first listing among the landed files."""
    log = _read(spark, f"{store}/blacklist_listings")
    if log is None:
        return spark.createDataFrame([], "passport_num string, entry_dt timestamp_ntz")
    return feeds.blacklist_fact_from(log)


def streamed_blacklist_rejects(spark: SparkSession, store: str) -> DataFrame:
    log = _read(spark, f"{store}/blacklist_rejects")
    return log.drop("batch_id").distinct() if log is not None else None


# ---- Terminal snapshots -------------------------------------------------------------------

def start_terminal_staging(spark: SparkSession, folder: str, store: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True, max_file_age: str = ANY_AGE) -> StreamingQuery:
    """Stream terminal workbooks into the staging log; the history step applies them by date."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _append(read_workbooks_from(batch, TERMINAL_FILE_COLUMNS), f"{store}/terminal_rows", batch_id)
    return _start(workbook_stream(spark, folder, max_files_per_trigger, max_file_age), handle, checkpoint,
                  available_now)


def streamed_terminal_rows(spark: SparkSession, store: str) -> DataFrame:
    """Every landed terminal row once (a replayed batch logs the same rows again)."""
    return _read(spark, f"{store}/terminal_rows").drop("batch_id").dropDuplicates(["file_name", "row_no"])


def streamed_terminal_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """One staged row per terminal and snapshot date, from every file landed so far."""
    # Rows that a replayed batch logged again need no step of their own: one row is kept of each terminal and date.
    return parsing.latest_terminals(_read(spark, f"{store}/terminal_rows"))
