import os

from bankwatch.sources import delimited
from bankwatch.streaming import ingest

HEADER = "trans_id;trans_date;amount;card_num;oper_type;oper_result;terminal\n"


def test_files_of_a_stream_are_looked_up_in_few_tasks(spark, scratch):
    """Sixty files made up for the test; Spark would start a task for each."""
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        own = ingest.reading_session(spark)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert own.conf.get("spark.sql.shuffle.partitions") == "7"
    assert int(own.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")) == spark.sparkContext.defaultParallelism
    assert int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")) > 60

    for i in range(60):
        with open(os.path.join(scratch, f"transactions_01032026_{i:04d}.txt"), "w") as fh:
            fh.write(HEADER + f"t{i};2026-03-01 10:00:00;5;c;PAYMENT;SUCCESS;P1\n")
    tasks = []

    def handle(batch, _):
        tasks.append((batch.count(), batch.sparkSession.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")))

    ingest._start(ingest.transaction_stream(spark, scratch), handle, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert tasks == [(60, str(spark.sparkContext.defaultParallelism))]


def test_numbering_lines_does_not_shuffle_them(spark, scratch):
    with open(os.path.join(scratch, "transactions_01032026.txt"), "w") as fh:
        fh.write(HEADER + "".join(f"t{i};2026-03-01 10:00:00;5;c;PAYMENT;SUCCESS;P1\n" for i in range(1, 6)))
    lines = delimited.read_transaction_files(spark, scratch)
    assert {(r["trans_id"], r["line_no"]) for r in lines.collect()} == {(f"t{i}", i) for i in range(1, 6)}
    assert "strategy=broadcast" in lines._jdf.queryExecution().optimizedPlan().toString()


def test_staged_terminals_are_read_with_one_shuffle(spark, scratch):
    rows = [("terminals_02012026.xlsx", 1, "t1", "old"), ("terminals_02012026.xlsx", 2, "t1", "new"), ("terminals_02012026.xlsx", 3, None, "no id"),
            ("terminals_03012026.xlsx", 1, "t1", "next day"), ("terminals.xlsx", 1, "t1", "no date")]
    log = spark.createDataFrame(rows, "file_name string, row_no long, terminal_id string, terminal_city string")
    for batch_id in (0, 0, 1):  # batches logged again
        ingest._append(log.selectExpr("*", "'POS' AS terminal_type", "'a' AS terminal_address"), f"{scratch}/terminal_rows", batch_id)
    staged = ingest.streamed_terminal_snapshots(spark, scratch)
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("FileScan") == 1
    assert sorted((r.update_dt.day, r.terminal_city) for r in staged.collect()) == [(2, "new"), (3, "next day")]
