"""The incremental mart across stops and restarts, and the hourly store stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators.facts import fact_build
from starmart.operators.mart import calendar_dim, read_mart, sales_mart
from starmart.schemas import FACT_SALES
from starmart.session import shared_path
from starmart.sources.tables import read_star, read_table
from starmart.streaming import incremental, till
from starmart.streaming.incremental import fact_stream, incremental_mart


def test_incremental_mart_survives_a_restart(spark, odd):
    star = read_star(spark, odd)
    root = shared_path(spark, "test_incremental", unique=True)
    landing = f"{root}/landing"
    facts = star.fact_sales.withColumn("_part", F.pmod(F.xxhash64(*star.fact_sales.columns), F.lit(3)))
    for part in range(3):
        facts.filter(F.col("_part") == part).drop("_part").write.mode("append").parquet(landing)
        # Each run stops after the files present; the next run resumes from the checkpoint.
        incremental_mart(fact_stream(spark, landing), star, f"{root}/mart", f"{root}/ckpt").awaitTermination()
    # A run with nothing new adds nothing.
    incremental_mart(fact_stream(spark, landing), star, f"{root}/mart", f"{root}/ckpt").awaitTermination()
    streamed = read_mart(spark, f"{root}/mart")
    batch = sales_mart(star, calendar_dim(spark))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_store_hours_are_emitted_once_when_final(spark):
    t, utc = dt.datetime, dt.timezone.utc
    # Made-up till lines, in three parts; the stream is restarted for each.
    parts = [
        [(1, 1, "S1", t(2024, 1, 1, 10, 15), 2, t(2024, 1, 1, 10, 20, tzinfo=utc)),
         (1, 1, "S1", t(2024, 1, 1, 10, 15), 9, t(2024, 1, 1, 11, 0, tzinfo=utc)),  # resent
         (3, 1, "S1", None, 1, t(2024, 1, 1, 12, 0, tzinfo=utc))],
        [(3, 1, "S1", t(2024, 1, 1, 12, 0), 1, t(2024, 1, 1, 12, 30, tzinfo=utc)),  # its first copy had no time
         (4, 2, "S2", t(2024, 1, 1, 10, 59), 3, t(2024, 1, 1, 13, 0, tzinfo=utc))],  # the last instant that counts
        [(2, 1, "S1", t(2024, 1, 1, 10, 30), 5, t(2024, 1, 1, 13, 30, tzinfo=utc)),  # late
         (5, 1, "S1", t(2024, 1, 1, 13, 0), 1, t(2024, 1, 1, 13, 31, tzinfo=utc))],
    ]
    schema = "ReceiptID long, LineNo int, StoreID string, TransactionTime timestamp_ntz, Quantity int, ReceivedAt timestamp"
    root = shared_path(spark, "test_hours", unique=True)

    def hours(df):
        return {(r.StoreID, r.WindowStart.hour): (r.Lines, r.Units) for r in df.collect()}

    seen = []
    for part in [*parts, []]:
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{root}/landing")
        till.start_store_hours(spark.readStream.schema(schema).parquet(f"{root}/landing"), f"{root}/hours").awaitTermination()
        seen.append((hours(till.final_store_hours(spark, f"{root}/hours")), hours(till.open_store_hours(spark, f"{root}/hours"))))
    ten = {("S1", 10): (1, 2), ("S2", 10): (1, 3)}
    assert seen == [({}, {("S1", 10): (1, 2)}), ({}, ten), (ten, {("S1", 13): (1, 1)}), (ten, {("S1", 13): (1, 1)})]


def test_the_feed_remembers_lines_in_few_blocks(spark):
    # Made-up receipts with one line each; all are sent again in the second part.
    feed = spark.range(5000).selectExpr("id AS ReceiptID", "1 AS LineNo", "TIMESTAMP'2024-01-01 10:00:00' AS ReceivedAt")
    root = shared_path(spark, "test_blocks", unique=True)
    flags = []
    for _ in range(2):
        feed.write.mode("append").parquet(f"{root}/landing")
        query = till.resent_marked(spark.readStream.schema(feed.schema).parquet(f"{root}/landing")).writeStream.foreachBatch(
            lambda rows, batch: flags.append(sorted(map(tuple, rows.groupBy("Resent").count().collect())))).option(
            "checkpointLocation", f"{root}/progress").trigger(availableNow=True).start()
        query.awaitTermination()
        blocks = [operator["numRowsTotal"] for progress in query.recentProgress for operator in progress["stateOperators"]]
        assert max(blocks) == 2
    assert [counts for counts in flags if counts] == [[(False, 5000)], [(True, 5000)]]


def test_headline_figures_follow_the_feed(spark, odd):
    pos = read_table(spark, odd, "pos_transactions")
    dims = [read_table(spark, odd, n) for n in ("dim_customer", "dim_store", "dim_product")]
    middle = pos.approxQuantile("ReceiptID", [0.5], 0.1)[0]
    root = shared_path(spark, "test_totals", unique=True)
    for part in (F.col("ReceiptID") <= middle, F.col("ReceiptID") > middle):
        pos.filter(part).write.mode("append").parquet(f"{root}/landing")
        till.start_sales_totals(spark.readStream.schema(pos.schema).parquet(f"{root}/landing"), *dims, f"{root}/t").awaitTermination()
        want = fact_build(spark.read.parquet(f"{root}/landing"), *dims).groupBy(F.year("TransactionTime")).agg(
            F.sum("TotalAmount"), F.count("*")).collect()
        got = till.headline_figures(spark, f"{root}/t").select("Year", "TotalSales", "TotalOrders").collect()
        assert got and sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_late_sales_threshold(spark, odd):
    from starmart.operators.facts import late_sales

    late = late_sales(read_table(spark, odd, "pos_transactions"))
    assert late.filter(F.col("DelaySeconds") <= 7200).count() == 0


def test_the_mart_job_goes_on_where_the_last_run_stopped(spark, odd):
    from starmart.plans import reporting, stream_jobs
    from starmart.session import TABLES_SETTING

    folder = shared_path(spark, "test_arrivals", unique=True)
    star = read_star(spark, odd)
    for name in ("dim_customer", "dim_product", "dim_store"):
        getattr(star, name).write.parquet(f"{folder}/{name}.parquet")
    late = F.pmod(F.hash("SalesID"), F.lit(3)) == 0
    spark.conf.set(TABLES_SETTING, shared_path(spark, "test_tables", unique=True))
    try:
        for arrived in (~late, late):
            star.fact_sales.filter(arrived).write.mode("append").parquet(f"{folder}/fact_sales.parquet")
            got, want = stream_jobs.incremental_mart(spark, folder), reporting.mart(spark, folder)
            assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        assert stream_jobs.incremental_mart(spark, folder).count() == want.count()
    finally:
        spark.conf.unset(TABLES_SETTING)


def test_a_large_delivery_is_taken_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "BATCH_BYTES", 1)
    sales = spark.range(20).select(*[F.lit(None).cast(c.type).alias(c.name) for c in FACT_SALES.columns])
    sales.repartition(2).write.parquet(f"{tmp_path}/sales")
    query = incremental.fact_stream(spark, f"{tmp_path}/sales").writeStream.format("noop").option(
        "checkpointLocation", f"{tmp_path}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [10, 10]
