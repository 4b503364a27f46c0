"""Figures kept up to date from the till feed: store hours and the yearly headline figures.

The feed is read in order of arrival; rows that arrived at the same instant
must reach the stream together. Each micro-batch adds its new lines to the
results that the batch before has stored, so a batch costs what arrived, not
what was ever sold. Resent lines are recognised by the stream's own state.

All results are appended under one folder, labelled with their batch. A batch
that is run again after a failure stores equal rows again, and reading drops
those, so every line counts once however often the stream stops.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, StructType

from starmart.functions.time import hour_window_start
from starmart.operators.facts import facts_from_resolved, pos_dedup, resolve_lines

#: How long after the start of its hour a line may arrive and still count.
GRACE = dt.timedelta(hours=3)

#: Receipts are remembered in blocks of 2 to this power. Each block that a batch touches costs one call and one
#: rewrite of its state. A stream's checkpoint holds for one size of blocks only.
BLOCK_BITS = 12

STORE_HOURS = "StoreID string, WindowStart timestamp, Lines bigint, Units bigint"
SALES_TOTALS = "Year int, Hour int, ProductName string, TotalSales decimal(28,2), TotalOrders bigint, Units bigint"


def _mark_block(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Flag the rows whose line came in an earlier batch; remember the lines of this one."""
    seen = np.frombuffer(state.get[0] if state.exists else b"", dtype=np.int64)
    met = [seen]
    for part in parts:
        lines = (part["ReceiptID"].to_numpy(np.int64) & ((1 << BLOCK_BITS) - 1)) << 32 | part["LineNo"].to_numpy(np.int64)
        met.append(lines)
        yield part.drop(columns="_block").assign(Resent=np.isin(lines, seen))
    state.update((np.unique(np.concatenate(met)).tobytes(),))


def resent_marked(feed: DataFrame) -> DataFrame:
    """The feed with a flag ``Resent`` on copies of lines that came in an earlier micro-batch.

    Copies within one batch are left to ``pos_dedup``. The state holds eight
    bytes a line, in blocks of 4096 receipts; it is kept for good, as a copy may
    come at any time.
    """
    # Arrival times cross to Python as numbers: a session's time zone can't shift them.
    numbered = feed.withColumn("ReceivedAt", F.unix_micros("ReceivedAt"))
    schema = StructType(numbered.schema.fields).add("Resent", BooleanType())
    marked = numbered.withColumn("_block", F.shiftright("ReceiptID", BLOCK_BITS)).groupBy("_block").applyInPandasWithState(
        _mark_block, schema, "lines binary", "append", GroupStateTimeout.NoTimeout)
    return marked.withColumn("ReceivedAt", F.timestamp_micros("ReceivedAt"))


def _follow(feed: DataFrame, root: str, step: Callable[[DataFrame, int], None], available_now: bool) -> StreamingQuery:
    def run(lines: DataFrame, batch: int) -> None:
        lines.persist()
        step(lines, batch)
        lines.unpersist()

    writer = resent_marked(feed).writeStream.foreachBatch(run).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _store(rows: DataFrame, path: str, batch: int) -> None:
    rows.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").partitionBy("batch").parquet(path)


def _stored(spark: SparkSession, path: str, columns: str) -> DataFrame:
    return spark.read.schema(f"{columns}, batch bigint").parquet(path).dropDuplicates()


def _after_batch(spark: SparkSession, path: str, columns: str, batch: int) -> DataFrame:
    """What the given batch has stored; nothing before the first."""
    if batch < 0:
        return spark.createDataFrame([], columns)
    return _stored(spark, path, columns).filter(F.col("batch") == batch).drop("batch")


def store_hours(pos: DataFrame, grace: dt.timedelta = GRACE) -> DataFrame:
    """Lines and units per store and UTC hour of sale, from a finished table.

    The first copy of a line decides; it counts if it has a sale time and
    arrived by the start of its hour plus ``grace``.
    """
    lines = pos_dedup(pos).withColumn("WindowStart", hour_window_start(F.col("TransactionTime")))
    return lines.filter(F.col("ReceivedAt") <= F.col("WindowStart") + F.lit(grace)).groupBy("StoreID", "WindowStart").agg(
        F.count("*").alias("Lines"), F.sum(F.col("Quantity").cast("long")).alias("Units"))


def start_store_hours(feed: DataFrame, root: str, grace: dt.timedelta = GRACE, available_now: bool = True) -> StreamingQuery:
    """Count the feed's lines per store and hour under ``root``.

    An hour is emitted once, as soon as any row arrives after its start plus
    ``grace``; until then it is open and may grow.
    """
    spark = feed.sparkSession

    def step(lines: DataFrame, batch: int) -> None:
        new = store_hours(lines.filter("NOT Resent").drop("Resent"), grace)
        before = _after_batch(spark, f"{root}/open", STORE_HOURS, batch - 1).filter("Lines > 0")
        hours = before.unionByName(new).groupBy("StoreID", "WindowStart").agg(
            F.sum("Lines").alias("Lines"), F.sum("Units").alias("Units"))
        clock = lines.select(F.max("ReceivedAt")).scalar()
        final = F.coalesce(F.col("WindowStart") + F.lit(grace) < clock, F.lit(False))
        _store(hours.filter(final), f"{root}/final", batch)
        # A row without lines tells which batch was the last, also when no hour is open.
        done = spark.range(1).selectExpr("'' AS StoreID", "TIMESTAMP_MICROS(0) AS WindowStart", "0L AS Lines", "0L AS Units")
        _store(hours.filter(~final).unionByName(done), f"{root}/open", batch)

    return _follow(feed, root, step, available_now)


def final_store_hours(spark: SparkSession, root: str) -> DataFrame:
    """The hours that can no longer change, each once."""
    return _stored(spark, f"{root}/final", STORE_HOURS).drop("batch")


def open_store_hours(spark: SparkSession, root: str) -> DataFrame:
    """The hours still open after the last batch, as counted so far."""
    return _latest(spark, f"{root}/open", STORE_HOURS).filter("Lines > 0")


def _latest(spark: SparkSession, path: str, columns: str) -> DataFrame:
    rows = _stored(spark, path, columns)
    return rows.filter(F.col("batch") == rows.select(F.max("batch")).scalar()).drop("batch")


def start_sales_totals(feed: DataFrame, dim_customer: DataFrame, dim_store: DataFrame, dim_product: DataFrame,
                       root: str, available_now: bool = True) -> StreamingQuery:
    """Keep sales totals per year, hour of day and product name under ``root``, for ``headline_figures``.

    Lines are resolved and priced as ``fact_build`` does, against the dimensions as they stand.
    """
    spark = feed.sparkSession

    def step(lines: DataFrame, batch: int) -> None:
        new = lines.filter("NOT Resent").drop("Resent")
        resolved = resolve_lines(new, dim_customer, dim_store, dim_product, product_columns=("ProductName",))
        sales = facts_from_resolved(resolved, keep=("p_ProductName",)).select(
            F.year("TransactionTime").alias("Year"), F.hour("TransactionTime").alias("Hour"),
            F.col("p_ProductName").alias("ProductName"), F.col("TotalAmount").alias("TotalSales"),
            F.lit(1).cast("long").alias("TotalOrders"), F.col("Quantity").cast("long").alias("Units"))
        before = _after_batch(spark, f"{root}/totals", SALES_TOTALS, batch - 1)
        totals = before.unionByName(sales).groupBy("Year", "Hour", "ProductName").agg(
            F.sum("TotalSales").cast("decimal(28,2)").alias("TotalSales"),
            F.sum("TotalOrders").alias("TotalOrders"), F.sum("Units").alias("Units"))
        _store(totals, f"{root}/totals", batch)

    return _follow(feed, root, step, available_now)


def headline_figures(spark: SparkSession, root: str) -> DataFrame:
    """Per year: sales, orders, the item with the most units and the hour with the most orders, as of the last batch.

    Ties go to the smallest name and the earliest hour; products without a name can't win.
    """
    totals = _latest(spark, f"{root}/totals", SALES_TOTALS)
    items = totals.filter("ProductName IS NOT NULL").groupBy("Year", "ProductName").agg(F.sum("Units").alias("_units"))
    best = items.groupBy("Year").agg(F.min_by("ProductName", F.struct(-F.col("_units"), "ProductName")).alias("PopularItem"))
    hours = totals.groupBy("Year", "Hour").agg(F.sum("TotalSales").alias("_sales"), F.sum("TotalOrders").alias("_orders"))
    years = hours.groupBy("Year").agg(
        F.sum("_sales").cast("decimal(28,2)").alias("TotalSales"), F.sum("_orders").alias("TotalOrders"),
        F.min_by("Hour", F.struct(-F.col("_orders"), "Hour")).alias("PeakHour"))
    return years.join(best, "Year", "left").select("Year", "TotalSales", "TotalOrders", "PopularItem", "PeakHour")
