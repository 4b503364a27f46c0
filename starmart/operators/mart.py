"""The calendar dimension and the wide sales mart.

The mart flattens the star: every sale is left-joined to the calendar (by
``DateKey``) and to the customer, product and store dimensions (by their
surrogate keys) with no date or current-version test. A sale whose key
matches nothing keeps NULL attributes; a key matching k dimension rows gives
k mart rows, as a plain left join does.

Plan shape: Spark broadcasts each dimension or shuffles both sides, by measured
size (``joins.lookup_join``); the fact table is scanned once either way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import (
    date_key,
    is_weekend,
    month_name,
    quarter_label,
    week_of_year_sunday,
    weekday_name,
)
from starmart.operators import joins
from starmart.operators.joins import frequent_values, lookup_join
from starmart.schemas import DM_SALES, FACT_SALES, MART_COLUMNS, MART_SIDES
from starmart.sources.builds import newest_build, read_build, write_build
from starmart.sources.tables import Star

CALENDAR_START = "2020-01-01"
CALENDAR_END = "2100-12-31"

#: The order in which sales meet their dimensions.
LARGEST_FIRST = ("Customer", "Store", "Product", "Date")


def calendar_dim(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty when reversed.

    Columns: DateKey int, FullDate date, Day tinyint, DayOfWeek, WeekOfYear
    tinyint (Sunday-first, from 0), Month (full name), Year smallint,
    Quarter (``Q1``..``Q4``), IsWeekend (``Yes``/``No``).
    """
    d0 = dt.date.fromisoformat(start)
    days = max((dt.date.fromisoformat(end) - d0).days + 1, 0)
    d = F.col("FullDate")
    return (
        spark.range(days)
        .select(F.date_add(F.lit(d0), F.col("id").cast("int")).alias("FullDate"))
        .select(
            date_key(d).alias("DateKey"),
            d,
            F.dayofmonth(d).cast("tinyint").alias("Day"),
            weekday_name(d).alias("DayOfWeek"),
            week_of_year_sunday(d).alias("WeekOfYear"),
            month_name(d).alias("Month"),
            F.year(d).cast("smallint").alias("Year"),
            quarter_label(d).alias("Quarter"),
            is_weekend(d).alias("IsWeekend"),
        )
    )


def prefix_columns(df: DataFrame, prefix: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Keep ``columns`` of ``df`` renamed ``<prefix>_<column>``, values unchanged."""
    return df.select([F.col(c).alias(f"{prefix}_{c}") for c in columns])


def sales_mart(star: Star, calendar: DataFrame) -> DataFrame:
    """The 38-column sales mart: four left joins from the fact table on the dimension keys.

    The dimensions that can outgrow a broadcast come first, so that a shuffle
    of the sales doesn't carry the columns of the small ones along. Customers
    with a large share of the sales, such as the walk-in guest, are dealt over
    many tasks; one pass over the sales' customer keys finds them.
    """
    mart = star.fact_sales.select([F.col(c).alias(f"Sales_{c}") for c in FACT_SALES.names])
    dims = {"Date": calendar, "Customer": star.dim_customer, "Product": star.dim_product, "Store": star.dim_store}
    for prefix, key, columns in sorted(MART_SIDES, key=lambda side: LARGEST_FIRST.index(side[0])):
        side = dims[prefix].select(F.col(key).alias(f"_{prefix}_key"), *[F.col(c).alias(f"{prefix}_{c}") for c in columns])
        if prefix == "Customer" and star.dim_customer.count() > joins.BROADCAST_ROWS:
            side = side.hint("merge")
        frequent = frequent_values(star.fact_sales, key) if prefix == "Customer" else ()
        mart = lookup_join(mart, side, [f"Sales_{key}"], [f"_{prefix}_key"], frequent=frequent, spread_by="Sales_SalesID")
    return mart.select(MART_COLUMNS)


def mart_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The mart over the star tables stored in ``folder`` and the standard calendar."""
    from starmart.sources.tables import read_star

    return sales_mart(read_star(spark, folder), calendar_dim(spark))


def write_mart(mart: DataFrame, table: str, years: list[str] | None = None) -> DataFrame:
    """Write a new build of the mart in folder ``table``, partitioned by ``Date_Year``, and read it back.

    Partitioning by year lets date filters prune whole folders. With ``years``
    (as text, NULL as empty) only these are replaced, by the rows of ``mart``.
    """
    parts = write_build(mart, table, partition_by="Date_Year", only=years)
    return read_build(mart.sparkSession, parts, DM_SALES.struct(), "Date_Year").select(MART_COLUMNS)


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The mart's rows in one folder, with its columns in mart order."""
    return spark.read.schema(DM_SALES.struct()).parquet(path).select(MART_COLUMNS)


def current_mart(spark: SparkSession, table: str) -> DataFrame:
    """The newest finished build of the mart in folder ``table``, whichever session has written it."""
    parts = newest_build(spark, table)
    if parts is None:
        raise FileNotFoundError(f"No mart has been built in {table} yet")
    return read_build(spark, parts, DM_SALES.struct(), "Date_Year").select(MART_COLUMNS)


def years_to_restate(sales: DataFrame, old_key: str, old: DataFrame, new: DataFrame, calendar: DataFrame) -> list[str]:
    """The years with sales whose customer columns change, as text (no year as empty).

    ``sales`` have their new ``CustomerKey`` and the one before it in
    ``old_key``; ``old`` and ``new`` are the customer dimension before and after.
    """
    columns = ["CustomerKey", *next(own for prefix, _, own in MART_SIDES if prefix == "Customer")]
    before, after = old.select(columns), new.select(columns)
    # Rows that stand in one of the two more often than in the other, found in one shuffle of both.
    both = before.withColumn("_more", F.lit(1)).unionByName(after.withColumn("_more", F.lit(-1)))
    changed = both.groupBy(columns).agg(F.sum("_more").alias("_more")).filter("_more != 0").select(
        F.col("CustomerKey").alias("_changed")).distinct()
    days = lookup_join(sales, changed, ["CustomerKey"], ["_changed"]).filter(
        F.col("_changed").isNotNull() | ~F.col("CustomerKey").eqNullSafe(F.col(old_key))).select("DateKey").distinct()
    years = days.join(calendar.select("DateKey", "Year"), "DateKey", "left").select(F.coalesce(F.col("Year").cast("string"), F.lit("")))
    return sorted(row[0] for row in years.distinct().collect())
