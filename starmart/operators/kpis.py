"""Headline KPIs, top-k rankings and chart datasets over the sales mart.

Totals used as denominators are scalar subqueries (``DataFrame.scalar``):
Spark computes them once and embeds the value, so no cross join is
planned. Top-k reports use ``orderBy(...).limit(n)``, which Spark runs as a
per-partition top-k followed by a merge; per-group top-k uses a window with
``row_number`` that Spark limits per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.reports import CUST, PROD, orders, orders_by_hour, revenue, discount_usage


def kpi_summary(mart: DataFrame) -> DataFrame:
    """One row: total sales, total orders and average order value (sum over count)."""
    totals = mart.agg(revenue("TotalSales"), orders("TotalOrders"))
    return totals.select(
        "TotalSales",
        "TotalOrders",
        F.try_divide(F.col("TotalSales").cast("double"), F.col("TotalOrders")).alias("AvgOrderValue"),
    )


def yearly_sales(mart: DataFrame) -> DataFrame:
    """Revenue per calendar year."""
    return mart.groupBy("Date_Year").agg(revenue())


def most_popular_item(mart: DataFrame) -> DataFrame:
    """The product name with the most units sold, all sizes together; ties to the smallest name."""
    units = (
        mart.filter(F.col("Product_ProductName").isNotNull())
        .groupBy("Product_ProductName")
        .agg(F.sum(F.col("Sales_Quantity").cast("long")).alias("UnitsSold"))
    )
    return units.orderBy(F.desc_nulls_last("UnitsSold"), F.asc("Product_ProductName")).limit(1)


def peak_hour(mart: DataFrame) -> DataFrame:
    """The hour of day with the most orders; ties to the lowest hour."""
    hours = orders_by_hour(mart).filter(F.col("HourOfDay").isNotNull())
    return hours.orderBy(F.desc("TotalOrders"), F.asc("HourOfDay")).limit(1).select("HourOfDay", "TotalOrders")


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` with a ``Rank`` from 1.

    The window runs over the at most ``n`` rows left after the limit.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_customers(mart: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue customers; ties by ID then nickname."""
    groups = mart.filter(F.col("Customer_CustomerID").isNotNull()).groupBy(*CUST).agg(revenue(), orders())
    order = [F.desc_nulls_last("TotalRevenue"), F.asc("Customer_CustomerID"), F.asc("Customer_Nickname")]
    return _ranked(groups, order, n).select("Rank", *CUST, "TotalRevenue", "TotalOrders")


def top_n_products(mart: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue product variants; ties by ID then name."""
    groups = mart.filter(F.col("Product_ProductID").isNotNull()).groupBy(*PROD).agg(revenue(), orders())
    order = [F.desc_nulls_last("TotalRevenue"), F.asc("Product_ProductID"), F.asc("Product_ProductName")]
    return _ranked(groups, order, n).select("Rank", *PROD, "TotalRevenue", "TotalOrders")


def best_product_per_store(mart: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` highest-revenue products of each store ID, across its renames; ties to the smaller product ID."""
    pairs = (
        mart.filter(F.col("Store_StoreID").isNotNull() & F.col("Product_ProductID").isNotNull())
        .groupBy("Store_StoreID", "Product_ProductID")
        .agg(revenue())
    )
    w = Window.partitionBy("Store_StoreID").orderBy(F.desc_nulls_last("TotalRevenue"), F.asc("Product_ProductID"))
    return pairs.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def clv_distribution(mart: DataFrame, width: int = 500000) -> DataFrame:
    """Customer counts in fixed-width bins of lifetime revenue (lower bound included)."""
    ltv = (
        mart.filter(F.col("Customer_CustomerID").isNotNull())
        .groupBy("Customer_CustomerID")
        .agg(revenue("_rev"))
        .filter(F.col("_rev").isNotNull())
    )
    w = F.lit(width).cast("decimal(28,2)")
    bin_start = (F.floor(F.col("_rev") / w) * w).cast("decimal(28,2)").alias("BinStart")
    return ltv.groupBy(bin_start).agg(F.count(F.lit(1)).alias("Customers"))


def discount_share(mart: DataFrame) -> DataFrame:
    """Share of orders with and without a discount, in percent."""
    split = discount_usage(mart).select("DiscountUsed", "TotalOrders")
    total = mart.select(orders("_all")).scalar()
    return split.select(
        "DiscountUsed", "TotalOrders", F.try_divide(F.lit(100.0) * F.col("TotalOrders"), total.cast("double")).alias("SharePct")
    )


_GRAINS = {"day", "month", "quarter", "year"}


def sales_trend(mart: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue and orders per day, month, quarter or year, in calendar order (NULL first)."""
    if grain not in _GRAINS:
        raise ValueError(f"grain must be one of {sorted(_GRAINS)}")
    period = (
        F.col("Date_FullDate") if grain == "day" else F.trunc("Date_FullDate", grain)
    ).cast("date").alias("Period")
    return mart.groupBy(period).agg(revenue(), orders()).orderBy(F.asc_nulls_first("Period"))


def top_contributors(mart: DataFrame, by: str = "Sales_OrderChannel", n: int = 3) -> DataFrame:
    """The ``n`` values of ``by`` bringing the most revenue, with their share of all revenue (NULL if there is none)."""
    groups = mart.filter(F.col(by).isNotNull()).groupBy(by).agg(revenue())
    total = mart.select(revenue("_all")).scalar()
    ranked = _ranked(groups, [F.desc_nulls_last("TotalRevenue"), F.asc(by)], n)
    share = F.try_divide(F.lit(100.0) * F.col("TotalRevenue").cast("double"), total.cast("double"))
    return ranked.select("Rank", by, "TotalRevenue", share.alias("SharePct"))


def geo_sales(mart: DataFrame, level: str = "province") -> DataFrame:
    """Revenue and orders by store province, or by province and city."""
    keys = {"province": ["Store_Province"], "city": ["Store_Province", "Store_City"]}[level]
    return mart.groupBy(*keys).agg(revenue(), orders())


def sales_crosstab(
    mart: DataFrame,
    rows: Sequence[str] = ("Store_StoreID",),
    column: str = "Date_Year",
    values: Sequence = (2024, 2025),
    prefix: str = "Y",
) -> DataFrame:
    """A rows-by-column revenue matrix; empty cells are 0 and other column values are ignored."""
    pivoted = mart.groupBy(*rows).pivot(column, list(values)).agg(F.sum("Sales_TotalAmount"))
    zero = F.lit(0).cast("decimal(28,2)")
    return pivoted.select(
        *rows, *[F.coalesce(F.col(str(v)), zero).alias(f"{prefix}{v}") for v in values]
    )
