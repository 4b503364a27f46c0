"""The 24 stored reports over the sales mart.

Each report is a function of the mart DataFrame, so filters (date range,
province, row-level access) apply *before* it runs: most reports drop the
columns such filters need. Conventions shared by all of them:

- revenue is the exact sum of ``Sales_TotalAmount`` (``decimal(28,2)``);
- an order is a mart row with a sale ID, so a repeated ID counts each time;
- sales whose dimension lookup failed carry NULL attributes and form their
  own NULL group; labels group by their exact text;
- months are names, so time-sorted reports run April, August, December.

Every aggregation is partial-then-final, so a store or customer that holds a
large share of the sales is pre-aggregated on each partition before the
shuffle. Sorting is the last step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUST = ["Customer_CustomerID", "Customer_Nickname"]
PROD = ["Product_ProductID", "Product_ProductName"]
STORE = ["Store_StoreID", "Store_StoreName"]
YM = ["Date_Year", "Date_Month"]


def revenue(alias: str = "TotalRevenue") -> Column:
    """Exact revenue: the sum of sale totals, NULLs ignored."""
    return F.sum("Sales_TotalAmount").alias(alias)


def orders(alias: str = "TotalOrders") -> Column:
    """Order count: sale rows with an ID, repeated IDs counted each time."""
    return F.count("Sales_SalesID").alias(alias)


def buyers(alias: str) -> Column:
    """Distinct non-null customer IDs."""
    return F.count_distinct("Customer_CustomerID").alias(alias)


def discounted() -> Column:
    """True for a sale with a positive discount; a NULL discount is full price."""
    return F.coalesce(F.col("Sales_DiscountAmount") > 0, F.lit(False))


def top_customers(mart: DataFrame) -> DataFrame:
    """Every customer (ID and nickname) with revenue and orders, highest revenue first."""
    return mart.groupBy(*CUST).agg(revenue(), orders()).orderBy(F.desc("TotalRevenue"))


def avg_order_value(mart: DataFrame) -> DataFrame:
    """Mean sale value per customer: revenue as double over orders."""
    agg = mart.groupBy(*CUST).agg(revenue("_rev"), orders())
    return agg.select(*CUST, F.try_divide(F.col("_rev").cast("double"), F.col("TotalOrders")).alias("AvgOrderValue"), "TotalOrders")


def customer_gender(mart: DataFrame) -> DataFrame:
    """Distinct buyers and revenue by gender."""
    return mart.groupBy("Customer_Gender").agg(buyers("TotalCustomers"), revenue())


def membership_revenue(mart: DataFrame) -> DataFrame:
    """Distinct buyers and revenue by the tier held at the time of sale.

    A customer who bought under two tiers counts in both, so the counts do not add up.
    """
    return mart.groupBy("Customer_MembershipLevel").agg(buyers("TotalCustomers"), revenue())


def customer_ltv(mart: DataFrame) -> DataFrame:
    """Spend to date per customer (no forecast)."""
    return mart.groupBy(*CUST).agg(revenue("LifetimeRevenue"), orders())


def repeat_purchase(mart: DataFrame) -> DataFrame:
    """Orders and distinct active days per customer."""
    return mart.groupBy(*CUST).agg(orders(), F.count_distinct("Date_FullDate").alias("ActiveDays"))


def high_value_customers(mart: DataFrame, threshold: int | float = 100000) -> DataFrame:
    """Customers whose revenue is strictly above ``threshold``."""
    return mart.groupBy(*CUST).agg(revenue()).filter(F.col("TotalRevenue") > F.lit(threshold))


def new_vs_returning(mart: DataFrame) -> DataFrame:
    """New (every purchase on one day) against Returning customers: head count and revenue.

    Customers are grouped by ID alone; NULL dates make a customer Returning
    and the NULL customer adds revenue but no head count.
    """
    per_customer = mart.groupBy("Customer_CustomerID").agg(
        F.min("Date_FullDate").alias("_first"), F.max("Date_FullDate").alias("_last"), revenue("_rev")
    )
    kind = F.when(F.col("_first") == F.col("_last"), F.lit("New")).otherwise(F.lit("Returning"))
    return per_customer.groupBy(kind.alias("CustomerType")).agg(
        F.count("Customer_CustomerID").alias("CustomerCount"), F.sum("_rev").cast("decimal(28,2)").alias("TotalRevenue")
    )


def customer_cohorts(mart: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: cohort size, customers who bought again, their share and revenue.

    Rows without a customer or a date are left out. Sales are first reduced to
    one row per customer and month.
    """
    monthly = mart.filter(F.col("Customer_CustomerID").isNotNull() & F.col("Date_FullDate").isNotNull()).groupBy(
        "Customer_CustomerID", F.trunc("Date_FullDate", "month").alias("_month")).agg(F.sum("Sales_TotalAmount").alias("_revenue"))
    first = monthly.groupBy("Customer_CustomerID").agg(F.min("_month").alias("CohortMonth"))
    cells = monthly.join(first, "Customer_CustomerID").groupBy(
        "CohortMonth", F.months_between("_month", "CohortMonth").cast("int").alias("MonthsSince")).agg(
        F.count("*").alias("ActiveCustomers"), F.sum("_revenue").cast("decimal(28,2)").alias("Revenue"))
    sizes = first.groupBy("CohortMonth").agg(F.count("*").alias("CohortSize"))
    return cells.join(sizes, "CohortMonth").select(
        "CohortMonth", "MonthsSince", "CohortSize", "ActiveCustomers",
        (100 * F.col("ActiveCustomers") / F.col("CohortSize")).alias("RetentionPct"), "Revenue")


def top_products(mart: DataFrame) -> DataFrame:
    """Revenue and orders of every product variant (unsorted)."""
    return mart.groupBy(*PROD).agg(revenue(), orders())


def revenue_category(mart: DataFrame) -> DataFrame:
    """Revenue and orders by product category."""
    return mart.groupBy("Product_Category").agg(revenue(), orders())


def product_size(mart: DataFrame) -> DataFrame:
    """Revenue and orders by product size."""
    return mart.groupBy("Product_Size").agg(revenue(), orders())


def top_product_store(mart: DataFrame) -> DataFrame:
    """Revenue of every store and product pair, best products first within each store."""
    return mart.groupBy(*STORE, *PROD).agg(revenue()).orderBy(F.asc("Store_StoreID"), F.desc("TotalRevenue"))


def category_trends(mart: DataFrame) -> DataFrame:
    """Revenue by category and month, sorted by category, year and month name."""
    return mart.groupBy("Product_Category", *YM).agg(revenue()).orderBy("Product_Category", *YM)


def revenue_store(mart: DataFrame) -> DataFrame:
    """Revenue and orders by store ID and name; a renamed store gives one row per name."""
    return mart.groupBy(*STORE).agg(revenue(), orders())


def store_customers(mart: DataFrame) -> DataFrame:
    """Distinct buyers per store ID and name."""
    return mart.groupBy(*STORE).agg(buyers("UniqueCustomers"))


def store_performance(mart: DataFrame) -> DataFrame:
    """Revenue and orders by store and month."""
    return mart.groupBy(*STORE, *YM).agg(revenue(), orders())


def revenue_time(mart: DataFrame) -> DataFrame:
    """Revenue and orders by year and month, sorted by year then month name."""
    return mart.groupBy(*YM).agg(revenue(), orders()).orderBy(*YM)


def orders_weekday(mart: DataFrame) -> DataFrame:
    """Orders and revenue by weekday name."""
    return mart.groupBy("Date_DayOfWeek").agg(orders(), revenue())


def orders_by_hour(mart: DataFrame) -> DataFrame:
    """Orders and revenue by hour of the sale time (NULL when the time is missing)."""
    hour = F.hour("Sales_TransactionTime").cast("int").alias("HourOfDay")
    return mart.groupBy(hour).agg(orders(), revenue()).orderBy("HourOfDay")


def weekend_vs_weekday(mart: DataFrame) -> DataFrame:
    """Orders and revenue on weekend days against weekdays."""
    return mart.groupBy("Date_IsWeekend").agg(orders(), revenue())


def monthly_repeat_orders(mart: DataFrame) -> DataFrame:
    """Customer-months with two or more orders."""
    return (
        mart.groupBy(*YM, "Customer_CustomerID")
        .agg(orders("OrdersThisMonth"))
        .filter(F.col("OrdersThisMonth") > 1)
    )


def discount_usage(mart: DataFrame) -> DataFrame:
    """Orders and revenue with (``Yes``) and without (``No``) a positive discount."""
    used = F.when(discounted(), F.lit("Yes")).otherwise(F.lit("No")).alias("DiscountUsed")
    return mart.groupBy(used).agg(orders(), revenue())


def top_discounted_products(mart: DataFrame) -> DataFrame:
    """Every product ranked by the total discount given on it."""
    return mart.groupBy(*PROD).agg(F.sum("Sales_DiscountAmount").alias("TotalDiscount")).orderBy(F.desc("TotalDiscount"))


def discount_effectiveness(mart: DataFrame) -> DataFrame:
    """Orders and revenue of discounted against full-price sales."""
    kind = F.when(discounted(), F.lit("Discounted")).otherwise(F.lit("FullPrice")).alias("OrderType")
    return mart.groupBy(kind).agg(orders(), revenue())


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "top_customers": top_customers,
    "avg_order_value": avg_order_value,
    "customer_gender": customer_gender,
    "membership_revenue": membership_revenue,
    "customer_ltv": customer_ltv,
    "repeat_purchase": repeat_purchase,
    "high_value_customers": high_value_customers,
    "new_vs_returning": new_vs_returning,
    "top_products": top_products,
    "revenue_category": revenue_category,
    "product_size": product_size,
    "top_product_store": top_product_store,
    "category_trends": category_trends,
    "revenue_store": revenue_store,
    "store_customers": store_customers,
    "store_performance": store_performance,
    "revenue_time": revenue_time,
    "orders_weekday": orders_weekday,
    "orders_by_hour": orders_by_hour,
    "weekend_vs_weekday": weekend_vs_weekday,
    "monthly_repeat_orders": monthly_repeat_orders,
    "discount_usage": discount_usage,
    "top_discounted_products": top_discounted_products,
    "discount_effectiveness": discount_effectiveness,
}
