"""Dashboard datasets: several widgets of one dashboard in one long table.

Each dashboard returns ``widget, label, metric, value``: one row per widget
row and measure. ``label`` joins the widget's group values as text with
``' | '`` (NULL as empty; ``''`` for one-row KPIs) and ``value`` is the
measure as double. The values are those of the report or KPI of the same name.

A dashboard reads the mart once: grouping sets give the groups of all its
widgets side by side. A second grouping then sums those up where a widget
counts distinct things or bins its groups. Callers that apply global filters
pass the filtered mart, so every widget sees the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.reports import CUST, PROD, STORE, YM, discounted

#: A widget's measures by name, told from its groups' sums.
TOTALS = {"TotalRevenue": "_revenue", "TotalOrders": "_orders"}
#: Parts that the groups of a top are first ranked in.
TOP_SHARDS = 256


@dataclass(frozen=True)
class Widget:
    """One report of a dashboard. Measures and bins are SQL expressions.

    ``by`` are its groups and ``count`` a column whose distinct values are
    members. ``bins`` replaces the groups by something told from their sums.
    Of ranked widgets only the ``top`` groups stay, within equal values of the
    first ``within`` groups; groups without the values in ``known`` never count.
    """

    name: str
    by: tuple[str, ...]
    metrics: dict[str, str]
    count: str | None = None
    bins: str | None = None
    top: int | None = None
    within: int = 0
    known: tuple[str, ...] = ()

    @property
    def columns(self) -> set[str]:
        return {*self.by, *([self.count] if self.count else [])}


def _grouped(mart: DataFrame, widgets: list[Widget]) -> DataFrame:
    """``widget``, its groups as text in ``keys``, and their sums, in one pass over the mart.

    Groups of single customers are nearly as many as the sales. A task keeps
    all those of its rows in memory, so the sales are first dealt into parts
    of bounded size; stored files can give a task many times more.
    """
    if any("Customer_CustomerID" in widget.columns for widget in widgets):
        mart = mart.hint("rebalance", "Sales_SalesID")
    # Reports by hour and by discount group by values that the mart does not store.
    rows = mart.withColumns({"_hour": F.hour("Sales_TransactionTime"), "_discounted": discounted()})
    columns = sorted(set().union(*(widget.columns for widget in widgets)))
    sets = sorted({tuple(sorted(widget.columns)) for widget in widgets})
    sums = rows.groupingSets([[F.col(c) for c in group] for group in sets], *columns).agg(
        F.grouping_id().alias("_set"), F.count("Sales_SalesID").alias("_orders"), F.sum("Sales_TotalAmount").alias("_revenue"),
        F.sum("Sales_DiscountAmount").alias("_discount"), F.min("Date_FullDate").alias("_first"), F.max("Date_FullDate").alias("_last"))

    def entry(widget: Widget) -> Column:
        left_out = sum(1 << at for at, column in enumerate(reversed(columns)) if column not in widget.columns)
        keys = F.array(F.expr(widget.bins)) if widget.bins else F.array(*[F.col(c).cast("string") for c in widget.by]).cast("array<string>")
        wanted = F.col("_set") == left_out
        for column in widget.known:
            wanted = wanted & F.col(column).isNotNull()
        members = F.col(widget.count).isNotNull() if widget.count else F.lit(False)
        return F.when(wanted, F.struct(F.lit(widget.name).alias("widget"), keys.alias("keys"), members.alias("member")))

    spread = sums.select(F.explode(F.array_compact(F.array(*map(entry, widgets)))).alias("_of"), "_orders", "_revenue", "_discount").select(
        "_of.*", "_orders", "_revenue", "_discount")
    for widget in widgets:
        if not widget.by:
            # Headline figures have a row even without a single sale.
            spread = spread.unionByName(mart.sparkSession.range(1).select(
                F.lit(widget.name).alias("widget"), F.array().cast("array<string>").alias("keys"), F.lit(False).alias("member"),
                F.lit(0).cast("long").alias("_orders")), allowMissingColumns=True)
    return spread.groupBy("widget", "keys").agg(
        F.sum("_orders").alias("_orders"), F.sum("_revenue").alias("_revenue"), F.sum("_discount").alias("_discount"),
        F.count_if("member").alias("_members"))


def _ranked(groups: DataFrame, widgets: list[Widget]) -> DataFrame:
    """Keep the top groups of ranked widgets by revenue, ties by their values, and put the rank before an overall top's values."""
    tops = [widget for widget in widgets if widget.top]
    if not tops:
        return groups
    order = [F.desc_nulls_last("_revenue"), F.asc("keys")]
    choose = lambda value, other: F.coalesce(*[F.when(F.col("widget") == w.name, value(w)) for w in tops], other)
    limit = choose(lambda w: F.lit(w.top), F.lit(None).cast("int"))
    within = choose(lambda w: F.slice("keys", 1, w.within), F.slice("keys", 1, 0))
    groups = groups.withColumns({"_limit": limit, "_within": within, "_shard": F.abs(F.hash("keys") % TOP_SHARDS)})
    # The best of each shard come first, so that no task sorts all customers.
    for parts in (["widget", "_within", "_shard"], ["widget", "_within"]):
        place = F.row_number().over(Window.partitionBy(*parts).orderBy(*order))
        groups = groups.withColumn("_rank", place).filter(F.col("_limit").isNull() | (F.col("_rank") <= F.col("_limit")))
    overall = F.col("widget").isin([w.name for w in tops if not w.within])
    return groups.withColumn("keys", F.when(overall, F.concat(F.array(F.col("_rank").cast("string")), "keys")).otherwise(F.col("keys")))


def dashboard(mart: DataFrame, widgets: list[Widget]) -> DataFrame:
    """The rows of all ``widgets``."""
    groups = _ranked(_grouped(mart, widgets), widgets)
    if any("_all_orders" in measure for widget in widgets for measure in widget.metrics.values()):
        groups = groups.withColumn("_all_orders", F.sum("_orders").over(Window.partitionBy("widget")))
    cells = F.coalesce(*[F.when(F.col("widget") == widget.name, F.array(*[
        F.struct(F.lit(metric).alias("metric"), F.expr(value).cast("double").alias("value")) for metric, value in widget.metrics.items()]))
        for widget in widgets])
    label = F.array_join("keys", " | ", "")
    return groups.select("widget", label.alias("label"), F.explode(cells).alias("_cell")).select("widget", "label", "_cell.metric", "_cell.value")


REVENUE_TIME = Widget("revenue_time", tuple(YM), TOTALS)
DISCOUNT_EFFECTIVENESS = Widget("discount_effectiveness", ("_discounted",), TOTALS, bins="IF(_discounted, 'Discounted', 'FullPrice')")
DISCOUNTED_PRODUCTS = Widget("top_discounted_products", tuple(PROD), {"TotalDiscount": "_discount"})
#: Customers by what they have spent so far, in steps of 500,000.
CLV_BIN = "CAST(CAST(FLOOR(_revenue / 500000) * 500000 AS DECIMAL(28,2)) AS STRING)"

EXECUTIVE = [
    Widget("kpi_summary", (), {"TotalSales": "_revenue", "TotalOrders": "_orders", "AvgOrderValue": "try_divide(double(_revenue), _orders)"}),
    Widget("top_n_customers", tuple(CUST), TOTALS, top=5, known=("Customer_CustomerID",)),
    Widget("top_n_products", tuple(PROD), TOTALS, top=5, known=("Product_ProductID",)),
    REVENUE_TIME, DISCOUNT_EFFECTIVENESS]
CUSTOMER = [
    Widget("clv_distribution", ("Customer_CustomerID",), {"Customers": "_members"}, count="Customer_CustomerID", bins=CLV_BIN,
           known=("Customer_CustomerID", "_revenue")),
    Widget("repeat_purchase", tuple(CUST), {"TotalOrders": "_orders", "ActiveDays": "_members"}, count="Date_FullDate"),
    Widget("new_vs_returning", ("Customer_CustomerID",), {"CustomerCount": "_members", "TotalRevenue": "_revenue"},
           count="Customer_CustomerID", bins="IF(_first = _last, 'New', 'Returning')"),
    Widget("customer_gender", ("Customer_Gender",), {"TotalCustomers": "_members", "TotalRevenue": "_revenue"}, count="Customer_CustomerID"),
    Widget("membership_revenue", ("Customer_MembershipLevel",), {"TotalCustomers": "_members", "TotalRevenue": "_revenue"},
           count="Customer_CustomerID")]
PRODUCT = [
    Widget("top_products", tuple(PROD), TOTALS),
    Widget("category_trends", ("Product_Category", *YM), {"TotalRevenue": "_revenue"}),
    Widget("product_size", ("Product_Size",), TOTALS), DISCOUNTED_PRODUCTS]
STORES = [
    Widget("revenue_store", tuple(STORE), TOTALS),
    Widget("store_customers", tuple(STORE), {"UniqueCustomers": "_members"}, count="Customer_CustomerID"),
    Widget("store_performance", (*STORE, *YM), TOTALS),
    Widget("best_product_per_store", ("Store_StoreID", "Product_ProductID"), {"TotalRevenue": "_revenue"}, top=1, within=1,
           known=("Store_StoreID", "Product_ProductID"))]
TIME = [
    REVENUE_TIME, Widget("orders_weekday", ("Date_DayOfWeek",), TOTALS), Widget("orders_by_hour", ("_hour",), TOTALS),
    Widget("weekend_vs_weekday", ("Date_IsWeekend",), TOTALS)]
PROMOTIONS = [
    Widget("discount_share", ("_discounted",), {"TotalOrders": "_orders", "SharePct": "try_divide(100D * _orders, _all_orders)"},
           bins="IF(_discounted, 'Yes', 'No')"),
    DISCOUNT_EFFECTIVENESS, DISCOUNTED_PRODUCTS]
DASHBOARDS = {"executive": EXECUTIVE, "customer": CUSTOMER, "product": PRODUCT, "store": STORES, "time": TIME, "promotions": PROMOTIONS}


def all_dashboards(mart: DataFrame) -> DataFrame:
    """Every dashboard's rows, with the dashboard's name in ``Dashboard``."""
    each = [dashboard(mart, widgets).select(F.lit(name).alias("Dashboard"), "*") for name, widgets in DASHBOARDS.items()]
    return reduce(DataFrame.unionByName, each)
