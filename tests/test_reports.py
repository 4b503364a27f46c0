"""Reports, KPIs and filters against independent DuckDB SQL, plus a hand-computed golden star."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import assert_same
from starmart.operators import dashboards, joins, kpis, reports
from starmart.operators.mart import calendar_dim, current_mart, sales_mart, write_mart
from starmart.operators.reports_sql import REPORT_SQL
from starmart.plans import reporting
from starmart.schemas import DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE, FACT_SALES
from starmart.session import shared_path
from starmart.sources.builds import unused_folders
from starmart.sources.tables import Star

#: Types of the reports' columns; all others are text.
COLUMN_TYPES = {
    **dict.fromkeys(["TotalRevenue", "TotalSales", "LifetimeRevenue", "Revenue", "TotalDiscount", "BinStart", "Y2024", "Y2025"],
                    "decimal(28,2)"),
    **dict.fromkeys(["TotalOrders", "TotalCustomers", "CustomerCount", "UniqueCustomers", "Customers", "ActiveDays",
                     "OrdersThisMonth", "UnitsSold", "CohortSize", "ActiveCustomers", "Stores", "Buyers", "Orders", "Rows",
                     "Buyers1", "Buyers7", "Buyers30", "BuyersToDate"], "bigint"),
    **dict.fromkeys(["AvgOrderValue", "SharePct", "RetentionPct"], "double"),
    **dict.fromkeys(["HourOfDay", "Rank", "MonthsSince", "TopHour", "PeakHour"], "int"),
    **dict.fromkeys(["Period", "CohortMonth", "Day", "FirstPurchase", "LastPurchase"], "date"),
    "Date_Year": "smallint",
}


def _job(name):
    return reporting.mart if name == "sales_mart" else getattr(reporting, name)


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql_on_odd_tables(spark, odd, name):
    assert_same(_job(name)(spark, odd), odd, REPORT_SQL[name])


@pytest.mark.parametrize("name", ["top_customers", "membership_revenue", "new_vs_returning", "revenue_time",
                                  "top_n_products", "discount_share", "sales_crosstab", "cross_filter"])
def test_report_matches_sql_on_small_tables(spark, small, name):
    assert_same(_job(name)(spark, small), small, REPORT_SQL[name])


def test_sorted_reports_keep_their_order(spark, odd):
    assert_same(reporting.revenue_time(spark, odd), odd, REPORT_SQL["revenue_time"], ordered_by=["Date_Year", "Date_Month"])
    assert_same(reporting.sales_trend(spark, odd), odd, REPORT_SQL["sales_trend"], ordered_by=["Period"])
    assert_same(reporting.orders_by_hour(spark, odd), odd, REPORT_SQL["orders_by_hour"], ordered_by=["HourOfDay"])


def _d(s):
    return dt.date.fromisoformat(s) if s else None


def _golden_star(spark, repeat_customer=False):
    """A five-sale star invented for the test: a tier change, a rename, a price change, an orphan sale."""
    customers = [
        (1, "C0001", "Ari", "Female", 1990, "Silver", "Bandung", "West Java", _d("2024-01-01"), _d("2024-01-31"), 0, 1),
        (2, "C0001", "Ari", "Female", 1990, "Gold", "Bandung", "West Java", _d("2024-02-01"), None, 1, 2),
        (3, "C0002", "Ari", "Male", 1985, "Regular", "Medan", "North Sumatra", _d("2024-01-01"), None, 1, 1),
    ]
    if repeat_customer:
        customers.append(customers[2])
    products = [
        (1, "P001-S", "Flat White", "Coffee", "Small", Decimal(25000), _d("2024-01-01"), _d("2024-01-31"), 0, 1),
        (2, "P001-S", "Flat White", "Coffee", "Small", Decimal(30000), _d("2024-02-01"), None, 1, 2),
        (3, "P002-L", "Flat White", "Coffee", "Large", Decimal(50000), _d("2024-01-01"), None, 1, 1),
    ]
    stores = [
        (1, "S001", "North", "Bandung", "West Java", "Road 1", _d("2024-01-01"), _d("2024-01-31"), 0, 1),
        (2, "S001", "North Plaza", "Bandung", "West Java", "Road 2", _d("2024-02-01"), None, 1, 2),
        (3, "S002", "South", "Jakarta", "DKI Jakarta", "Road 3", _d("2024-01-01"), None, 1, 1),
    ]
    t = dt.datetime
    sales = [
        (1, 20240131, 1, 1, 1, 2, Decimal(25000), Decimal(0), Decimal(50000), "Cash", "Dine-in", "Completed", t(2024, 1, 31, 21, 59, 59)),
        (2, 20240201, 2, 2, 2, 2, Decimal(30000), Decimal(5000), Decimal(55000), "Card", "Online", "Refunded", t(2024, 2, 1, 8, 0, 0)),
        (3, 20240406, 3, 3, 3, 1, Decimal(50000), Decimal(0), Decimal(50000), "eWallet", "Takeaway", "Completed", t(2024, 4, 6, 8, 30)),
        (4, 20240406, 3, 3, 3, 1, Decimal(50000), None, Decimal(50000), "Cash", "Dine-in", "Cancelled", t(2024, 4, 6, 12, 0)),
        (5, 19990101, 99, 99, 99, 1, Decimal(10000), Decimal(2000), Decimal(8000), "Cash", "Online", "Completed", None),
    ]
    return Star(
        spark.createDataFrame(sales, FACT_SALES.struct()),
        spark.createDataFrame(customers, DIM_CUSTOMER.struct()),
        spark.createDataFrame(products, DIM_PRODUCT.struct()),
        spark.createDataFrame(stores, DIM_STORE.struct()),
    )


def _rows(df):
    return sorted((tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()),
                  key=lambda r: tuple((x is not None, str(x)) for x in r))


@pytest.fixture(scope="module")
def golden(spark):
    return sales_mart(_golden_star(spark), calendar_dim(spark))


def test_golden_mart_keeps_orphans(golden):
    assert golden.count() == 5 and len(golden.columns) == 38
    orphan = golden.filter(F.col("Sales_SalesID") == 5).collect()[0]
    assert all(orphan[c] is None for c in golden.columns if not c.startswith("Sales_"))


def test_golden_repeated_dimension_key_multiplies_rows(spark):
    assert sales_mart(_golden_star(spark, repeat_customer=True), calendar_dim(spark)).count() == 7


def test_golden_reports(golden):
    assert _rows(kpis.kpi_summary(golden)) == [(213000.0, 5, 42600.0)]
    assert _rows(reports.top_customers(golden)) == sorted(
        [("C0001", "Ari", 105000.0, 2), ("C0002", "Ari", 100000.0, 2), (None, None, 8000.0, 1)],
        key=lambda r: tuple((x is not None, str(x)) for x in r))
    assert set(_rows(reports.membership_revenue(golden))) == {
        ("Gold", 1, 55000.0), ("Regular", 1, 100000.0), ("Silver", 1, 50000.0), (None, 0, 8000.0)}
    assert [r[0] for r in _rows(reports.high_value_customers(golden))] == ["C0001"]
    assert set(_rows(reports.new_vs_returning(golden))) == {("New", 1, 100000.0), ("Returning", 1, 113000.0)}
    assert set(_rows(reports.revenue_store(golden))) == {
        ("S001", "North", 50000.0, 1), ("S001", "North Plaza", 55000.0, 1), ("S002", "South", 100000.0, 2),
        (None, None, 8000.0, 1)}
    assert [r["Date_Month"] for r in reports.revenue_time(golden).collect()] == [None, "April", "February", "January"]
    assert [tuple(r) for r in reports.orders_by_hour(golden).collect()] == [
        (None, 1, Decimal("8000.00")), (8, 2, Decimal("105000.00")), (12, 1, Decimal("50000.00")), (21, 1, Decimal("50000.00"))]
    assert _rows(reports.monthly_repeat_orders(golden)) == [(2024, "April", "C0002", 2)]
    assert set(_rows(reports.discount_usage(golden))) == {("No", 3, 150000.0), ("Yes", 2, 63000.0)}


#: Groups and measures of every widget's report.
WIDGETS = {
    "kpi_summary": ([], ["TotalSales", "TotalOrders", "AvgOrderValue"]),
    "top_n_customers": (["Rank", *reports.CUST], ["TotalRevenue", "TotalOrders"]),
    "top_n_products": (["Rank", *reports.PROD], ["TotalRevenue", "TotalOrders"]),
    "revenue_time": (reports.YM, ["TotalRevenue", "TotalOrders"]),
    "discount_effectiveness": (["OrderType"], ["TotalRevenue", "TotalOrders"]),
    "clv_distribution": (["BinStart"], ["Customers"]),
    "repeat_purchase": (reports.CUST, ["TotalOrders", "ActiveDays"]),
    "new_vs_returning": (["CustomerType"], ["CustomerCount", "TotalRevenue"]),
    "customer_gender": (["Customer_Gender"], ["TotalCustomers", "TotalRevenue"]),
    "membership_revenue": (["Customer_MembershipLevel"], ["TotalCustomers", "TotalRevenue"]),
    "top_products": (reports.PROD, ["TotalRevenue", "TotalOrders"]),
    "category_trends": (["Product_Category", *reports.YM], ["TotalRevenue"]),
    "product_size": (["Product_Size"], ["TotalRevenue", "TotalOrders"]),
    "top_discounted_products": (reports.PROD, ["TotalDiscount"]),
    "revenue_store": (reports.STORE, ["TotalRevenue", "TotalOrders"]),
    "store_customers": (reports.STORE, ["UniqueCustomers"]),
    "store_performance": ([*reports.STORE, *reports.YM], ["TotalRevenue", "TotalOrders"]),
    "best_product_per_store": (["Store_StoreID", "Product_ProductID"], ["TotalRevenue"]),
    "orders_weekday": (["Date_DayOfWeek"], ["TotalRevenue", "TotalOrders"]),
    "orders_by_hour": (["HourOfDay"], ["TotalRevenue", "TotalOrders"]),
    "weekend_vs_weekday": (["Date_IsWeekend"], ["TotalRevenue", "TotalOrders"]),
    "discount_share": (["DiscountUsed"], ["TotalOrders", "SharePct"]),
}


@pytest.mark.parametrize("board", sorted(dashboards.DASHBOARDS))
def test_dashboard_widgets_equal_their_reports(spark, odd, board):
    mart = reporting.mart(spark, odd)
    found = Counter(tuple(row) for row in dashboards.dashboard(mart, dashboards.DASHBOARDS[board]).collect())
    expected = Counter()
    for widget in dashboards.DASHBOARDS[board]:
        groups, measures = WIDGETS[widget.name]
        for row in getattr(kpis, widget.name, getattr(reports, widget.name, None))(mart).collect():
            label = " | ".join("" if row[c] is None else str(row[c]) for c in groups)
            expected.update((widget.name, label, m, None if row[m] is None else float(row[m])) for m in measures)
    assert found == expected


def test_groups_of_customers_take_bounded_memory(spark, small, monkeypatch):
    def plan():
        return reporting.dashboard_store(spark, small)._jdf.queryExecution().executedPlan().toString()

    assert "REBALANCE_PARTITIONS" in plan() and "SortMergeJoin" not in plan()
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    assert "SortMergeJoin" in plan()


def test_dashboards_read_the_sales_once(spark, small):
    for name in ("executive", "customer", "product", "store", "time", "promotions"):
        plan = getattr(reporting, f"dashboard_{name}")(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("fact_sales.parquet") == 1, name


def test_headlines_of_no_sales(golden):
    found = {tuple(row) for row in dashboards.dashboard(golden.limit(0), dashboards.EXECUTIVE).collect()}
    assert found == {("kpi_summary", "", "TotalSales", None), ("kpi_summary", "", "TotalOrders", 0.0), ("kpi_summary", "", "AvgOrderValue", None)}


def test_shares_of_no_revenue_are_unknown(golden):
    free = golden.withColumn("Sales_TotalAmount", F.lit(0).cast("decimal(18,2)"))
    assert {row.SharePct for row in kpis.top_contributors(free).collect()} == {None}


@pytest.mark.parametrize("kind", ["int", "smallint", "decimal(20,0)"])
def test_keys_of_other_number_types_match(spark, kind):
    star = _golden_star(spark)
    other = replace(star, dim_customer=star.dim_customer.withColumn("CustomerKey", F.col("CustomerKey").cast(kind)))
    assert _rows(sales_mart(other, calendar_dim(spark))) == _rows(sales_mart(star, calendar_dim(spark)))


def test_a_later_session_reads_the_last_finished_mart(spark, golden):
    table = shared_path(spark, "test-mart", unique=True)
    with pytest.raises(FileNotFoundError):
        current_mart(spark, table)
    write_mart(golden.limit(2), table)
    write_mart(golden, table)
    with pytest.raises(PySparkException):
        # Made up: a build that fails while it writes.
        write_mart(golden.withColumn("Sales_SalesID", F.raise_error(F.lit("broken")).cast("bigint")), table)
    assert _rows(current_mart(spark.newSession(), table)) == _rows(golden)
    assert len(unused_folders(spark, table)) == 1


def test_revenue_reports_add_up_to_the_total(spark, odd):
    mart = reporting.mart(spark, odd)
    total = kpis.kpi_summary(mart).collect()[0]["TotalSales"]
    for report in (reports.revenue_category, reports.revenue_store, reports.revenue_time, reports.discount_usage):
        assert report(mart).agg(F.sum("TotalRevenue")).collect()[0][0] == total


def test_approximate_reports_stay_within_their_error(spark, odd):
    mart = reporting.mart(spark, odd)
    exact = {(r[0], r[1]): r[2] for r in reports.store_customers(mart).collect()}
    approx = {(r[0], r[1]): r[2] for r in reporting.approx_store_customers(spark, odd).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(0.15 * v, 0), (k, v, approx[k])
    totals = mart.filter(F.col("Store_StoreID").isNotNull() & F.col("Sales_TotalAmount").isNotNull()).groupBy(
        "Store_StoreID").agg(F.sort_array(F.collect_list(F.col("Sales_TotalAmount").cast("double"))).alias("v")).collect()
    quantiles = {r[0]: (r[1], r[2]) for r in reporting.order_value_quantiles(spark, odd).collect()}
    for store, values in totals:
        n = len(values)
        for q, got in zip((0.5, 0.9), quantiles[store]):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (store, q, got)


def test_forecast_equals_a_brute_force_profile(spark, small):
    mart = reporting.mart(spark, small)
    got = {(r[0], r[1], r[2]): r[3] for r in reporting.demand_forecast(spark, small).collect()}
    pdf = mart.select("Store_StoreID", "Date_FullDate", "Sales_TransactionTime", "Sales_SalesID").toPandas()
    last = pdf["Date_FullDate"].max()
    weeks = (last - pdf["Date_FullDate"].min()).days // 7 + 1
    weight = lambda weeks_ago: 0.5 ** (weeks_ago / 6)
    recent = pdf[pdf["Date_FullDate"].notna() & pdf["Store_StoreID"].notna()
                 & pdf["Sales_TransactionTime"].notna() & pdf["Sales_SalesID"].notna()]
    for (store, day, hour), value in list(got.items())[:50]:
        same = recent[(recent["Store_StoreID"] == store)
                      & (recent["Date_FullDate"].map(lambda d: d.weekday()) == day.weekday())
                      & (recent["Sales_TransactionTime"].dt.hour == hour)]
        assert value == pytest.approx(
            sum(weight((last - d).days // 7) for d in same["Date_FullDate"]) / sum(map(weight, range(weeks))))


def test_customer_segments_cover_every_customer(spark, small):
    seg = reporting.customer_segments(spark, small)
    ids = reporting.mart(spark, small).filter(F.col("Customer_CustomerID").isNotNull()).select("Customer_CustomerID").distinct()
    assert seg.count() == ids.count()
    assert set(r[0] for r in seg.select("Segment").distinct().collect()) <= {0, 1, 2, 3}


@pytest.mark.parametrize("name", sorted(set(REPORT_SQL) - {"sales_mart", "global_filter", "row_level_filter", "cross_filter"}))
def test_reports_keep_their_column_types(spark, odd, name):
    for column, found in getattr(reporting, name)(spark, odd).dtypes:
        assert found == COLUMN_TYPES.get(column, "string"), column


def test_filtered_dashboards_hold_their_reports(spark, small):
    rows = reporting.dashboard_filtered(spark, small).collect()
    assert {r.Dashboard for r in rows} == {"executive", "customer", "product", "store", "time", "promotions"}
    orders = [r.value for r in rows if r.widget == "kpi_summary" and r.metric == "TotalOrders"]
    assert orders == [reporting.global_filter(spark, small).count()]
