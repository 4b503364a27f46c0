"""Report jobs: read the star tables in a folder, build the mart plan, run one report.

Each job is ``(spark, folder) -> DataFrame`` and stays lazy: the mart is a
plan, not a copy, so Catalyst prunes it to the columns the report needs and
keeps only the joins whose columns it uses or whose row multiplication
matters. ``sales_mart`` writes the mart table for clients that query it
repeatedly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import analytics, buyers, dashboards, filters, kpis, labels, profiles, reports
from starmart.operators.mart import current_mart, mart_from_folder, write_mart
from starmart.session import shared_path, tables_path
from starmart.sources.builds import read_build, write_build
from starmart.sources.tables import read_table

#: The mart's folder among the lasting tables.
MART_TABLE = "datamart/dm_sales"


def mart(spark: SparkSession, folder: str) -> DataFrame:
    return mart_from_folder(spark, folder)


def published_mart(rows: DataFrame, years: list[str] | None = None) -> DataFrame:
    """Write a new build of the mart and put it in place of the older one, for this session's views and for later sessions.

    With ``years``, ``rows`` replace only these (see ``write_mart``).
    Results that still read an older build stay valid, and a failed write leaves that build published.
    """
    built = write_mart(rows, tables_path(rows.sparkSession, MART_TABLE), years)
    built.createOrReplaceTempView("dm_sales")
    return built


def latest_mart(spark: SparkSession) -> DataFrame:
    """The mart as it was last published, for reports that need not join the star anew."""
    return current_mart(spark, tables_path(spark, MART_TABLE))


def sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart, write it to the tables' folder and publish it in place of an older build."""
    return published_mart(mart(spark, folder))


def stored_mart(rows: DataFrame) -> DataFrame:
    """Mart rows written once, for results that go over them several times."""
    path = shared_path(rows.sparkSession, "datamart", "selection", unique=True)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(mart(spark, folder))


def avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_order_value(mart(spark, folder))


def customer_gender(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_gender(mart(spark, folder))


def membership_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.membership_revenue(mart(spark, folder))


def customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_ltv(mart(spark, folder))


def repeat_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_purchase(mart(spark, folder))


def high_value_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.high_value_customers(mart(spark, folder), threshold=100000)


def new_vs_returning(spark: SparkSession, folder: str) -> DataFrame:
    return reports.new_vs_returning(mart(spark, folder))


def monthly_repeat_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_repeat_orders(mart(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(mart(spark, folder))


def revenue_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_category(mart(spark, folder))


def product_size(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_size(mart(spark, folder))


def top_product_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_product_store(mart(spark, folder))


def category_trends(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_trends(mart(spark, folder))


def revenue_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_store(mart(spark, folder))


def store_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_customers(mart(spark, folder))


def store_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_performance(mart(spark, folder))


def revenue_time(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_time(mart(spark, folder))


def orders_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_weekday(mart(spark, folder))


def orders_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_by_hour(mart(spark, folder))


def weekend_vs_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekend_vs_weekday(mart(spark, folder))


def discount_usage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_usage(mart(spark, folder))


def top_discounted_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_discounted_products(mart(spark, folder))


def discount_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_effectiveness(mart(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_summary(mart(spark, folder))


def yearly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.yearly_sales(mart(spark, folder))


def most_popular_item(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.most_popular_item(mart(spark, folder))


def peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.peak_hour(mart(spark, folder))


def top_n_customers(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_n_customers(mart(spark, folder), n=5)


def top_n_products(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_n_products(mart(spark, folder), n=5)


def best_product_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.best_product_per_store(mart(spark, folder), n=1)


def clv_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.clv_distribution(mart(spark, folder), width=500000)


def discount_share(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.discount_share(mart(spark, folder))


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.sales_trend(mart(spark, folder), grain="month")


def top_contributors(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_contributors(mart(spark, folder), by="Sales_OrderChannel", n=3)


def geo_sales(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.geo_sales(mart(spark, folder), level="province")


def sales_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.sales_crosstab(mart(spark, folder), rows=["Store_StoreID"], column="Date_Year", values=[2024, 2025])


def dashboard_executive(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.dashboard(mart(spark, folder), dashboards.EXECUTIVE)


def dashboard_customer(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.dashboard(mart(spark, folder), dashboards.CUSTOMER)


def dashboard_product(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.dashboard(mart(spark, folder), dashboards.PRODUCT)


def dashboard_store(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.dashboard(mart(spark, folder), dashboards.STORES)


def dashboard_time(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.dashboard(mart(spark, folder), dashboards.TIME)


def dashboard_promotions(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.dashboard(mart(spark, folder), dashboards.PROMOTIONS)


def approx_store_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_store_customers(mart(spark, folder))


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.order_value_quantiles(mart(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_segments(mart(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.demand_forecast(mart(spark, folder))


# The dashboard's standing filter set: spring and summer 2024, two provinces, two categories.
GLOBAL_FILTER_DATES = ("2024-03-01", "2024-08-31")
GLOBAL_FILTER_PROVINCES = ["North Vale", "Sunhaven"]
GLOBAL_FILTER_CATEGORIES = ["Coffee", "Tea"]


def global_filter(spark: SparkSession, folder: str) -> DataFrame:
    return filters.global_filter(
        mart(spark, folder),
        dates=GLOBAL_FILTER_DATES,
        Store_Province=GLOBAL_FILTER_PROVINCES,
        Product_Category=GLOBAL_FILTER_CATEGORIES,
    )


def row_level_filter(spark: SparkSession, folder: str) -> DataFrame:
    return filters.row_level_filter(mart(spark, folder), read_table(spark, folder, "branch_access"), "hq.regional00")


def cross_filter(spark: SparkSession, folder: str) -> DataFrame:
    m = mart(spark, folder)
    picked = filters.top_groups(reports.revenue_category(m), "Product_Category", "TotalRevenue", 2)
    return filters.cross_filter(m, picked, ["Product_Category"])


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each month's new customers buy again in later months, and what they spend."""
    return reports.customer_cohorts(mart(spark, folder))


def dashboard_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """All six dashboards over the sales that pass the global filters, so that widgets can be held against their reports."""
    return dashboards.all_dashboards(stored_mart(global_filter(spark, folder)))


def rolling_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers of every store in the last day, week and month, for every day.

    The return visits behind the counts are stored beside the mart, where
    ``buyers.buyers_between`` finds the exact buyers of any other period.
    """
    visits = buyers.return_visits(mart(spark, folder))
    parts = write_build(visits, tables_path(spark, "datamart/return_visits"))
    return buyers.rolling_buyers(read_build(spark, parts, visits.schema), days=(1, 7, 30))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.customer_profile(mart(spark, folder), read_table(spark, folder, "dim_customer"))


def branch_digest(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.branch_digest(mart(spark, folder), read_table(spark, folder, "branch_access"))


def label_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """All spellings of the star's labels with their standard; the star is written with standard labels alone."""
    tables = {name: read_table(spark, folder, name) for name in labels.LABELS}
    found = labels.label_spellings(tables)
    spellings = read_build(spark, write_build(found, tables_path(spark, "clean/spellings")), found.schema)
    for name, rows in tables.items():
        write_build(labels.with_standard_labels(rows, name, spellings), tables_path(spark, f"clean/{name}"))
    return spellings
