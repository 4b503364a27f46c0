"""Jobs over the whole warehouse: first load, nightly refresh and repair.

Every table they write gets a new folder in the session's shared folder, so
results that read an older build stay valid.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import facts, reports, scd, scd_apply
from starmart.operators.mart import calendar_dim, sales_mart, years_to_restate
from starmart.plans.fact_jobs import build_fact_table
from starmart.plans.load_jobs import load_star_tables
from starmart.plans.reporting import published_mart
from starmart.plans.stream_jobs import live_members
from starmart.session import shared_path
from starmart.sources import sinks
from starmart.sources.tables import Star, read_star, read_table


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Set up the warehouse from delivered files alone: star tables, mart and report views.

    The star tables start empty and take the accepted lines of passing files;
    the status of every file is written beside them. The mart uses the loaded
    calendar. Returns the stored mart.
    """
    root = shared_path(spark, "initial_load", unique=True)
    load_star_tables(read_table(spark, folder, "load_lines"), f"{root}/star").write.parquet(f"{root}/load_status")
    loaded = {name: spark.read.parquet(f"{root}/star/{name}")
              for name in ("fact_sales", "dim_date", "dim_customer", "dim_product", "dim_store")}
    calendar = loaded.pop("dim_date")
    mart = published_mart(sales_mart(Star(**loaded), calendar))
    sinks.view_publish(spark, mart, reports.REPORTS)
    return mart


def merged_dimensions(spark: SparkSession, folder: str, root: str) -> dict[str, DataFrame]:
    """The three dimensions after their waiting updates, written under ``root`` with the refused updates beside them."""
    dims = {name: read_table(spark, folder, name).dropDuplicates() for name in ("dim_customer", "dim_store", "dim_product")}
    merges = {
        "dim_customer": (scd_apply.CUSTOMERS, read_table(spark, folder, "member_updates")),
        "dim_store": (scd_apply.STORES, scd_apply.named_store_updates(
            dims["dim_store"], read_table(spark, folder, "store_updates"))),
        "dim_product": (scd_apply.PRODUCTS, scd_apply.priced_product_updates(
            dims["dim_product"], read_table(spark, folder, "price_updates"))),
    }
    merged = {}
    for name, (kind, updates) in merges.items():
        snapshot, refused = scd_apply.scd2_merge(dims[name], updates, kind)
        merged[name] = _written(snapshot, f"{root}/{name}")
        refused.write.parquet(f"{root}/refused_{name}")
    return merged


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly refresh: merge waiting updates into the dimensions, key and price the till lines, rebuild the mart."""
    dims = merged_dimensions(spark, folder, shared_path(spark, "refresh", unique=True))
    sales = build_fact_table(read_table(spark, folder, "pos_transactions"), **dims)
    return published_mart(sales_mart(Star(fact_sales=sales, **dims), calendar_dim(spark)))


def star_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Mend the version histories of all dimensions, then point every stored sale at the version valid on its day."""
    root = shared_path(spark, "repair", unique=True)
    dims = {}
    for key, business_id, name in (("CustomerKey", "CustomerID", "dim_customer"), ("ProductKey", "ProductID", "dim_product"),
                                   ("StoreKey", "StoreID", "dim_store")):
        stored = read_table(spark, folder, name)
        dims[key] = (business_id, stored, _written(scd.mended_history(stored, business_id, key), f"{root}/{name}"))
    return _written(facts.repointed_sales(read_table(spark, folder, "fact_sales"), dims), f"{root}/fact_sales")


def mart_restate(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the stored mart after customer histories have changed.

    The mart is stored first. Then every sale is pointed at the customer
    version valid on its day, and only years in which that changes anything
    are written anew; the others keep their files.
    """
    star, calendar = read_star(spark, folder), calendar_dim(spark)
    published_mart(sales_mart(star, calendar))
    members = live_members(spark, folder)
    dims = {"CustomerKey": ("CustomerID", star.dim_customer, members)}
    sales = _written(facts.repointed_sales(star.fact_sales.withColumn("KeyBefore", F.col("CustomerKey")), dims),
                     shared_path(spark, "restated", "fact_sales", unique=True))
    years = years_to_restate(sales, "KeyBefore", star.dim_customer, members, calendar)
    corrected = sales_mart(replace(star, fact_sales=sales, dim_customer=members), calendar)
    return published_mart(corrected.filter(F.coalesce(F.col("Date_Year").cast("string"), F.lit("")).isin(years)), years)
