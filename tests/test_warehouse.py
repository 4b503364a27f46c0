"""First load, nightly refresh and repair of the whole warehouse."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from compare import assert_same, duck
from starmart.operators import scd_apply
from starmart.operators.facts_sql import FACT_BUILD, STAR_REPAIR
from starmart.operators.reports_sql import SALES_MART
from starmart.plans import load_jobs, warehouse_jobs
from starmart.session import shared_path
from starmart.sources.tables import read_table


def test_repair_matches_sql(spark, odd, small):
    for folder in (odd, small):
        assert_same(warehouse_jobs.star_repair(spark, folder), folder, STAR_REPAIR)


def test_first_load_joins_the_loaded_tables(spark, odd):
    mart = warehouse_jobs.initial_load(spark, odd)
    root = shared_path(spark, "test_first_load", unique=True).removeprefix("file:")
    load_jobs.load_star_tables(read_table(spark, odd, "load_lines"), root)
    for name in ("fact_sales", "dim_date", "dim_customer", "dim_product", "dim_store"):
        spark.read.parquet(f"{root}/{name}").coalesce(1).write.parquet(f"{root}/tables/{name}")
    con_sql = " ".join(f"""LEFT JOIN read_parquet('{root}/tables/{t}/*.parquet') {t} ON {t}.{k} = f.{k}""" for t, k in (
        ("dim_date", "DateKey"), ("dim_customer", "CustomerKey"), ("dim_product", "ProductKey"), ("dim_store", "StoreKey")))
    _, rows = duck(odd, f"""SELECT f.SalesID, FullDate, Nickname, ProductName, StoreName, TotalAmount
                            FROM read_parquet('{root}/tables/fact_sales/*.parquet') f {con_sql}""")
    got = mart.select("Sales_SalesID", "Date_FullDate", "Customer_Nickname", "Product_ProductName", "Store_StoreName", "Sales_TotalAmount")
    assert rows and Counter(map(tuple, got.collect())) == Counter(rows)
    assert spark.table("view_revenue_store").agg(F.sum("TotalOrders")).collect()[0][0] == len(rows)


def test_a_load_without_passing_files_gives_an_empty_mart(spark):
    folder = shared_path(spark, "test_no_lines", unique=True)
    spark.createDataFrame([], "FilePath string, LineNo bigint, Line string").write.parquet(f"{folder}/load_lines.parquet")
    assert warehouse_jobs.initial_load(spark, folder).count() == 0


def test_refresh_builds_the_mart_from_the_merged_dimensions(spark, odd):
    root = shared_path(spark, "test_refresh", unique=True).removeprefix("file:")
    dims = warehouse_jobs.merged_dimensions(spark, odd, f"{root}/merged")
    views = {name: f"SELECT * FROM read_parquet('{root}/merged/{name}/*.parquet')" for name in dims}
    views["fact_sales"] = FACT_BUILD
    ctes = ", ".join(f"{name} AS ({sql})" for name, sql in views.items())
    got = warehouse_jobs.warehouse_refresh(spark, odd)
    assert_same(got, odd, f"WITH {ctes} SELECT * FROM ({SALES_MART})")
    assert spark.table("dm_sales").count() == got.count()


def test_stores_and_products_take_their_updates(spark):
    schema = "StoreKey long, StoreID string, StoreName string, City string, Province string, Address string, " \
             "StartDate date, EndDate date, IsCurrent tinyint, Version int"
    # Made-up stores: A moves twice without a new name, B is new and unnamed, C gets its name from its first update.
    stores = spark.createDataFrame([(7, "A", "Corner", "Ash", "P", "1", None, None, 1, 1)], schema).withColumn(
        "StartDate", F.to_date(F.lit("2024-01-01")))
    updates = spark.createDataFrame([
        (1, "A", "2024-02-01", None, "Elm", "P", "2"), (2, "A", "2024-03-01", None, None, "P", "3"),
        (3, "A", "2023-01-01", "Late", "Oak", "P", "4"), (4, "B", "2024-02-01", None, "Elm", "P", "5"),
        (5, "B", "2024-03-01", None, "Oak", "P", "5"), (6, "C", "2024-02-01", "Quay", "Elm", "P", "6"),
        (7, "C", "2024-03-01", None, "Oak", "P", "6"), (7, "C", "2024-03-01", None, "Oak", "P", "6"),
    ], "UpdateID long, StoreID string, day string, StoreName string, City string, Province string, Address string").select(
        "*", F.to_date("day").alias("EffectiveDate"), F.to_timestamp_ntz("day").alias("UpdatedAt")).drop("day")
    snapshot, refused = scd_apply.scd2_merge(stores, scd_apply.named_store_updates(stores, updates), scd_apply.STORES)
    rows = snapshot.orderBy("StoreID", "StartDate").collect()
    assert [(r.StoreID, r.StoreName, r.Version, r.IsCurrent) for r in rows] == [
        ("A", "Corner", 1, 0), ("A", "Corner - Elm", 2, 0), ("A", None, 3, 1), ("B", None, 1, 0), ("B", None, 2, 1),
        ("C", "Quay", 1, 0), ("C", "Quay - Oak", 2, 1)]
    assert min(r.StoreKey for r in rows) == 7 and len({r.StoreKey for r in rows}) == len(rows)
    assert [r.UpdateID for r in refused.collect()] == [3]

    products = spark.sql("""SELECT 3L ProductKey, 'P1' ProductID, 'Tea' ProductName, 'Hot' Category, 'S' Size,
        CAST(2 AS DECIMAL(18,2)) Price, DATE'2024-01-01' StartDate, CAST(NULL AS DATE) EndDate, 1Y IsCurrent, 1 Version""")
    prices = spark.sql("""SELECT id UpdateID, IF(id = 3, 'P9', 'P1') ProductID, DATE'2024-02-01' + CAST(id AS INT) EffectiveDate,
        IF(id = 1, NULL, CAST(id AS DECIMAL(18,2))) NewPrice, TIMESTAMP_NTZ'2024-01-01 00:00:00' UpdatedAt FROM range(1, 6)""")
    snapshot, _ = scd_apply.scd2_merge(products, scd_apply.priced_product_updates(products, prices), scd_apply.PRODUCTS)
    assert [(r.ProductName, float(r.Price), r.Version) for r in snapshot.orderBy("StartDate").collect()] == [
        ("Tea", 2.0, 1), ("Tea", 4.0, 2), ("Tea", 5.0, 3)]
