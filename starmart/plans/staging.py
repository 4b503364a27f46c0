"""Reshaping normalised order tables (customers, parts, suppliers, orders, line items) into the cafe star.

Customers become members, parts become menu variants, suppliers become
stores. Each source key ``k`` gets ``1 + k % 3`` dated versions so the
dimensions carry history; sales are the order lines, resolved as of the
order date to the versions valid then and priced by the pricing rule. The
mapping is integer arithmetic only, so it is reproducible anywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key
from starmart.functions.pricing import sale_total
from starmart.functions.text import business_id, versioned_store_name
from starmart.operators.asof import asof_join
from starmart.session import shared_path
from starmart.sources.tables import Star, read_table

# Value lists of the cafe domain, in their natural order.
GENDERS = ["Male", "Female", "Other"]
MEMBERSHIP_LEVELS = ["Regular", "Silver", "Gold", "Platinum"]
SIZES = ["Small", "Medium", "Large"]
SIZE_CODES = ["S", "M", "L"]
PAYMENT_METHODS = ["Cash", "Card", "eWallet"]
# Discount by (rounded discount percent) mod 6: half of the sales pay full price.
DISCOUNTS = [0, 0, 0, 2000, 3000, 5000]
EPOCH = dt.date(1995, 1, 1)


def _pick(values: list, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def _versions(df: DataFrame, key: str) -> DataFrame:
    """One row per version ``v = 1 .. 1 + k % 3`` with contiguous inclusive periods from 1995-01-01."""
    k = F.col(key)
    with_v = df.withColumn("_v", F.explode(F.sequence(F.lit(1), (F.lit(1) + k % 3).cast("int"))))
    start_offset = (k % 5) * 30 + (F.col("_v") - 1) * (400 + k % 300)
    next_offset = (k % 5) * 30 + F.col("_v") * (400 + k % 300)
    last = F.col("_v") == 1 + k % 3
    return with_v.select(
        "*",
        F.date_add(F.lit(EPOCH), start_offset.cast("int")).alias("StartDate"),
        F.when(last, F.lit(None).cast("date")).otherwise(F.date_add(F.lit(EPOCH), (next_offset - 1).cast("int"))).alias("EndDate"),
        last.cast("tinyint").alias("IsCurrent"),
        F.col("_v").cast("int").alias("Version"),
        (k * 3 + F.col("_v")).cast("long").alias("_sk"),
    )


def _places(spark_nation: DataFrame, region: DataFrame) -> DataFrame:
    return spark_nation.join(region, spark_nation.n_regionkey == region.r_regionkey).select(
        F.col("n_nationkey").alias("_nk"), F.col("n_name").alias("_city"), F.col("r_name").alias("_province")
    )


def staging_to_star(customer: DataFrame, part: DataFrame, supplier: DataFrame, orders: DataFrame,
                    lineitem: DataFrame, nation: DataFrame, region: DataFrame) -> Star:
    """The cafe star built from the order tables."""
    places = _places(nation, region)
    cv = _versions(customer.select("c_custkey", "c_name", "c_nationkey"), "c_custkey")
    k = F.col("c_custkey")
    dim_customer = cv.join(places, (F.col("c_nationkey") + F.col("_v") - 1) % 25 == F.col("_nk"), "left").select(
        F.col("_sk").alias("CustomerKey"),
        business_id("C", k, 4).alias("CustomerID"),
        F.col("c_name").alias("Nickname"),
        _pick(GENDERS, k % 3).alias("Gender"),
        (F.lit(1975) + k % 31).cast("smallint").alias("BirthYear"),
        _pick(MEMBERSHIP_LEVELS, (k + F.col("_v")) % 4).alias("MembershipLevel"),
        F.col("_city").alias("City"), F.col("_province").alias("Province"),
        "StartDate", "EndDate", "IsCurrent", "Version",
    )
    pv = _versions(part.select("p_partkey", "p_name", "p_type", "p_size"), "p_partkey")
    pk = F.col("p_partkey")
    size_i = F.col("p_size") % 3
    dim_product = pv.select(
        F.col("_sk").alias("ProductKey"),
        F.concat(business_id("P", pk, 3), F.lit("-"), _pick(SIZE_CODES, size_i)).alias("ProductID"),
        F.col("p_name").alias("ProductName"),
        F.col("p_type").alias("Category"),
        _pick(SIZES, size_i).alias("Size"),
        (F.lit(20000) + 400 * F.col("p_size") + 1500 * (F.col("_v") - 1)).cast("decimal(18,2)").alias("Price"),
        "StartDate", "EndDate", "IsCurrent", "Version",
    )
    sv = _versions(supplier.select("s_suppkey", "s_name", "s_nationkey"), "s_suppkey")
    sk = F.col("s_suppkey")
    dim_store = sv.join(places, (F.col("s_nationkey") + F.col("_v") - 1) % 25 == F.col("_nk"), "left").select(
        F.col("_sk").alias("StoreKey"),
        business_id("S", sk, 3).alias("StoreID"),
        versioned_store_name(F.col("Version"), F.when(F.col("Version") == 1, F.col("s_name")), F.col("s_name"),
                             F.col("_city")).alias("StoreName"),
        F.col("_city").alias("City"), F.col("_province").alias("Province"),
        F.concat(F.lit("Road "), F.col("_v").cast("string")).alias("Address"),
        "StartDate", "EndDate", "IsCurrent", "Version",
    )

    lines = lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_discount").join(
        orders.select("o_orderkey", "o_custkey", "o_orderstatus", F.to_date("o_orderdate").alias("_day")),
        F.col("l_orderkey") == F.col("o_orderkey"),
    )
    keyed = lines.withColumns({
        "_cid": business_id("C", F.col("o_custkey"), 4),
        "_sid": business_id("S", F.col("l_suppkey"), 3),
        "_pid": F.col("l_partkey"),
    })
    keyed = asof_join(keyed, dim_customer, "_cid", "_day", "CustomerID", "CustomerKey", ["CustomerKey"], "c_", "inner")
    keyed = asof_join(keyed, dim_store, "_sid", "_day", "StoreID", "StoreKey", ["StoreKey"], "s_", "inner")
    product_versions = dim_product.withColumn("_part", F.floor((F.col("ProductKey") - 1) / 3).cast("long"))
    keyed = asof_join(keyed, product_versions, "_pid", "_day", "_part", "ProductKey", ["ProductKey", "Price"], "p_", "inner")

    quantity = (F.lit(1) + F.col("l_quantity").cast("int") % 3).cast("int")
    discount = _pick(DISCOUNTS, F.round(F.col("l_discount") * 100).cast("int") % 6).cast("decimal(18,2)")
    ok = F.col("l_orderkey")
    time = F.make_timestamp_ntz(
        F.year("_day"), F.month("_day"), F.dayofmonth("_day"),
        (F.lit(8) + (ok + F.col("l_linenumber")) % 14).cast("int"),
        (F.col("l_partkey") % 60).cast("int"),
        (F.col("l_suppkey") % 60).cast("int"),
    )
    status_i = (ok + F.col("l_partkey")) % 5
    fact_sales = keyed.select(
        (ok * 10 + F.col("l_linenumber")).cast("long").alias("SalesID"),
        date_key(F.col("_day")).alias("DateKey"),
        F.col("c_CustomerKey").alias("CustomerKey"),
        F.col("p_ProductKey").alias("ProductKey"),
        F.col("s_StoreKey").alias("StoreKey"),
        quantity.alias("Quantity"),
        F.col("p_Price").alias("UnitPrice"),
        discount.alias("DiscountAmount"),
        sale_total(quantity, F.col("p_Price"), discount, unknown_as_zero=True).alias("TotalAmount"),
        _pick(PAYMENT_METHODS, ok % 3).alias("PaymentMethod"),
        F.when(F.col("o_orderstatus") == "F", "Dine-in").when(F.col("o_orderstatus") == "O", "Takeaway")
        .when(F.col("o_orderstatus") == "P", "Online").alias("OrderChannel"),
        F.when(status_i == 3, "Refunded").when(status_i == 4, "Cancelled").otherwise("Completed").alias("OrderStatus"),
        time.alias("TransactionTime"),
    )
    return Star(fact_sales, dim_customer, dim_product, dim_store)


def staging_to_star_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cafe star from the order tables in ``folder``, write its four tables and return the sales."""
    t = {n: read_table(spark, folder, n) for n in ("customer", "part", "supplier", "orders", "lineitem", "nation", "region")}
    star = staging_to_star(t["customer"], t["part"], t["supplier"], t["orders"], t["lineitem"], t["nation"], t["region"])
    root = shared_path(spark, "staged_star", unique=True)
    for name, table in vars(star).items():
        table.write.parquet(f"{root}/{name}.parquet")
    return read_table(spark, root, "fact_sales")
