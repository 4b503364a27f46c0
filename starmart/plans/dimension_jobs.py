"""Dimension jobs: build, inspect and audit the versioned dimensions from the stored feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import dimensions, scd, scd_apply
from starmart.operators.keys import surrogate_keys as number_rows
from starmart.operators.mart import prefix_columns as prefixed
from starmart.session import shared_path
from starmart.sources.tables import read_table

CUSTOMER_ORDER = ["UpdatedAt", "UpdateID"]


def scd2_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Validity periods of each customer from the member update feed."""
    updates = read_table(spark, folder, "member_updates")
    periods = scd.scd2_periods(updates, "CustomerID", "EffectiveDate", CUSTOMER_ORDER)
    return periods.select("CustomerID", "StartDate", "EndDate", "UpdateID")


def scd2_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Version numbers and current flags of the customer periods."""
    periods = scd2_periods(spark, folder)
    return scd.scd2_versions(periods, "CustomerID").select("CustomerID", "StartDate", "EndDate", "Version", "IsCurrent")


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense surrogate keys for the customer versions in (CustomerID, StartDate) order."""
    versions = scd2_versions(spark, folder)
    return number_rows(versions, ["CustomerID", "StartDate"], 0, "SurrogateKey").select(
        "CustomerID", "StartDate", "SurrogateKey"
    )


def scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's versions in start order, showing renames and moves."""
    dim = read_table(spark, folder, "dim_store")
    return scd.scd2_history(
        dim, "StoreID",
        fields=["StoreKey", "Version", "StartDate", "EndDate", "StoreName", "City"],
        order=["StartDate", "Version", "StoreKey"],
    )


def customer_dim(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.customer_dim(read_table(spark, folder, "member_updates"))


def store_dim(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.store_dim(read_table(spark, folder, "store_updates"))


def product_variants(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.product_variants(read_table(spark, folder, "menu_products"), read_table(spark, folder, "size_prices"))


def product_dim(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.product_dim(
        read_table(spark, folder, "menu_products"),
        read_table(spark, folder, "size_prices"),
        read_table(spark, folder, "price_updates"),
    )


def scd2_audit(spark: SparkSession, folder: str) -> DataFrame:
    return scd.scd2_audit(read_table(spark, folder, "dim_customer"), "CustomerID", "CustomerKey")


def current_dimension(spark: SparkSession, folder: str) -> DataFrame:
    dim = read_table(spark, folder, "dim_customer")
    return scd.current_dimension(dim.dropDuplicates(), "CustomerID", "CustomerKey").select(dim.columns)


def membership_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return scd.membership_transitions(read_table(spark, folder, "dim_customer"))


def prefix_columns(spark: SparkSession, folder: str) -> DataFrame:
    dim = read_table(spark, folder, "dim_customer")
    cols = ["CustomerID", "Nickname", "Gender", "BirthYear", "MembershipLevel", "City", "Province"]
    return prefixed(dim, "Customer", cols)


def _write_snapshot(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    path = shared_path(spark, "snapshots", name, unique=True)
    df.write.parquet(path)
    return spark.read.parquet(path)


def scd0_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Type 0 snapshot of the customer dimension after the member updates, written to a new location."""
    snap = scd_apply.scd0_apply(read_table(spark, folder, "dim_customer"), read_table(spark, folder, "member_updates"))
    return _write_snapshot(snap, spark, "dim_customer_scd0")


def scd1_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 snapshot (latest attributes per customer), written to a new location."""
    snap = scd_apply.scd1_apply(read_table(spark, folder, "dim_customer"), read_table(spark, folder, "member_updates"))
    return _write_snapshot(snap, spark, "dim_customer_scd1")


def scd2_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 snapshot written to a new location, with the refused updates written beside it."""
    snap, refused = scd_apply.scd2_merge(read_table(spark, folder, "dim_customer"), read_table(spark, folder, "member_updates"))
    out = _write_snapshot(snap, spark, "dim_customer_scd2")
    refused.write.parquet(shared_path(spark, "snapshots", "refused_updates", unique=True))
    return out


def refused_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The back-dated member updates that the type 2 merge refuses, with the start date each was held against."""
    return scd_apply.scd2_merge(read_table(spark, folder, "dim_customer"), read_table(spark, folder, "member_updates"))[1]
