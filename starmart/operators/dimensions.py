"""Building the customer, store and product dimensions from dated change feeds.

Each builder reduces its feed to one counting change per business key and
day, turns the days into contiguous periods, numbers the versions and gives
every version a dense surrogate key in (business key, start date) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import versioned_store_name
from starmart.operators.keys import surrogate_keys
from starmart.operators.scd import last_change_per_day, scd2_periods, scd2_versions

CHANGE_ORDER = ["UpdatedAt", "UpdateID"]


def customer_dim(updates: DataFrame) -> DataFrame:
    """Customer dimension from member updates: fixed identity, versioned tier and location.

    Nickname, gender and birth year come from the customer's first period;
    tier, city and province from each period's counting change.
    """
    periods = scd2_versions(scd2_periods(updates, "CustomerID", "EffectiveDate", CHANGE_ORDER), "CustomerID")
    w = Window.partitionBy("CustomerID").orderBy("StartDate")
    first = F.first(F.struct("Nickname", "Gender", "BirthYear")).over(w)
    dim = periods.withColumn("_first", first).select(
        "CustomerID",
        F.col("_first.Nickname").alias("Nickname"),
        F.col("_first.Gender").alias("Gender"),
        F.col("_first.BirthYear").alias("BirthYear"),
        "MembershipLevel", "City", "Province", "StartDate", "EndDate", "IsCurrent", "Version",
    )
    keyed = surrogate_keys(dim, ["CustomerID", "StartDate"], name="CustomerKey")
    return keyed.select(
        "CustomerKey", "CustomerID", "Nickname", "Gender", "BirthYear", "MembershipLevel", "City", "Province",
        "StartDate", "EndDate", "IsCurrent", "Version",
    )


def store_dim(updates: DataFrame) -> DataFrame:
    """Store dimension from store updates.

    A version without a supplied name takes the first version's name plus
    ``' - '`` plus its own city (version 1 without a name stays NULL).
    """
    periods = scd2_versions(scd2_periods(updates, "StoreID", "EffectiveDate", CHANGE_ORDER), "StoreID")
    w = Window.partitionBy("StoreID").orderBy("StartDate")
    first_name = F.first("StoreName").over(w)
    dim = periods.withColumn("_first_name", first_name).select(
        "StoreID",
        versioned_store_name(F.col("Version"), F.col("StoreName"), F.col("_first_name"), F.col("City")).alias("StoreName"),
        "City", "Province", "Address", "StartDate", "EndDate", "IsCurrent", "Version",
    )
    keyed = surrogate_keys(dim, ["StoreID", "StartDate"], name="StoreKey")
    return keyed.select(
        "StoreKey", "StoreID", "StoreName", "City", "Province", "Address", "StartDate", "EndDate", "IsCurrent", "Version"
    )


def _variants(menu: DataFrame, size_prices: DataFrame) -> DataFrame:
    """Every menu product in every size, with LaunchDate kept for the product dimension."""
    sizes = size_prices.select("Size", "SizeCode", "SizeOrder").distinct()
    # The size list is a scalar subquery (one array of a few elements), not a joined table.
    size_list = sizes.select(F.sort_array(F.collect_list(F.struct("SizeOrder", "Size", "SizeCode")))).scalar()
    exploded = menu.select("ProductNo", "ProductName", "Category", "LaunchDate", F.explode(size_list).alias("_s"))
    prices = size_prices.groupBy("Category", "Size").agg(F.first("BasePrice").alias("BasePrice"))
    number = (F.col("ProductNo") - 1) * 3 + F.col("_s.SizeOrder")
    with_id = exploded.select(
        F.format_string("P%03d-%s", number, F.col("_s.SizeCode")).alias("ProductID"),
        "ProductNo", "ProductName", "Category", F.col("_s.Size").alias("Size"), "LaunchDate",
    )
    return with_id.join(prices, ["Category", "Size"], "left")


def product_variants(menu: DataFrame, size_prices: DataFrame) -> DataFrame:
    """One row per menu product and size with its ID and the base price for its category and size."""
    return _variants(menu, size_prices).select("ProductID", "ProductNo", "ProductName", "Category", "Size", "BasePrice")


def product_dim(menu: DataFrame, size_prices: DataFrame, price_updates: DataFrame) -> DataFrame:
    """Product dimension: version 1 at launch at the base price, a new version per later price change.

    Price changes for unknown products, without a price, or not after the
    launch date are ignored; of several changes on one day the last counts.
    """
    variants = _variants(menu, size_prices)
    launch = variants.select(F.col("ProductID").alias("_pid"), F.col("LaunchDate").alias("_launch"))
    valid = (
        price_updates.filter(F.col("NewPrice").isNotNull())
        .join(launch, F.col("ProductID") == F.col("_pid"), "inner")
        .filter(F.col("EffectiveDate") > F.col("_launch"))
        .drop("_pid", "_launch")
    )
    changes = last_change_per_day(valid, "ProductID", "EffectiveDate", CHANGE_ORDER).select(
        "ProductID", F.col("EffectiveDate").alias("StartDate"), F.col("NewPrice").alias("Price")
    )
    first = variants.select("ProductID", F.col("LaunchDate").alias("StartDate"), F.col("BasePrice").alias("Price"))
    w = Window.partitionBy("ProductID").orderBy("StartDate")
    versions = first.unionByName(changes).withColumn("EndDate", F.date_sub(F.lead("StartDate").over(w), 1))
    versions = scd2_versions(versions, "ProductID")
    attrs = variants.select("ProductID", "ProductName", "Category", "Size")
    dim = versions.join(attrs, "ProductID")
    keyed = surrogate_keys(dim, ["ProductID", "StartDate"], name="ProductKey")
    return keyed.select(
        "ProductKey", "ProductID", "ProductName", "Category", "Size", F.col("Price").cast("decimal(18,2)").alias("Price"),
        "StartDate", "EndDate", "IsCurrent", "Version",
    )
