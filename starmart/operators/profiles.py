"""One row of headline facts and favourites per customer or per branch user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What is chosen, and how much a row counts for it (once each if None).
Choice = tuple[Column, Column | None]


def weighed(rows: DataFrame, by: str, choices: dict[str, Choice]) -> DataFrame:
    """The total ``weight`` of every value (``text`` or ``number``) of each choice per ``by``; NULL is no value."""
    kinds = dict(rows.select(*[value.alias(name) for name, (value, _) in choices.items()]).dtypes)
    options = [F.struct(
        F.lit(name).alias("choice"), (value if kinds[name] == "string" else F.lit(None).cast("string")).alias("text"),
        (F.lit(None) if kinds[name] == "string" else value).cast("long").alias("number"), (F.lit(1) if weight is None else weight).cast("long").alias("weight"))
        for name, (value, weight) in choices.items()]
    each = rows.select(by, F.explode(F.array(*options)).alias("o")).select(by, "o.*")
    return each.filter("text IS NOT NULL OR number IS NOT NULL").groupBy(by, "choice", "text", "number").agg(
        F.coalesce(F.sum("weight"), F.lit(0)).alias("weight"))


def favourites(weights: DataFrame, by: str, types: dict[str, str]) -> DataFrame:
    """Per ``by`` the heaviest value of each choice, ties to the smallest; ``types`` names the choices to return."""
    best = {name: F.min(F.when(F.col("choice") == name, F.struct(-F.col("weight"), "number", "text"))) for name in types}
    return weights.groupBy(by).agg(*[
        (value["text"] if types[name] == "string" else value["number"].cast(types[name])).alias(name) for name, value in best.items()])


def customer_profile(mart: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every customer of the dimension: who they are now, how much they buy and what they prefer.

    Customers without sales have no orders, revenue 0 and no favourites. All
    sales of a customer count, whichever version they name.
    """
    sales = mart.filter(F.col("Customer_CustomerID").isNotNull()).withColumnRenamed("Customer_CustomerID", "CustomerID")
    totals = sales.groupBy("CustomerID").agg(
        F.count("*").alias("Orders"), F.sum("Sales_TotalAmount").alias("Revenue"),
        F.min("Date_FullDate").alias("FirstPurchase"), F.max("Date_FullDate").alias("LastPurchase"))
    preferred = favourites(weighed(sales, "CustomerID", {
        "TopProduct": (F.col("Product_ProductName"), F.col("Sales_Quantity")), "TopStore": (F.col("Store_StoreID"), None),
        "TopChannel": (F.col("Sales_OrderChannel"), None), "TopHour": (F.hour("Sales_TransactionTime"), None),
    }), "CustomerID", {"TopProduct": "string", "TopStore": "string", "TopChannel": "string", "TopHour": "int"})
    # The latest start wins (NULL is earliest), then the largest key, then the smallest values with NULL last.
    others = [c for c in dim_customer.columns if c not in ("StartDate", "CustomerKey")]
    rank = F.struct(F.col("StartDate").isNull(), -F.unix_date("StartDate"), -F.col("CustomerKey"), *[
        part for c in others for part in (F.col(c).isNull(), F.col(c))])
    now = dim_customer.filter(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(
        F.min_by(F.struct("Nickname", "MembershipLevel", "City"), rank).alias("_now")).select("CustomerID", "_now.*")
    return now.join(totals, "CustomerID", "left").join(preferred, "CustomerID", "left").select(
        "CustomerID", "Nickname", "MembershipLevel", "City", F.coalesce("Orders", F.lit(0)).alias("Orders"),
        F.coalesce("Revenue", F.lit(0)).cast("decimal(28,2)").alias("Revenue"), "FirstPurchase", "LastPurchase",
        "TopProduct", "TopStore", "TopChannel", "TopHour")


def branch_digest(mart: DataFrame, access: DataFrame) -> DataFrame:
    """The headline figures of exactly the stores each branch user may see, for all users at once.

    Sales are added up per store before they meet the grants, so a store that
    many users see is read and grouped once. Grants count as in
    ``filters.row_level_filter``.
    """
    store = F.upper(F.trim(F.col("StoreID"))).alias("_store")
    grants = access.filter(F.col("RevokedAt").isNull()).select("UserName", store).distinct()
    sales = mart.withColumn("_store", F.upper(F.trim(F.col("Store_StoreID")))).filter(F.col("_store").isNotNull())
    totals = sales.groupBy("_store").agg(F.sum("Sales_TotalAmount").alias("_sales"), F.count("*").alias("_orders"))
    figures = grants.join(totals, "_store", "left").groupBy("UserName").agg(
        F.count("_store").alias("Stores"), F.sum("_sales").alias("TotalSales"), F.sum("_orders").alias("TotalOrders"))
    buyers = sales.filter(F.col("Customer_CustomerID").isNotNull()).select("_store", "Customer_CustomerID").distinct().join(
        grants, "_store").select("UserName", "Customer_CustomerID").distinct().groupBy("UserName").agg(F.count("*").alias("Buyers"))
    weights = weighed(sales, "_store", {
        "PopularItem": (F.col("Product_ProductName"), F.col("Sales_Quantity")), "PeakHour": (F.hour("Sales_TransactionTime"), None)})
    seen = weights.join(grants, "_store").groupBy("UserName", "choice", "text", "number").agg(F.sum("weight").alias("weight"))
    popular = favourites(seen, "UserName", {"PopularItem": "string", "PeakHour": "int"})
    users = access.select("UserName").distinct()
    return users.join(figures, "UserName", "left").join(buyers, "UserName", "left").join(popular, "UserName", "left").select(
        "UserName", F.coalesce("Stores", F.lit(0)).alias("Stores"),
        F.coalesce("TotalSales", F.lit(0)).cast("decimal(28,2)").alias("TotalSales"), F.coalesce("TotalOrders", F.lit(0)).alias("TotalOrders"),
        F.try_divide(F.col("TotalSales").cast("double"), F.col("TotalOrders")).alias("AvgOrderValue"),
        F.coalesce("Buyers", F.lit(0)).alias("Buyers"), "PopularItem", "PeakHour")
