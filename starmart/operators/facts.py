"""From raw POS lines to priced fact rows, and the audits around them.

POS lines are identified by (ReceiptID, LineNo); a resent copy arrives
later, so the first arrival counts. Each kept line is resolved to the
customer, store and product versions valid on its sale day, priced from the
product version, and given ``SalesID = ReceiptID * 100 + LineNo``. Lines
with no sale time or a failed lookup are dropped from the facts and listed,
with the lookups that failed, by ``unresolved_sales``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key
from starmart.functions.pricing import sale_total
from starmart.functions.time import ntz_micros
from starmart.operators.asof import asof_join, winning_periods
from starmart.operators.joins import frequent_values, lookup_join

LINE_KEY = ["ReceiptID", "LineNo"]


def pos_dedup(pos: DataFrame) -> DataFrame:
    """One row per (ReceiptID, LineNo): all columns of the copy that arrived first.

    A grouped ``min_by`` (partial aggregation on each partition), ordered by
    arrival and then every other column, NULL last, so that ties pick the
    same copy on every run.
    """
    cols = pos.columns
    order = ["ReceivedAt"] + [c for c in cols if c != "ReceivedAt"]
    first = pos.groupBy(*LINE_KEY).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[part for c in order for part in (F.col(c).isNull(), F.col(c))])).alias("_c")
    )
    return first.select("_c.*")


def product_pairs(pos: DataFrame) -> DataFrame:
    """Products bought together on one receipt: baskets with both, support, confidence both ways and lift.

    A basket is the set of products on a receipt's counted lines with a
    quantity of at least one, so it never exceeds the menu. Baskets are reduced
    to pairs where they lie; only counts per pair are shuffled on.
    """
    baskets = pos_dedup(pos).filter("Quantity >= 1 AND ProductID IS NOT NULL").groupBy("ReceiptID").agg(
        F.array_sort(F.collect_set("ProductID")).alias("_items"))
    total = baskets.select(F.count("*").cast("double")).scalar()
    single = baskets.select(F.explode("_items").alias("_item")).groupBy("_item").agg(F.count("*").cast("double").alias("_with"))
    pairs = baskets.select("_items", F.posexplode("_items").alias("_at", "ProductA")).select(
        "ProductA", F.explode(F.slice("_items", F.col("_at") + 2, F.size("_items"))).alias("ProductB"),
    ).groupBy("ProductA", "ProductB").agg(F.count("*").alias("Baskets"))
    for side in ("A", "B"):
        pairs = pairs.join(single.select(F.col("_item").alias(f"Product{side}"), F.col("_with").alias(f"_{side}")), f"Product{side}")
    return pairs.select(
        "ProductA", "ProductB", "Baskets", (F.col("Baskets") / total).alias("Support"),
        (F.col("Baskets") / F.col("_A")).alias("ConfidenceAB"), (F.col("Baskets") / F.col("_B")).alias("ConfidenceBA"),
        (F.col("Baskets") / total / (F.col("_A") / total * (F.col("_B") / total))).alias("Lift"))


def scd2_asof_join(pos: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every POS line (copies included) with the customer version valid on its sale date."""
    lines = pos.select("ReceiptID", "LineNo", "CustomerID", F.to_date("TransactionTime").alias("SaleDate"))
    joined = asof_join(lines, dim_customer, "CustomerID", "SaleDate", "CustomerID", "CustomerKey",
                       ["CustomerKey"], "c_", frequent=frequent_values(pos, "CustomerID"), spread_by="ReceiptID")
    return joined.select("ReceiptID", "LineNo", "CustomerID", "SaleDate", F.col("c_CustomerKey").alias("CustomerKey"))


def resolve_lines(pos: DataFrame, dim_customer: DataFrame, dim_store: DataFrame, dim_product: DataFrame,
                  product_columns: tuple[str, ...] = (), guests: Sequence[str] | None = None) -> DataFrame:
    """Deduplicated POS lines with the three resolved keys and the product version's price (NULL when unresolved).

    Further ``product_columns`` of that version are named ``p_<column>``.
    The lines of frequent customers are dealt over many tasks; ``guests`` names these, else one pass over the lines finds them.
    """
    frequent = frequent_values(pos, "CustomerID") if guests is None else guests
    lines = pos_dedup(pos).withColumn("_day", F.to_date("TransactionTime"))
    lines = asof_join(lines, dim_customer, "CustomerID", "_day", "CustomerID", "CustomerKey", ["CustomerKey"], "c_",
                      frequent=frequent, spread_by="ReceiptID")
    lines = asof_join(lines, dim_store, "StoreID", "_day", "StoreID", "StoreKey", ["StoreKey"], "s_")
    lines = asof_join(lines, dim_product, "ProductID", "_day", "ProductID", "ProductKey", ["ProductKey", "Price", *product_columns], "p_")
    # A sale needs a price, so a product version without one doesn't resolve its line.
    return lines.withColumn("p_ProductKey", F.when(F.col("p_Price").isNotNull(), F.col("p_ProductKey")))


def facts_from_resolved(resolved: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fact rows of the resolved lines that have a sale time and all three keys, with further columns to ``keep``."""
    kept = resolved.filter(
        F.col("TransactionTime").isNotNull()
        & F.col("c_CustomerKey").isNotNull()
        & F.col("s_StoreKey").isNotNull()
        & F.col("p_ProductKey").isNotNull()
    )
    return kept.select(
        (F.col("ReceiptID") * 100 + F.col("LineNo")).cast("long").alias("SalesID"),
        date_key(F.col("_day")).alias("DateKey"),
        F.col("c_CustomerKey").alias("CustomerKey"),
        F.col("p_ProductKey").alias("ProductKey"),
        F.col("s_StoreKey").alias("StoreKey"),
        "Quantity",
        F.col("p_Price").cast("decimal(18,2)").alias("UnitPrice"),
        "DiscountAmount",
        sale_total(F.col("Quantity"), F.col("p_Price"), F.col("DiscountAmount"), unknown_as_zero=True).alias("TotalAmount"),
        "PaymentMethod",
        "OrderChannel",
        "OrderStatus",
        "TransactionTime",
        *keep,
    )


def unresolved_from_resolved(resolved: DataFrame) -> DataFrame:
    """The resolved lines that the facts drop, with a flag per failed lookup."""
    # A line without a sale time, or without one of its IDs, fails all three lookups.
    incomplete = F.col("TransactionTime").isNull() | F.col("CustomerID").isNull() | F.col("StoreID").isNull() | F.col("ProductID").isNull()
    flags = resolved.select(
        *LINE_KEY,
        (incomplete | F.col("c_CustomerKey").isNull()).alias("MissingCustomer"),
        (incomplete | F.col("s_StoreKey").isNull()).alias("MissingStore"),
        (incomplete | F.col("p_ProductKey").isNull()).alias("MissingProduct"),
    )
    return flags.filter(F.col("MissingCustomer") | F.col("MissingStore") | F.col("MissingProduct"))


def retried_lines(resolved: DataFrame, dim_customer: DataFrame, dim_store: DataFrame, dim_product: DataFrame,
                  guest: str = "C000000000") -> DataFrame:
    """The lines that the facts drop, looked up once more with mended IDs.

    IDs match without the spaces around them and without regard to case, on
    both sides; a line without a customer is the walk-in ``guest``'s. Versions
    whose IDs become equal count as one ID's.
    """
    def mended(rows: DataFrame, *ids: str) -> DataFrame:
        return rows.withColumns({name: F.upper(F.trim(name)) for name in ids})

    complete = F.col("TransactionTime").isNotNull() & F.col("c_CustomerKey").isNotNull() & F.col("s_StoreKey").isNotNull() & F.col(
        "p_ProductKey").isNotNull()
    dropped = resolved.filter(~complete).drop("_day", "c_CustomerKey", "s_StoreKey", "p_ProductKey", "p_Price")
    lines = mended(dropped.fillna({"CustomerID": guest}), "CustomerID", "StoreID", "ProductID")
    return resolve_lines(lines, mended(dim_customer, "CustomerID"), mended(dim_store, "StoreID"), mended(dim_product, "ProductID"),
                         guests=[guest])


def fact_build(pos: DataFrame, dim_customer: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows from POS lines: deduplicated, keyed to valid versions, priced, unresolved lines dropped."""
    return facts_from_resolved(resolve_lines(pos, dim_customer, dim_store, dim_product))


def unresolved_sales(pos: DataFrame, dim_customer: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The POS lines ``fact_build`` drops and which lookups failed."""
    return unresolved_from_resolved(resolve_lines(pos, dim_customer, dim_store, dim_product))


def repointed_sales(fact: DataFrame, dims: dict[str, tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Sales whose dimension keys name the version valid on their day; all other columns stay.

    ``dims`` gives per key column the business ID's column, the dimension as
    stored and the same dimension mended (``scd.mended_history``). A key that
    several IDs share stands for the smallest. A key stays as it is if it is
    unknown, the sale has no real date, or no version covers that date.

    The stored keys meet the mended versions of their IDs before the sales do,
    so the sales are shuffled once for each dimension.
    """
    sales = fact.withColumn("_day", F.try_to_date(F.col("DateKey").cast("string"), "yyyyMMdd"))
    for key, (business_id, stored, mended) in dims.items():
        owners = stored.filter(F.col(business_id).isNotNull() & F.col("StartDate").isNotNull()).groupBy(
            F.col(key).alias("_old")).agg(F.min(business_id).alias("_id"))
        valid = winning_periods(mended, business_id, key).select(
            F.col(business_id).alias("_id"), F.col(key).alias("_valid"), F.col("_win_from").alias("_from"), F.col("_win_to").alias("_to"))
        periods = owners.join(valid, "_id").select("_old", "_valid", "_from", "_to")
        in_period = (F.col("_day") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("_day") <= F.col("_to")))
        sales = lookup_join(sales, periods, [key], ["_old"], "left", in_period, frequent_values(fact, key), "SalesID")
        sales = sales.withColumn(key, F.coalesce("_valid", key)).drop("_old", "_valid", "_from", "_to")
    return sales.select(fact.columns)


def sale_pricing(fact: DataFrame) -> DataFrame:
    """Each sale's total recomputed from quantity, unit price and discount, floored at zero."""
    return fact.select(
        "SalesID", "Quantity", "UnitPrice", "DiscountAmount",
        sale_total(F.col("Quantity"), F.col("UnitPrice"), F.col("DiscountAmount")).alias("TotalAmount"),
    )


def late_sales(pos: DataFrame, max_delay_seconds: int = 7200) -> DataFrame:
    """POS lines (copies included) that arrived more than ``max_delay_seconds`` after their sale.

    The sale time is read as UTC; ``DelaySeconds`` is the whole number of seconds of delay.
    """
    delay_micros = F.unix_micros("ReceivedAt") - ntz_micros(F.col("TransactionTime"))
    return (
        pos.filter(F.col("TransactionTime").isNotNull())
        .withColumn("_delay", delay_micros)
        .filter(F.col("_delay") > F.lit(max_delay_seconds * 1_000_000))
        .select("ReceiptID", "LineNo", "TransactionTime", "ReceivedAt",
                F.floor(F.col("_delay") / 1_000_000).cast("long").alias("DelaySeconds"))
    )


def fact_key_audit(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Per dimension: fact rows, rows whose key is unknown, and rows whose key has no version valid on the day.

    One scan reduces the facts to a count per dimension, key and day; these
    meet the few periods of each key in one join.
    """
    dims = {"customer": ("CustomerKey", dim_customer), "product": ("ProductKey", dim_product), "store": ("StoreKey", dim_store)}
    keys = F.array(*[F.struct(F.lit(name).alias("Dimension"), F.col(key).cast("long").alias("_key")) for name, (key, _) in dims.items()])
    pairs = fact.select(F.explode(keys).alias("_of"), "DateKey").groupBy("_of.Dimension", "_of._key", "DateKey").agg(F.count("*").alias("_n"))
    periods = reduce(DataFrame.unionByName, [
        dim.select(F.lit(name).alias("Dimension"), F.col(key).cast("long").alias("_key"), "StartDate", "EndDate")
        for name, (key, dim) in dims.items()
    ]).groupBy("Dimension", "_key").agg(F.collect_set(F.struct("StartDate", "EndDate")).alias("_periods"))
    day = F.try_to_date(F.col("DateKey").cast("string"), "yyyyMMdd")
    valid = F.coalesce(F.exists("_periods", lambda p: (p["StartDate"] <= day) & (p["EndDate"].isNull() | (day <= p["EndDate"]))), F.lit(False))
    counts = pairs.join(periods, ["Dimension", "_key"], "left").groupBy("Dimension").agg(
        F.sum("_n").alias("FactRows"),
        F.sum(F.when(F.col("_periods").isNull(), F.col("_n")).otherwise(0)).alias("MissingKey"),
        F.sum(F.when(F.col("_periods").isNotNull() & ~valid, F.col("_n")).otherwise(0)).alias("NotValidOnDate"))
    names = fact.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, dims))).alias("Dimension"))
    return names.join(counts, "Dimension", "left").fillna(0)


__all__ = [
    "fact_build", "fact_key_audit", "late_sales", "pos_dedup", "resolve_lines", "sale_pricing",
    "scd2_asof_join", "unresolved_sales", "winning_periods",
]
