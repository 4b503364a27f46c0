"""Exact distinct buyers of any period, from a small table instead of the sales.

A buyer counts once in a period: on the first visit in it, the one whose
previous visit lies before the period. So it is enough to keep, per store and
day, how many buyers came and when they had come before. That table holds no
customers and grows with the calendar only, and a period's distinct buyers are
a plain sum over it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Stands for the whole chain among the store IDs.
ALL_STORES = "*"


def return_visits(mart: DataFrame) -> DataFrame:
    """``Buyers`` per ``StoreID``, ``Day`` and ``PreviousDay``, the day of their visit before (NULL on the first).

    Rows without a store, date or customer are left out. The chain as a whole
    is listed as ``ALL_STORES``; there a visit to any store counts.
    """
    known = mart.select("Store_StoreID", F.col("Date_FullDate").alias("Day"), F.col("Customer_CustomerID").alias("_buyer")).dropna()
    visits = known.select(F.explode(F.array("Store_StoreID", F.lit(ALL_STORES))).alias("StoreID"), "Day", "_buyer").distinct()
    own = Window.partitionBy("StoreID", "_buyer").orderBy("Day")
    return visits.withColumn("PreviousDay", F.lag("Day").over(own)).groupBy("StoreID", "Day", "PreviousDay").agg(
        F.count("*").alias("Buyers"))


def buyers_between(visits: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct buyers per store from ``first`` to ``last``, both included; stores without any are left out."""
    starts = F.col("PreviousDay").isNull() | (F.col("PreviousDay") < F.lit(first))
    return visits.filter(F.col("Day").between(F.lit(first), F.lit(last)) & starts).groupBy("StoreID").agg(F.sum("Buyers").alias("Buyers"))


def rolling_buyers(visits: DataFrame, days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Distinct buyers per store in the last ``days`` days and since its first day, for every day of its calendar.

    A visit adds its buyers to the periods that hold it and not the visit
    before. These periods end on neighbouring days, so two changes, a rise
    and a fall, describe them all; running sums give the counts.
    """
    names = [f"Buyers{n}" for n in days] + ["BuyersToDate"]

    def change(day, name, sign):
        return F.struct(day.alias("Day"), *[(F.col("Buyers") * sign if n == name else F.lit(0).cast("long")).alias(n) for n in names])

    changes = [change(F.col("Day"), "BuyersToDate", F.col("PreviousDay").isNull().cast("int"))]
    for n in days:
        changes.append(change(F.greatest("Day", F.date_add("PreviousDay", n)), f"Buyers{n}", 1))
        changes.append(change(F.date_add("Day", n), f"Buyers{n}", -1))
    daily = visits.select("StoreID", F.explode(F.array(*changes)).alias("_change")).groupBy("StoreID", "_change.Day").agg(
        *[F.sum(f"_change.{n}").alias(n) for n in names])
    calendar = visits.groupBy("StoreID").agg(F.explode(F.sequence(F.min("Day"), F.max("Day"))).alias("Day"))
    so_far = Window.partitionBy("StoreID").orderBy("Day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(daily, ["StoreID", "Day"], "left").select(
        "StoreID", "Day", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names])
