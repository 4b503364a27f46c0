"""Member updates in any order, and the stored mart after customer histories change."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from starmart.operators import facts
from starmart.operators.mart import calendar_dim, current_mart, sales_mart, write_mart, years_to_restate
from starmart.plans import stream_jobs, warehouse_jobs
from starmart.schemas import DIM_CUSTOMER
from starmart.session import shared_path
from starmart.sources.builds import newest_build, read_build
from starmart.sources.tables import read_star, read_table
from starmart.streaming import members

UPDATES = ("UpdateID long, CustomerID string, EffectiveDate date, Nickname string, Gender string, BirthYear smallint, "
           "MembershipLevel string, City string, Province string, UpdatedAt timestamp_ntz")


def day(text):
    return dt.date.fromisoformat(text)


def versions(spark, *rows):
    """Made-up versions of customers: key, ID, tier and first day."""
    return spark.createDataFrame([(key, who, "Ari", "Male", 1990, tier, "Medan", None, day(start), None, 1, 1)
                                  for key, who, tier, start in rows], DIM_CUSTOMER.struct())


def updates(spark, *rows):
    """Made-up updates: number, ID, first day and tier."""
    return spark.createDataFrame([(n, who, day(start), "New", "Female", 2000, tier, "Medan", None, dt.datetime(2025, 1, 1, 0, n))
                                  for n, who, start, tier in rows], UPDATES)


def test_order_of_arrival_makes_no_difference(spark):
    dim = versions(spark, (5, "C1", "Silver", "2024-01-01"), (9, "C1", "Gold", "2024-06-01"))
    feeds = [updates(spark, (3, "C1", "2024-03-01", "Gold"), (4, "C2", "2024-05-01", "Gold")),
             updates(spark, (2, "C1", "2024-02-01", "Regular"), (1, "C1", "2024-03-01", "Silver"), (5, "C2", "2024-01-01", "Gold"))]
    root, source = (shared_path(spark, f"test-{name}", unique=True) for name in ("members", "updates"))
    found = []
    for feed in [*feeds, feeds[0].limit(0)]:
        feed.write.mode("append").parquet(source)
        # Each run starts its stream anew and goes on where the last one stopped.
        found.append(members.live_members(dim, spark.readStream.schema(feed.schema).parquet(source), root).collect())
    first, last, again = ({(r.CustomerID, str(r.StartDate)): r for r in rows} for rows in found)
    assert {place: (r.CustomerKey, r.MembershipLevel, str(r.EndDate), r.Version, r.Nickname) for place, r in last.items()} == {
        ("C1", "2024-01-01"): (5, "Silver", "2024-01-31", 1, "Ari"), ("C1", "2024-02-01"): (12, "Regular", "2024-02-29", 2, "Ari"),
        ("C1", "2024-03-01"): (10, "Gold", "2024-05-31", 3, "Ari"), ("C1", "2024-06-01"): (9, "Gold", "None", 4, "Ari"),
        ("C2", "2024-01-01"): (13, "Gold", "None", 1, "New")}
    assert first["C1", "2024-03-01"].CustomerKey == last["C1", "2024-03-01"].CustomerKey
    assert first["C2", "2024-05-01"].CustomerKey == 11 and again == last
    # The versions are told from the updates once and stored for the steps that need them.
    assert {(r.CustomerID, str(r.StartDate)) for r in read_build(spark, newest_build(spark, f"{root}/placed"), dim.schema).collect()} == last.keys()


def test_only_years_with_changes_are_written_anew(spark, small):
    star, calendar = read_star(spark, small), calendar_dim(spark)
    table = shared_path(spark, "test-restated", unique=True)
    write_mart(sales_mart(star, calendar), table)
    [(before, _)] = newest_build(spark, table)
    sold = star.fact_sales.filter("DateKey < 20250101").join(
        star.fact_sales.filter("DateKey >= 20250101").select("CustomerKey"), "CustomerKey", "left_anti")
    key = sold.join(star.dim_customer, "CustomerKey").first().CustomerKey
    changed = star.dim_customer.withColumn("City", F.when(F.col("CustomerKey") == key, "Moved").otherwise(F.col("City")))
    sales = star.fact_sales.withColumn("KeyBefore", F.col("CustomerKey"))
    years = years_to_restate(sales, "KeyBefore", star.dim_customer, changed, calendar)
    assert years == ["2024"]
    whole = sales_mart(replace(star, dim_customer=changed), calendar)
    restated = write_mart(whole.filter("Date_Year = 2024"), table, years)
    assert restated.exceptAll(whole).count() == whole.exceptAll(restated).count() == 0
    assert current_mart(spark, table).count() == whole.count()
    assert [part for part in newest_build(spark, table) if part[0] == before] == [(before, ["2024"])]
    folders = {row[0].split("/")[-3] for row in restated.filter("Date_Year = 2025").select(F.input_file_name()).distinct().collect()}
    assert folders <= {before.split("/")[-1]}


def test_restated_mart_equals_a_full_rebuild(spark, odd):
    star = read_star(spark, odd)
    restated = warehouse_jobs.mart_restate(spark, odd)
    customers = stream_jobs.live_members(spark, odd)
    sales = facts.repointed_sales(star.fact_sales, {"CustomerKey": ("CustomerID", read_table(spark, odd, "dim_customer"), customers)})
    whole = sales_mart(replace(star, fact_sales=sales, dim_customer=customers), calendar_dim(spark))
    assert restated.exceptAll(whole).count() == whole.exceptAll(restated).count() == 0
