"""Calendar, SCD2 history, dimension builders and SCD merges."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import scd_reference
from compare import assert_same
from starmart.operators import scd, scd_apply
from starmart.operators.keys import surrogate_keys
from starmart.operators.mart import calendar_dim
from starmart.operators.scd_sql import SCD_SQL
from starmart.plans import dimension_jobs, staging
from starmart.sources.tables import read_table


@pytest.mark.parametrize("name", sorted(SCD_SQL))
def test_dimension_job_matches_sql(spark, odd, name):
    assert_same(getattr(dimension_jobs, name)(spark, odd), odd, SCD_SQL[name])


def test_calendar_bounds_and_week_numbers(spark):
    cal = calendar_dim(spark)
    assert cal.count() == 29585
    assert calendar_dim(spark, "2024-01-02", "2024-01-01").count() == 0
    weeks = {r["FullDate"].isoformat(): r["WeekOfYear"] for r in cal.filter(F.year("FullDate").isin(2023, 2024)).collect()}
    # Sunday-first week numbers counted from 0.
    expected = {"2023-01-01": 1, "2023-12-31": 53, "2024-01-01": 0, "2024-01-07": 1, "2024-02-29": 8, "2024-12-31": 52}
    assert {k: weeks[k] for k in expected} == expected
    row = cal.filter(F.col("DateKey") == 20240406).collect()[0]
    assert (row["DayOfWeek"], row["Month"], row["Quarter"], row["IsWeekend"]) == ("Saturday", "April", "Q2", "Yes")


def test_surrogate_keys_do_not_depend_on_partitioning(spark, odd):
    versions = dimension_jobs.scd2_versions(spark, odd)
    one = {(r[0], r[1]): r[2] for r in surrogate_keys(versions.coalesce(1), ["CustomerID", "StartDate"], partitions=1).select(
        "CustomerID", "StartDate", "SurrogateKey").collect()}
    many = {(r[0], r[1]): r[2] for r in surrogate_keys(versions.repartition(7), ["CustomerID", "StartDate"], partitions=5).select(
        "CustomerID", "StartDate", "SurrogateKey").collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, len(one) + 1))
    offset = surrogate_keys(versions, ["CustomerID", "StartDate"], offset=100).agg(F.min("SurrogateKey")).collect()[0][0]
    assert offset == 101


def test_built_dimensions_pass_the_audit(spark, odd):
    dim = dimension_jobs.customer_dim(spark, odd)
    assert scd.scd2_audit(dim).count() == 0
    store = dimension_jobs.store_dim(spark, odd)
    assert scd.scd2_audit(store, "StoreID", "StoreKey").count() == 0


def test_audit_finds_planted_faults(spark):
    d = dt.date
    # Invented rows: a gap, an overlap, an inverted period, a wrong flag, a wrong number and a shared key.
    rows = [
        (1, "A", d(2024, 1, 1), d(2024, 1, 31), 0, 1),
        (2, "A", d(2024, 2, 5), d(2024, 2, 1), 1, 2),
        (3, "A", d(2024, 2, 1), None, 0, 5),
        (4, "B", d(2024, 1, 1), None, 1, 1),
        (4, "C", d(2024, 1, 1), None, 1, 1),
    ]
    dim = spark.createDataFrame(rows, "CustomerKey long, CustomerID string, StartDate date, EndDate date, IsCurrent tinyint, Version int")
    found = {(r[0], r[1], r[2]) for r in scd.scd2_audit(dim).collect()}
    # In start order A runs key 1, key 3 (open), key 2 (inverted, after an open version).
    assert found == {
        ("A", 2, "inverted"), ("A", 2, "overlap"), ("A", 2, "wrong_current"), ("A", 2, "wrong_version"),
        ("A", 3, "wrong_current"), ("A", 3, "wrong_version"),
        ("B", 4, "repeated_key"), ("C", 4, "repeated_key"),
    }
    gap = spark.createDataFrame([(1, "D", d(2024, 1, 1), d(2024, 1, 10), 0, 1), (2, "D", d(2024, 1, 20), None, 1, 2)],
                                dim.schema)
    assert {r[2] for r in scd.scd2_audit(gap).collect()} == {"gap"}


def test_scd2_merge_equals_brute_force(spark, odd):
    dim = read_table(spark, odd, "dim_customer")
    ups = read_table(spark, odd, "member_updates")
    snap, refused = scd_apply.scd2_merge(dim, ups)
    max_key = dim.agg(F.max("CustomerKey")).collect()[0][0]
    got = [r.asDict() for r in snap.collect()]
    new_keys = [r["CustomerKey"] for r in got if r["CustomerKey"] > max_key]
    assert len(new_keys) == len(set(new_keys))
    for r in got:
        if r["CustomerKey"] > max_key:
            r["CustomerKey"] = None
    want, want_refused = scd_reference.scd2([r.asDict() for r in dim.collect()], [r.asDict() for r in ups.collect()])
    cols = list(got[0])
    assert Counter(tuple(r[c] for c in cols) for r in got) == Counter(tuple(r[c] for c in cols) for r in want)
    assert sorted(r["UpdateID"] for r in refused.collect()) == sorted(want_refused)


def test_scd0_and_scd1(spark, odd):
    dim = read_table(spark, odd, "dim_customer")
    ups = read_table(spark, odd, "member_updates")
    snap0 = scd_apply.scd0_apply(dim, ups)
    assert dim.exceptAll(snap0).count() == 0
    added = snap0.exceptAll(dim)
    new_ids = ups.select("CustomerID").distinct().join(dim.select("CustomerID"), "CustomerID", "left_anti").count()
    assert added.count() == new_ids == added.select("CustomerID").distinct().count()
    assert added.join(dim.select("CustomerID"), "CustomerID", "left_semi").count() == 0
    snap1 = scd_apply.scd1_apply(dim, ups)
    assert snap1.count() == snap1.select("CustomerID").distinct().count()
    last = ups.dropDuplicates().groupBy("CustomerID").agg(
        F.max_by("MembershipLevel", F.struct("EffectiveDate", "UpdatedAt", "UpdateID")).alias("want"))
    mismatch = snap1.join(last, "CustomerID").filter(~F.col("MembershipLevel").eqNullSafe(F.col("want")))
    assert mismatch.count() == 0


def test_product_variants_cover_every_size(spark, small):
    variants = dimension_jobs.product_variants(spark, small)
    menu = read_table(spark, small, "menu_products").count()
    sizes = read_table(spark, small, "size_prices").select("Size").distinct().count()
    assert variants.count() == menu * sizes
    assert variants.filter(F.col("ProductID") == "P001-S").count() == 1


def test_refused_updates_keep_their_columns(spark, odd):
    from starmart.plans import dimension_jobs

    refused = dimension_jobs.refused_updates(spark, odd)
    assert refused.columns == ["UpdateID", "CustomerID", "EffectiveDate", "Nickname", "Gender", "BirthYear",
                               "MembershipLevel", "City", "Province", "UpdatedAt", "OpenStartDate"]
    rows = refused.collect()
    assert rows and all(r.EffectiveDate <= r.OpenStartDate for r in rows)


def test_store_histories_are_in_start_order(spark, odd):
    found = {row[0]: [tuple(v) for v in row[1]] for row in dimension_jobs.scd2_history(spark, odd).collect()}
    rows = read_table(spark, odd, "dim_store").collect()
    assert {key: len(own) for key, own in found.items()} == Counter(row.StoreID for row in rows)
    fields = dimension_jobs.scd2_history(spark, odd).schema["Versions"].dataType.elementType.names
    for key, own in found.items():
        starts = [version[fields.index("StartDate")] for version in own]
        assert starts == sorted(starts, key=lambda start: (start is not None, start or dt.date.min))
        assert sorted(own, key=str) == sorted((tuple(row[f] for f in fields) for row in rows if row.StoreID == key), key=str)


def test_staged_sales_point_at_versions_of_their_day(spark, small):
    sales = staging.staging_to_star_job(spark, small)
    assert sales.count() == 5746 and sales.select("SalesID").distinct().count() == 4415
    assert sales.agg(F.sum("TotalAmount")).first()[0] == 343_583_400
