"""POS deduplication, as-of lookups, fact building and the fact-key audit."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from starmart.functions.pricing import sale_total
from starmart.operators import facts
from starmart.operators.asof import asof_join
from starmart.operators.facts_sql import FACTS_SQL
from starmart.plans import fact_jobs
from starmart.sources.tables import read_table


@pytest.mark.parametrize("name", sorted(FACTS_SQL))
def test_fact_job_matches_sql(spark, odd, name):
    assert_same(getattr(fact_jobs, name)(spark, odd), odd, FACTS_SQL[name])


def test_asof_boundaries_and_overlaps(spark):
    d = dt.date
    dim = spark.createDataFrame([
        (1, "C0001", d(2024, 1, 1), d(2024, 1, 31)),
        (2, "C0001", d(2024, 2, 1), None),
        # Overlapping versions: the earlier start wins.
        (5, "C0002", d(2024, 1, 10), None),
        (4, "C0002", d(2024, 1, 1), d(2024, 3, 1)),
        # A repeated row must not repeat matches.
        (7, "C0003", d(2024, 1, 1), None),
        (7, "C0003", d(2024, 1, 1), None),
    ], "CustomerKey long, CustomerID string, StartDate date, EndDate date")
    rows = spark.createDataFrame([
        ("C0001", d(2023, 12, 31)), ("C0001", d(2024, 1, 31)), ("C0001", d(2024, 2, 1)), ("C0001", d(2099, 1, 1)),
        ("C0002", d(2024, 2, 1)), ("C0002", d(2024, 3, 2)), ("C0003", d(2024, 5, 5)), (None, d(2024, 5, 5)),
        ("C0001", None),
    ], "cid string, day date")
    got = asof_join(rows, dim, "cid", "day", "CustomerID", "CustomerKey", ["CustomerKey"], "x_")
    pairs = sorted(((r["cid"] or "", r["day"] or d(1, 1, 1)), r["x_CustomerKey"]) for r in got.collect())
    assert [k for _, k in pairs] == [None, None, None, 1, 2, 2, 4, 5, 7]


def test_pricing_floors_at_zero(spark):
    df = spark.createDataFrame([(1, Decimal(1000), Decimal(5000)), (2, Decimal(1000), None), (None, Decimal(1), None)],
                               "q int, p decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(sale_total(F.col("q"), F.col("p"), F.col("d"))).collect()]
    assert got == [Decimal("0.00"), Decimal("2000.00"), None]


def test_kept_and_unresolved_lines_partition_the_feed(spark, odd):
    pos = read_table(spark, odd, "pos_transactions")
    dims = [read_table(spark, odd, n) for n in ("dim_customer", "dim_store", "dim_product")]
    resolved = facts.resolve_lines(pos, *dims)
    kept = facts.facts_from_resolved(resolved).count()
    dropped = facts.unresolved_from_resolved(resolved).count()
    assert kept + dropped == pos.select("ReceiptID", "LineNo").distinct().count()


def test_large_dimensions_change_neither_rows_nor_scans(spark, odd):
    from starmart.operators.mart import mart_from_folder

    small = mart_from_folder(spark, odd).collect()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mart = mart_from_folder(spark, odd)
        plan = mart._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("SalesID#") and plan.count("Relation [SalesID#") == 1
        assert Counter(mart.collect()) == Counter(small)
        dims = [read_table(spark, odd, n) for n in ("dim_customer", "dim_store", "dim_product")]
        built = facts.fact_build(read_table(spark, odd, "pos_transactions"), *dims)
        assert built._jdf.queryExecution().optimizedPlan().toString().count("Relation [ReceiptID#") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
