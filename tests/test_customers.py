"""Buyers of any period, standard labels and recovered sales."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from compare import assert_same
from starmart.operators import buyers, labels
from starmart.operators.facts_sql import SALES_RECOVERY
from starmart.operators.reports_sql import REPORT_SQL
from starmart.plans import fact_jobs, reporting
from starmart.session import tables_path
from starmart.sources.builds import newest_build, read_build
from starmart.sources.tables import read_table


def _latest(spark, table, schema):
    return read_build(spark, newest_build(spark, tables_path(spark, table)), schema)


def test_small_tables_match_sql(spark, small):
    for name in ("rolling_buyers", "customer_profile", "branch_digest", "label_cleanup"):
        assert_same(getattr(reporting, name)(spark, small), small, REPORT_SQL[name])


def test_buyers_of_any_period_need_only_the_stored_visits(spark, small):
    reporting.rolling_buyers(spark, small)
    visits = _latest(spark, "datamart/return_visits", StructType.fromDDL("StoreID string, Day date, PreviousDay date, Buyers long"))
    mart = reporting.mart(spark, small)
    for first, last in ((dt.date(2024, 3, 9), dt.date(2024, 11, 2)), (dt.date(2025, 7, 31), dt.date(2025, 7, 31)), (dt.date(2000, 1, 1), dt.date(2001, 1, 1))):
        sales = mart.filter(F.col("Date_FullDate").between(first, last) & F.col("Store_StoreID").isNotNull())
        each = sales.groupBy("Store_StoreID").agg(F.count_distinct("Customer_CustomerID")).filter("`count(DISTINCT Customer_CustomerID)` > 0")
        expected = dict(map(tuple, each.collect()))
        if expected:
            expected[buyers.ALL_STORES] = sales.select("Customer_CustomerID").dropna().distinct().count()
        assert dict(map(tuple, buyers.buyers_between(visits, first, last).collect())) == expected


def test_clean_labels_stay_and_all_else_is_kept(spark, odd):
    reporting.label_cleanup(spark, odd)
    before = {name: read_table(spark, odd, name) for name in labels.LABELS}
    after = {name: _latest(spark, f"clean/{name}", rows.schema) for name, rows in before.items()}
    assert labels.label_spellings(after).filter("Spelling != Standard").count() == 0
    assert labels.label_spellings(before).filter("Spelling != Standard").count() > 0
    for name, rows in before.items():
        plain = [F.lower(F.trim(c)).alias(c) if c in labels.LABELS[name] else F.col(c) for c in rows.columns]
        assert Counter(map(tuple, after[name].select(plain).collect())) == Counter(map(tuple, rows.select(plain).collect()))


def test_recovered_sales_are_added_once(spark, odd, small):
    for folder in (odd, small):
        for _ in range(2):
            recovered = fact_jobs.sales_recovery(spark, folder)
            assert_same(recovered, folder, SALES_RECOVERY)
        sales = _latest(spark, "star/till_sales", recovered.schema)
        assert sales.count() == sales.select("SalesID").distinct().count() == recovered.count() + fact_jobs.fact_build(spark, folder).count()
        dropped = fact_jobs.unresolved_sales(spark, folder)
        assert _latest(spark, "star/lost_lines", dropped.schema).count() + recovered.count() == dropped.count()
