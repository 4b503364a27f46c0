"""Physical plan shape: no Python evaluation, broadcast dimension joins, pruned scans."""

from __future__ import annotations

from starmart.plans import reporting


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_broadcast_small_dimensions(spark, small):
    plan = _plan(reporting.top_customers(spark, small))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(reporting.revenue_category(spark, small))
    fact_scan = [line for line in plan.splitlines() if "fact_sales" in line and "ReadSchema" in line]
    assert fact_scan and all("PaymentMethod" not in line for line in fact_scan)


def test_global_filter_reaches_the_scan(spark, small):
    plan = _plan(reporting.global_filter(spark, small))
    # The value filters turn the outer joins inner and reach the dimension scans.
    assert "PushedFilters: [In(Category, [Coffee,Tea]" in plan
    assert "PushedFilters: [In(Province, [North Vale,Sunhaven]" in plan


def test_asof_and_audit_joins_are_hash_joins(spark, small):
    from starmart.plans import fact_jobs

    for df in (fact_jobs.scd2_asof_join(spark, small), fact_jobs.unresolved_sales(spark, small),
               fact_jobs.fact_key_audit(spark, small)):
        plan = _plan(df)
        assert "NestedLoop" not in plan and "Cartesian" not in plan and "Python" not in plan
        assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
