"""Joins in which one key holds a large share of the rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.operators.joins import frequent_values, lookup_join


@pytest.fixture
def sales(spark):
    """Two thousand sales: half of one guest, some without a customer, the others of customers with one sale each."""
    customer = F.when(F.col("id") % 2 == 0, 1).when(F.col("id") % 10 == 1, None).otherwise(F.col("id"))
    return spark.range(2000).select(F.col("id").alias("sale"), customer.alias("customer"))


def test_frequent_values_are_those_with_many_rows(sales):
    assert frequent_values(sales, "customer")[0] == 1
    assert frequent_values(sales.limit(0), "customer") == []


@pytest.mark.parametrize("how", ["left", "inner"])
def test_a_frequent_key_is_dealt_over_many_tasks(spark, sales, how):
    members = spark.createDataFrame([(1, "guest"), (1, "guest again"), (3, "c"), (None, "nobody")], "member long, name string")
    plain = lookup_join(sales, members.hint("merge"), ["customer"], ["member"], how)
    dealt = lookup_join(sales, members.hint("merge"), ["customer"], ["member"], how, frequent=[1], spread_by="sale")
    assert dealt.columns == plain.columns
    assert Counter(map(tuple, dealt.collect())) == Counter(map(tuple, plain.collect()))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        most = [df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] for df in (plain, dealt)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert most[0] >= 2000 and most[1] < 1000
