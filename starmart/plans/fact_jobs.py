"""Fact jobs: build the fact table from POS lines and audit the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import facts
from starmart.session import shared_path, tables_path
from starmart.sources.builds import read_build, write_build
from starmart.sources.tables import read_table


def _pos_and_dims(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "pos_transactions"),
        read_table(spark, folder, "dim_customer"),
        read_table(spark, folder, "dim_store"),
        read_table(spark, folder, "dim_product"),
    )


def build_fact_table(pos: DataFrame, dim_customer: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Resolve the POS lines once, write the fact table and the report of unresolved lines, return the facts.

    Each build has a folder of its own in the shared folder. The resolved
    lines are checkpointed so both outputs come from one resolution (and one
    set of joins) rather than two.
    """
    root = shared_path(pos.sparkSession, "star", "facts", unique=True)
    resolved = facts.resolve_lines(pos, dim_customer, dim_store, dim_product).checkpoint(eager=True)
    facts.facts_from_resolved(resolved).write.parquet(f"{root}/fact_sales")
    facts.unresolved_from_resolved(resolved).write.parquet(f"{root}/unresolved_sales")
    return pos.sparkSession.read.parquet(f"{root}/fact_sales")


def fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows built from the POS feed, written to the shared folder and read back."""
    return build_fact_table(*_pos_and_dims(spark, folder))


def unresolved_sales(spark: SparkSession, folder: str) -> DataFrame:
    return facts.unresolved_sales(*_pos_and_dims(spark, folder))


def sales_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Sales won back from the dropped till lines by mending their IDs, added to the fact table.

    Every run builds the fact table anew, with an ``Origin`` that tells the
    recovered sales apart, so each is in it once. The lines that still fail
    are listed in a table beside it, with the failed lookups.
    """
    pos, *dims = _pos_and_dims(spark, folder)
    resolved = facts.resolve_lines(pos, *dims).checkpoint(eager=True)
    retried = facts.retried_lines(resolved, *dims).checkpoint(eager=True)
    sales = facts.facts_from_resolved(resolved).withColumn("Origin", F.lit("till")).unionByName(
        facts.facts_from_resolved(retried).withColumn("Origin", F.lit("recovered")))
    write_build(facts.unresolved_from_resolved(retried), tables_path(spark, "star/lost_lines"))
    parts = write_build(sales, tables_path(spark, "star/till_sales"), "Origin")
    return read_build(spark, parts, sales.schema, "Origin").filter("Origin = 'recovered'").drop("Origin")


def scd2_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    return facts.scd2_asof_join(read_table(spark, folder, "pos_transactions"), read_table(spark, folder, "dim_customer"))


def fact_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return facts.fact_key_audit(
        read_table(spark, folder, "fact_sales"),
        read_table(spark, folder, "dim_customer"),
        read_table(spark, folder, "dim_product"),
        read_table(spark, folder, "dim_store"),
    )


def sale_pricing(spark: SparkSession, folder: str) -> DataFrame:
    return facts.sale_pricing(read_table(spark, folder, "fact_sales"))


def pos_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return facts.pos_dedup(read_table(spark, folder, "pos_transactions"))


def late_sales(spark: SparkSession, folder: str) -> DataFrame:
    return facts.late_sales(read_table(spark, folder, "pos_transactions"), max_delay_seconds=7200)


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Products that customers buy together, to plan combo offers."""
    return facts.product_pairs(read_table(spark, folder, "pos_transactions"))
