"""Reading the warehouse's Parquet tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy:
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Star:
    """The loaded star schema: one fact table and its three versioned dimensions."""

    fact_sales: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame


def read_star(spark: SparkSession, folder: str) -> Star:
    """The four star tables stored in ``folder``."""
    return Star(
        fact_sales=read_table(spark, folder, "fact_sales"),
        dim_customer=read_table(spark, folder, "dim_customer"),
        dim_product=read_table(spark, folder, "dim_product"),
        dim_store=read_table(spark, folder, "dim_store"),
    )
