"""Streaming jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.mart import read_mart
from starmart.session import lasting_path
from starmart.sources.tables import read_star, read_table
from starmart.streaming import members
from starmart.streaming.incremental import fact_stream, incremental_mart as start_incremental_mart


def incremental_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Add the fact rows that have arrived since the last run to the mart table, then read the table back.

    With a folder for lasting tables set (see ``session.lasting_path``) the
    table and its progress carry over from session to session.
    """
    root = lasting_path(spark, "incremental_mart")
    query = start_incremental_mart(
        fact_stream(spark, f"{folder.rstrip('/')}/fact_sales*.parquet"),
        read_star(spark, folder),
        path=f"{root}/dm_sales",
        checkpoint=f"{root}/checkpoint",
    )
    query.awaitTermination()
    return read_mart(spark, f"{root}/dm_sales")


def live_members(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension after all member updates that have arrived, back-dated ones in their places.

    With a folder for lasting tables set (see ``session.lasting_path``) later runs read only new updates and keep all keys.
    """
    waiting = f"{folder.rstrip('/')}/member_updates*.parquet"
    arriving = spark.readStream.schema(read_table(spark, folder, "member_updates").schema).parquet(waiting)
    return members.live_members(read_table(spark, folder, "dim_customer"), arriving, lasting_path(spark, "live_members"))
