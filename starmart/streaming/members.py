"""A versioned customer dimension that follows member updates in whatever order they arrive.

Arriving updates are landed once each by a stream with a checkpoint. The
dimension is then told from all landed updates together, so late and back-dated
changes find their places and the order of arrival makes no difference. Keys of
versions that updates have added are kept in a register: a version that later
updates move or split never changes the key that sales may already hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.keys import surrogate_keys
from starmart.operators.scd import mended_history
from starmart.operators.scd_apply import CUSTOMERS, Versioned, placed_updates
from starmart.sources.builds import newest_build, read_build, write_build


def land_updates(arriving: DataFrame, root: str) -> DataFrame:
    """Add the updates that have arrived since the last run to those landed under ``root``, and return all of them."""
    query = arriving.writeStream.format("parquet").option("checkpointLocation", f"{root}/progress").trigger(
        availableNow=True).start(f"{root}/updates")
    query.awaitTermination()
    return arriving.sparkSession.read.schema(arriving.schema).parquet(f"{root}/updates")


def with_lasting_keys(versions: DataFrame, dim: DataFrame, register: str, of: Versioned = CUSTOMERS) -> DataFrame:
    """Give versions without a key the one in ``register``, and new ones a key above all others, which goes into it."""
    spark = versions.sparkSession
    place = [of.business_id, "StartDate"]
    schema = StructType.fromDDL(f"{of.business_id} string, StartDate date, _given long")
    parts = newest_build(spark, register)
    given = read_build(spark, parts, schema) if parts else spark.createDataFrame([], schema)
    largest = F.greatest(dim.select(F.max(of.key).cast("long")).scalar(), given.select(F.max("_given")).scalar(), F.lit(0).cast("long"))
    new = versions.filter(F.col(of.key).isNull()).select(place).join(given, place, "left_anti")
    given = read_build(spark, write_build(given.unionByName(surrogate_keys(new, place, largest, "_given")), register), schema)
    return versions.join(given, place, "left").withColumn(of.key, F.coalesce(of.key, "_given")).select(versions.columns)


def live_members(dim: DataFrame, arriving: DataFrame, root: str) -> DataFrame:
    """The customer dimension ``dim``, mended, after all updates that have arrived; written as a new build under ``root``."""
    placed = placed_updates(mended_history(dim, "CustomerID", "CustomerKey"), land_updates(arriving, root))
    # Finding the new keys and setting them both go over the versions, so these are stored in between.
    versions = read_build(dim.sparkSession, write_build(placed, f"{root}/placed"), placed.schema)
    parts = write_build(with_lasting_keys(versions, dim, f"{root}/keys"), f"{root}/dim_customer")
    return read_build(dim.sparkSession, parts, versions.schema)
