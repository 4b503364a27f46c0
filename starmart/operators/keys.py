"""Dense surrogate keys without funnelling rows through one task.

A global ``row_number()`` moves every row into one partition. Instead the
rows are range-partitioned on the order columns and sorted within each
partition; each row's position inside its partition is known, the per
partition counts (one small row per partition) give running offsets, and
key = offset + partition start + position + 1.

The ranged layout is written with ``checkpoint()`` to the session's
checkpoint folder before it is counted, so the counts and the positions
come from the same materialised layout even when tasks are retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def surrogate_keys(
    df: DataFrame,
    order: Sequence[str | Column],
    offset: int | Column = 0,
    name: str = "SurrogateKey",
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` densely from ``offset + 1`` in ``order``.

    ``order`` should be a total order of the rows; rows that tie may take
    their numbers in any order. ``offset`` may be a scalar-subquery column
    (for example the largest existing key).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny whatever the data size.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    base = offset if isinstance(offset, Column) else F.lit(offset)
    position = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    keyed = ranged.join(F.broadcast(starts), "_pid")
    return keyed.withColumn(name, (base.cast("long") + F.col("_start") + position + 1).cast("long")).drop(
        "_pid", "_pos", "_start"
    )
