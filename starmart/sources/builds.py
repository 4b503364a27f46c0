"""Tables that are rebuilt as a whole and outlive the session that built them.

Every build gets a folder of its own. When it is complete, one line in a small
log names it, and from then on readers find the new build. A build that fails
never gets into the log, so the one before it stays in force, and results that
still read an older build stay valid. A build may replace some partitions only;
its line then also names the older folders that hold the others, whose files
stay as they are. Old builds are left to whoever looks after the storage:
``unused_folders`` lists them.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "finished long, parts array<struct<folder: string, without: array<string>>>"

#: A folder, and the partitions in it that a newer folder replaces (as text; NULL is empty).
Part = tuple[str, list[str]]


def write_build(rows: DataFrame, table: str, partition_by: str | None = None, only: list[str] | None = None) -> list[Part]:
    """Write ``rows`` as the newest build of the table in folder ``table``, and return its parts.

    With ``only``, ``rows`` are all rows of these partitions, and the newest build keeps its others.
    """
    spark = rows.sparkSession
    folder = f"{table.rstrip('/')}/build-{uuid.uuid4().hex[:12]}"
    kept = [(older, sorted({*without, *only})) for older, without in newest_build(spark, table) or []] if only is not None else []
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    writer.parquet(folder)
    parts: list[Part] = [(folder, []), *kept]
    spark.createDataFrame([(time.time_ns(), parts)], LOG).coalesce(1).write.mode("append").json(f"{table.rstrip('/')}/finished")
    return parts


def _log(spark: SparkSession, table: str) -> list[list[Part]]:
    """The parts of all finished builds, the newest first."""
    try:
        finished = spark.read.schema(LOG).json(f"{table.rstrip('/')}/finished").orderBy("finished", ascending=False)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [[(part.folder, part.without) for part in row.parts] for row in finished.collect()]


def newest_build(spark: SparkSession, table: str) -> list[Part] | None:
    """The parts of the newest finished build, or None if there is none yet."""
    return next(iter(_log(spark, table)), None)


def read_build(spark: SparkSession, parts: list[Part], schema: StructType, partition_by: str | None = None) -> DataFrame:
    """The rows of a build. Replaced partitions are not read."""
    def rows(folder: str, without: list[str]) -> DataFrame:
        stored = spark.read.schema(schema).parquet(folder).select(schema.names)
        return stored.filter(~F.coalesce(F.col(partition_by).cast("string"), F.lit("")).isin(without)) if without else stored

    return reduce(DataFrame.unionByName, [rows(*part) for part in parts])


def unused_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders of finished builds that the newest one does not use."""
    newest, *older = _log(spark, table) or [[]]
    return sorted({folder for parts in older for folder, _ in parts} - {folder for folder, _ in newest})
