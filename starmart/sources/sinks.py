"""Writing the warehouse: delimited export, catalog tables, appends and published views.

Tables are external Parquet tables in the session catalog, under a folder
the caller names (on a cluster, the shared storage folder). Bucketing is
optional: it saves a shuffle only for joins and groupings on the bucket
key, and no report groups by the sale ID, so it is off by default.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import surrogate_keys
from starmart.schemas import TableSpec


def plain_text(column: Column, kind: str) -> Column:
    """A value as text in the export's format, before quoting."""
    return F.date_format(column, "yyyy-MM-dd HH:mm:ss") if kind.startswith("timestamp") else column.cast("string")


def _field(column: Column, kind: str) -> Column:
    """A value as it stands in the export: quoted only if it must be, NULL as nothing."""
    text = plain_text(column, kind)
    if kind == "string":
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(text.rlike('[|"\\r\\n]'), quoted).otherwise(text)
    return F.coalesce(text, F.lit(""))


def files_export(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write ``columns`` of ``df`` to many files at once, in the format of ``csv_export``; each file has a header.

    An empty table gives a file without a line.
    """
    kinds = dict(df.dtypes)
    line = F.concat_ws("|", *[_field(F.col(c), kinds[c]) for c in columns])
    # The lower 33 bits count the rows of a partition, which becomes one file.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    header = F.lit("|".join(columns) + "\r\n")
    df.select(F.when(first, F.concat(header, line)).otherwise(line)).write.option("lineSep", "\r\n").text(path)


def csv_export(df: DataFrame, path: str, columns: list[str], order: list[str]) -> None:
    """Write ``columns`` of ``df`` to one pipe-delimited UTF-8 file with a header and CRLF line ends, in ``order``.

    One file needs one writer: the rows are sorted there, on disk if they
    exceed its memory. Lines are built before that, in parallel.
    """
    kinds = dict(df.dtypes)
    line = F.concat_ws("|", *[_field(F.col(c), kinds[c]) for c in columns])
    rows = df.select(F.lit(1).alias("_part"), *[F.col(c).alias(f"_by_{c}") for c in order], line.alias("_line"))
    header = df.sparkSession.range(1).select(
        F.lit(0).alias("_part"), *[F.lit(None).cast(kinds[c]).alias(f"_by_{c}") for c in order], F.lit("|".join(columns)).alias("_line"))
    ordered = header.unionByName(rows).repartition(1).sortWithinPartitions("_part", *[f"_by_{c}" for c in order])
    ordered.select("_line").write.mode("overwrite").option("lineSep", "\r\n").text(path)


def exported_lines(spark: SparkSession, path: str) -> DataFrame:
    """The text lines of an exported folder, numbered from 1 in file order (``LineNo``, ``Line``)."""
    text = spark.read.option("lineSep", "\r\n").text(path).withColumn(
        "_file", F.input_file_name()
    ).withColumn("_row", F.monotonically_increasing_id())
    numbered = surrogate_keys(text, ["_file", "_row"], 0, "LineNo")
    return numbered.select("LineNo", F.col("value").alias("Line"))


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def table_create(spark: SparkSession, database: str, spec: TableSpec, location: str,
                 buckets: int | None = None, data: DataFrame | None = None) -> None:
    """Create ``database.<spec.name>`` typed from ``spec`` at ``location``, optionally bucketed on its key.

    With ``data`` the table is created from those rows (columns bound by
    name, cast to the table's types); otherwise it is created empty.
    """
    table = f"`{database}`.`{spec.name}`"
    if data is None:
        data = spark.createDataFrame([], spec.struct())
    typed = data.select([F.col(c.name).cast(c.type).alias(c.name) for c in spec.columns])
    writer = typed.write.mode("overwrite").format("parquet").option("path", location)
    if buckets:
        writer = writer.bucketBy(buckets, spec.key).sortBy(spec.key)
    writer.saveAsTable(table)


def table_append(df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing table by position, keeping every repeated row."""
    df.write.insertInto(table, overwrite=False)


def view_publish(spark: SparkSession, mart: DataFrame, reports: dict[str, Callable[[DataFrame], DataFrame]],
                 prefix: str = "view_") -> DataFrame:
    """Register every report over ``mart`` as a session view ``<prefix><name>``, replacing older ones.

    Returns one row per view with the rows it returns when queried by name.
    """
    names = []
    for name, report in reports.items():
        report(mart).createOrReplaceTempView(f"{prefix}{name}")
        names.append(f"{prefix}{name}")
    return _view_counts(spark, names)


def _view_counts(spark: SparkSession, views: Iterable[str]) -> DataFrame:
    parts = [spark.table(v).select(F.lit(v).alias("ViewName"), F.count(F.lit(1)).alias("RowCount")) for v in views]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
