"""Load and publish jobs: bulk-load the landing lines, export, create tables, append, publish views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import reports
from starmart.operators.mart import calendar_dim, mart_from_folder
from starmart.plans.reporting import stored_mart
from starmart.schemas import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, DIM_STORE, DM_SALES, FACT_SALES, STAR_TABLES
from starmart.session import lasting_path, shared_path
from starmart.sources import delimited, sinks
from starmart.sources.tables import read_table


def load_star_tables(lines: DataFrame, target: str, max_ratio: float = 0.1) -> DataFrame:
    """Validate every landing line once, append accepted rows of passing files under ``target/<table>``.

    Returns one status row per file. The validated lines are checkpointed so
    the gate, the counts and the writes all see one parse.
    """
    validated = delimited.validated_lines(lines).checkpoint(eager=True)
    status = delimited.star_load_status(lines, validated, max_ratio).checkpoint(eager=True)
    for name, spec in STAR_TABLES.items():
        rows = delimited.accepted_rows(validated, status, spec)
        rows.write.mode("append").parquet(f"{target.rstrip('/')}/{name}")
    return status


def star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load every file of the landing lines into the star tables; one status row per file.

    Rows are appended to lasting tables if a folder for them is set (see
    ``session.lasting_path``), else to new ones.
    """
    target = lasting_path(spark, "star")
    return load_star_tables(read_table(spark, folder, "load_lines"), target)


def csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """The fact files of the landing lines as typed fact rows (unparsable fields NULL)."""
    return delimited.csv_load(read_table(spark, folder, "load_lines"), FACT_SALES)


def star_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Move the star to another warehouse through delivered files, and return every row that arrives there.

    All four tables are written to delimited files; new typed tables are then
    loaded from these alone. Returns ``TableName`` and the row's ``Fields`` as text.
    """
    root = shared_path(spark, "transfer", unique=True)
    arrived = None
    for spec in (FACT_SALES, DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE):
        sinks.files_export(read_table(spark, folder, spec.name), f"{root}/files/{spec.name}.csv", spec.names)
        lines = delimited.delivered_lines(spark, f"{root}/files/{spec.name}.csv")
        delimited.csv_load(lines, spec).select(spec.names).write.parquet(f"{root}/star/{spec.name}")
        loaded = spark.read.schema(spec.struct()).parquet(f"{root}/star/{spec.name}")
        rows = loaded.select(F.lit(spec.name).alias("TableName"), F.array(
            *[sinks.plain_text(F.col(c.name), c.type) for c in spec.columns]).alias("Fields"))
        arrived = rows if arrived is None else arrived.unionByName(rows)
    return arrived


def row_validate(spark: SparkSession, folder: str) -> DataFrame:
    return delimited.row_validate(read_table(spark, folder, "load_lines"))


def load_reject_gate(spark: SparkSession, folder: str) -> DataFrame:
    return delimited.file_gate(read_table(spark, folder, "load_lines"), max_ratio=0.1)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the store dimension as pipe-delimited text and return the written lines."""
    path = shared_path(spark, "export", "dim_store", unique=True)
    sinks.csv_export(read_table(spark, folder, "dim_store"), path, DIM_STORE.names, ["StoreKey", "StartDate"])
    return sinks.exported_lines(spark, path)


def table_create(spark: SparkSession, folder: str, buckets: int | None = 8) -> DataFrame:
    """Create the ``star`` and ``datamart`` namespaces and typed tables from the star tables in ``folder``.

    The calendar is generated. The five star tables are bucketed on their keys when ``buckets`` is set;
    the mart table is created empty. Returns one row per table with its row count.
    """
    root = shared_path(spark, "warehouse", unique=True)
    sinks.create_namespace(spark, "star", f"{root}/star.db")
    sinks.create_namespace(spark, "datamart", f"{root}/datamart.db")
    for spec in (FACT_SALES, DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE):
        sinks.table_create(spark, "star", spec, f"{root}/star.db/{spec.name}", buckets,
                           data=read_table(spark, folder, spec.name))
    sinks.table_create(spark, "star", DIM_DATE, f"{root}/star.db/dim_date", buckets, data=calendar_dim(spark))
    sinks.table_create(spark, "datamart", DM_SALES, f"{root}/datamart.db/dm_sales")
    names = [("star", s.name) for s in (FACT_SALES, DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE)] + [("datamart", "dm_sales")]
    parts = [
        spark.table(f"`{db}`.`{t}`").select(
            F.lit(db).alias("Database"), F.lit(t).alias("TableName"), F.count(F.lit(1)).alias("RowCount")
        )
        for db, t in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the mart twice to a new, empty mart table and read it back: every row appears twice.

    The second append takes the rows that the first has stored, so the star is joined once.
    """
    root = shared_path(spark, "append", unique=True)
    sinks.create_namespace(spark, "datamart", f"{root}/datamart.db")
    table_name = f"dm_sales_{root.rsplit('-', 1)[-1]}"
    spec = DM_SALES.__class__(table_name, DM_SALES.columns, DM_SALES.key)
    sinks.table_create(spark, "datamart", spec, f"{root}/{table_name}")
    sinks.table_append(mart_from_folder(spark, folder), f"`datamart`.`{table_name}`")
    sinks.table_append(spark.table(f"`datamart`.`{table_name}`"), f"`datamart`.`{table_name}`")
    return spark.table(f"`datamart`.`{table_name}`")


def view_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the 24 reports over the mart as ``view_<name>`` and count what each returns."""
    return sinks.view_publish(spark, stored_mart(mart_from_folder(spark, folder)), reports.REPORTS)
