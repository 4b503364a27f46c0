"""Bringing the spellings of labels together.

Texts of one column are spellings of one label if they are equal without the
spaces around them and without regard to case. The spelling that most rows
have becomes the standard. Columns of the same name are judged together,
whichever table they are in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join

#: The columns that hold labels, by table.
LABELS = {
    "fact_sales": ["PaymentMethod", "OrderChannel", "OrderStatus"],
    "dim_customer": ["Gender", "MembershipLevel", "City", "Province"],
    "dim_product": ["Category", "Size"],
    "dim_store": ["City", "Province"],
}


def label_spellings(tables: dict[str, DataFrame], labels: dict[str, list[str]] = LABELS) -> DataFrame:
    """Every distinct text of the label columns with its ``Rows`` and its label's ``Standard``; NULL is left out.

    Ties between spellings go to the smallest text.
    """
    counts = reduce(DataFrame.unionByName, [
        tables[table].select(F.explode(F.array(*[F.struct(F.lit(c).alias("ColumnName"), F.col(c).alias("Spelling")) for c in columns])).alias("l"))
        .groupBy(F.lit(table).alias("TableName"), "l.ColumnName", "l.Spelling").agg(F.count("*").alias("Rows"))
        for table, columns in labels.items()]).filter(F.col("Spelling").isNotNull())
    counts = counts.withColumn("_trimmed", F.trim("Spelling")).withColumn("_label", F.lower("_trimmed"))
    standards = counts.groupBy("ColumnName", "_label", "_trimmed").agg(F.sum("Rows").alias("_rows")).groupBy("ColumnName", "_label").agg(
        F.min(F.struct(-F.col("_rows"), "_trimmed"))["_trimmed"].alias("Standard"))
    return counts.join(standards, ["ColumnName", "_label"]).select("TableName", "ColumnName", "Spelling", "Standard", "Rows")


def with_standard_labels(rows: DataFrame, table: str, spellings: DataFrame, labels: dict[str, list[str]] = LABELS) -> DataFrame:
    """The rows of ``table`` with every label in its standard spelling; nothing else changes."""
    names = rows.columns
    for column in labels[table]:
        changed = spellings.filter((F.col("TableName") == table) & (F.col("ColumnName") == column) & (F.col("Spelling") != F.col("Standard")))
        rows = lookup_join(rows, changed.select(F.col("Spelling").alias("_spelling"), F.col("Standard").alias("_standard")), [column], ["_spelling"])
        rows = rows.withColumn(column, F.coalesce("_standard", column)).select(names)
    return rows
