"""Loading pipe-delimited export files into typed star tables.

Input is a DataFrame of raw text lines ``(FilePath, LineNo, Line)``, as a
bulk-load landing area holds them: one row per physical line, line 1 of a
file is its header. A file's base name (``fact_sales.csv``) names its target
table. Fields end at a ``|`` outside double quotes and bind by position. A
field in quotes loses them, and doubled quotes inside become one; quotes in the
midst of a field belong to its text. An empty field is NULL.

``delivered_lines`` gives such lines for files in storage. There a quoted field
may hold line breaks, so a line of the table can be several lines of the file.

Every step is a column expression over all lines at once; the five tables
share one pass. Validation gives each data line the first failing reason
of:

``field_count``  field count differs from the table's column count
``bad_value``    a value does not parse or is out of its type's range
``missing_required``  a NOT NULL column is empty
``too_long``     text longer than its column's limit

A file passes the gate when rejected lines are at most 10% of its data
lines; a failed file writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.schemas import STAR_TABLES, TableSpec

MAX_FIELDS = max(len(s.columns) for s in STAR_TABLES.values())
#: A separator and the field behind it. No part gives back what it has read, so long fields need no stack.
FIELD = r'[|]((?:[^"|]++|"[^"]*+"?+)*+)'
#: A table's file is ``<table>.csv``, or any file in a folder of that name.
TABLE_FILE = r"([^/]+)\.csv(?:/[^/]*)?$"


def table_name() -> Column:
    """The table of a line's file; empty if the file isn't named after one.

    Only the end of the path is searched, as this is done for every line.
    """
    return F.regexp_extract(F.substring_index("FilePath", "/", -2), TABLE_FILE, 1)


def typed_value(raw: Column, type_name: str) -> Column:
    """Parse a text field into ``type_name``; NULL when it does not parse or is out of range."""
    if type_name == "string":
        return raw
    if type_name == "date":
        return F.try_to_date(raw, "yyyy-MM-dd")
    if type_name == "timestamp_ntz":
        return F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return raw.try_cast(type_name)


def delivered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The lines of delimited files as ``FilePath``, ``LineNo`` and ``Line``, with line breaks inside quotes kept.

    Spark reads large files in blocks, and only the quotes before a line tell
    whether it begins inside a quoted field. So each block counts its quotes;
    running sums over a file's blocks then give all their starting states, and
    lines inside quotes are joined to those before them. ``LineNo`` counts the
    file's own lines from 1. A quote without an end takes in the rest of its file.
    """
    read = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("FilePath"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("text"),
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"))
    so_far = Window.partitionBy("FilePath", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    counted = read.withColumns({"own_quotes": F.sum("quotes").over(so_far), "own_line": F.count("*").over(so_far)})
    # Lines that would begin a record if the block did not start inside quotes.
    counted = counted.withColumn("own_even", F.count_if((F.col("own_quotes") - F.col("quotes")) % 2 == 0).over(so_far))
    earlier = Window.partitionBy("FilePath").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    blocks = counted.groupBy("FilePath", "block").agg(
        F.max("own_quotes").alias("quotes"), F.max("own_line").alias("lines"), F.max("own_even").alias("even"))
    blocks = blocks.select("FilePath", "block", "lines", "even", before("quotes").alias("quotes_before"), before("lines").alias("lines_before"))
    begun = F.when(F.col("quotes_before") % 2 == 0, F.col("even")).otherwise(F.col("lines") - F.col("even"))
    starts = blocks.withColumn("begun", begun).select(
        "FilePath", "block", "lines_before", "quotes_before", before("begun").alias("begun_before"))
    own_begun = F.when(F.col("quotes_before") % 2 == 0, F.col("own_even")).otherwise(F.col("own_line") - F.col("own_even"))
    placed = counted.join(starts, ["FilePath", "block"]).select(
        "FilePath", (F.col("lines_before") + F.col("own_line")).alias("LineNo"), "text", (F.col("begun_before") + own_begun).alias("record"),
        ((F.col("quotes_before") + F.col("own_quotes") - F.col("quotes")) % 2 == 1).alias("inside"), (F.col("quotes") % 2 == 1).alias("odd"))
    whole = placed.filter(~F.col("inside") & ~F.col("odd")).select("FilePath", "LineNo", F.col("text").alias("Line"))
    joined = placed.filter(F.col("inside") | F.col("odd")).groupBy("FilePath", "record").agg(
        F.min("LineNo").alias("LineNo"), F.array_sort(F.collect_list(F.struct("LineNo", "text"))).alias("parts"))
    return whole.unionByName(joined.select("FilePath", "LineNo", F.array_join("parts.text", "\n").alias("Line")))


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines (header skipped) with ``TableName``, the raw fields ``_f0..`` and the field count ``_nf``."""
    text = F.regexp_replace(F.col("Line"), "\r$", "")
    # Most lines have no quotes and can be cut at every separator, which is several times faster.
    fields = F.when(text.contains('"'), F.regexp_extract_all(F.concat(F.lit("|"), text), F.lit(FIELD))).otherwise(F.split(text, r"\|"))
    parsed = lines.filter(F.col("LineNo") > 1).select(
        "FilePath",
        "LineNo",
        table_name().alias("TableName"),
        fields.alias("_fields"),
    )
    return parsed.select(
        "FilePath", "LineNo", "TableName", F.size("_fields").alias("_nf"),
        *[_unquoted(F.get("_fields", F.lit(i))).alias(f"_f{i}") for i in range(MAX_FIELDS)])


def _unquoted(field: Column) -> Column:
    """A field's text without the quotes around it; NULL if nothing is left."""
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1), inner).otherwise(field), F.lit(""))


def _reason(spec: TableSpec) -> Column:
    """The first reject reason of a split line of ``spec``'s table, or NULL."""
    bad = F.lit(False)
    missing = F.lit(False)
    too_long = F.lit(False)
    for i, col in enumerate(spec.columns):
        raw = F.col(f"_f{i}")
        bad = bad | (raw.isNotNull() & typed_value(raw, col.type).isNull())
        if col.required:
            missing = missing | raw.isNull()
        if col.max_len is not None:
            too_long = too_long | (F.char_length(raw) > col.max_len)
    return (
        F.when(F.col("_nf") != len(spec.columns), F.lit("field_count"))
        .when(bad, F.lit("bad_value"))
        .when(missing, F.lit("missing_required"))
        .when(F.coalesce(too_long, F.lit(False)), F.lit("too_long"))
    )


def validated_lines(lines: DataFrame, tables: dict[str, TableSpec] = STAR_TABLES) -> DataFrame:
    """Split data lines with a ``Reason`` column (NULL for a line that loads).

    Lines of files whose base name is not a known table get ``unknown_table``.
    """
    split = split_lines(lines)
    reason = F.lit("unknown_table")
    for name, spec in tables.items():
        reason = F.when(F.col("TableName") == name, _reason(spec)).otherwise(reason)
    return split.withColumn("Reason", reason)


def row_validate(lines: DataFrame) -> DataFrame:
    """Every data line of every file with its reject reason, or NULL when it loads."""
    return validated_lines(lines).select("FilePath", "LineNo", "Reason")


def load_reject_gate(validated: DataFrame, max_ratio: float = 0.1) -> DataFrame:
    """Per file: data lines, rejected lines, their ratio and whether the file passes ``max_ratio``."""
    per_file = validated.groupBy("FilePath").agg(
        F.count(F.lit(1)).alias("TotalRows"),
        F.count_if(F.col("Reason").isNotNull()).alias("RejectedRows"),
    )
    ratio = F.when(F.col("TotalRows") == 0, F.lit(0.0)).otherwise(
        F.col("RejectedRows").cast("double") / F.col("TotalRows").cast("double")
    )
    # Compare in decimal so that exactly the limit passes without floating-point error.
    limit = F.lit(str(max_ratio)).cast("decimal(12,9)")
    passed = F.col("RejectedRows").cast("decimal(38,9)") <= limit * F.col("TotalRows").cast("decimal(20,0)")
    return per_file.select("FilePath", "TotalRows", "RejectedRows", ratio.alias("RejectRatio"), passed.alias("Passed"))


def file_gate(lines: DataFrame, max_ratio: float = 0.1) -> DataFrame:
    """``load_reject_gate`` for every file in ``lines``; a file without data lines passes with ratio 0."""
    gate = files_of(lines).select("FilePath").join(load_reject_gate(validated_lines(lines), max_ratio), "FilePath", "left")
    return gate.fillna({"TotalRows": 0, "RejectedRows": 0, "RejectRatio": 0.0, "Passed": True})


def typed_rows(split: DataFrame, spec: TableSpec) -> DataFrame:
    """The split lines of one table as typed columns in table order (unparsable values NULL)."""
    return split.filter(F.col("TableName") == spec.name).select(
        "FilePath", "LineNo",
        *[typed_value(F.col(f"_f{i}"), c.type).alias(c.name) for i, c in enumerate(spec.columns)],
    )


def csv_load(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Every data line of ``spec``'s files as a typed row, binding fields by position; no line is dropped."""
    return typed_rows(split_lines(lines), spec)


def files_of(lines: DataFrame) -> DataFrame:
    """Every distinct file, with its table name and zero counts (files without data lines still report)."""
    return lines.select(
        "FilePath", table_name().alias("TableName")
    ).distinct()


def star_load_status(lines: DataFrame, validated: DataFrame, max_ratio: float = 0.1) -> DataFrame:
    """One status row per file: totals, loaded and rejected lines, ``Success`` or ``Fail``."""
    gate = load_reject_gate(validated, max_ratio)
    status = files_of(lines).join(gate, "FilePath", "left")
    total = F.coalesce(F.col("TotalRows"), F.lit(0).cast("long"))
    rejected = F.coalesce(F.col("RejectedRows"), F.lit(0).cast("long"))
    passed = F.coalesce(F.col("Passed"), F.lit(True))
    return status.select(
        "FilePath", "TableName", total.alias("TotalRows"),
        F.when(passed, total - rejected).otherwise(F.lit(0).cast("long")).alias("LoadedRows"),
        rejected.alias("RejectedRows"),
        F.when(passed, F.lit("Success")).otherwise(F.lit("Fail")).alias("Status"),
    )


def accepted_rows(validated: DataFrame, status: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of ``spec``'s table from passing files, rejected lines left out."""
    passing = status.filter(F.col("Status") == "Success").select("FilePath")
    good = validated.filter(F.col("Reason").isNull()).join(passing, "FilePath", "left_semi")
    return typed_rows(good, spec).select(spec.names)
