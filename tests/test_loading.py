"""Delimited loading, validation, the reject gate, export and catalog tables."""

from __future__ import annotations

import csv
import io
import re
import time

import pytest
from pyspark.sql import functions as F

from starmart.plans import load_jobs
from starmart.schemas import DIM_STORE, FACT_SALES, Column, TableSpec
from starmart.session import shared_path
from starmart.sources import delimited, sinks
from starmart.sources.tables import read_table

HEADER = "SalesID|DateKey|CustomerKey|ProductKey|StoreKey|Quantity|UnitPrice|DiscountAmount|TotalAmount|PaymentMethod|OrderChannel|OrderStatus|TransactionTime"
GOOD = "1|20240102|5|6|7|1|16000|0|16000|Cash|Dine-in|Completed|2024-01-02 13:23:42"


def _lines(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "FilePath string, LineNo long, Line string")


def test_each_fault_gets_its_reason(spark):
    # Invented lines of a fact file, one fault each.
    lines = [HEADER, GOOD, "1|2|3", GOOD + "|extra", "x|20240102|5|6|7|1|16000|0|16000|Cash|Dine-in|Completed|",
             "1|20241302|5|6|7|1|16000|0|16000|Cash|Dine-in|Completed|2024-13-02 10:00:00",
             "|20240102|5|6|7|1|16000|0|16000|Cash|Dine-in|Completed|", "1|20240102|5|6|7|1|16000|0|16000|" + "x" * 101 + "|||",
             "", GOOD + "\r", '1|20240102|5|6|7|1|16000|0|16000|"Ca|sh"|"Dine ""in"""||']
    got = {r["LineNo"]: r["Reason"] for r in delimited.row_validate(_lines(spark, {"d/fact_sales.csv": lines})).collect()}
    assert got == {2: None, 3: "field_count", 4: "field_count", 5: "bad_value", 6: "bad_value",
                   7: "missing_required", 8: "too_long", 9: "field_count", 10: None, 11: None}
    typed = delimited.csv_load(_lines(spark, {"d/fact_sales.csv": lines}), FACT_SALES)
    row = typed.filter(F.col("LineNo") == 11).collect()[0]
    assert (row["PaymentMethod"], row["OrderChannel"], row["OrderStatus"]) == ("Ca|sh", 'Dine "in"', None)
    assert typed.filter(F.col("LineNo") == 6).collect()[0]["TransactionTime"] is None
    assert typed.count() == len(lines) - 1


def test_small_integer_range_and_store_header(spark):
    store = ["StoreKey|StoreID|StoreName|City|Province|Street|StartDate|EndDate|IsCurrent|Version",
             "1|S1|A|B|C|D|2024-01-01||1|1", "2|S1|A|B|C|D|2024-01-01||300|1"]
    got = {r["LineNo"]: r["Reason"] for r in delimited.row_validate(_lines(spark, {"d/dim_store.csv": store})).collect()}
    assert got == {2: None, 3: "bad_value"}


def test_gate_limit_is_inclusive(spark):
    ten_one_bad = [HEADER] + [GOOD] * 9 + ["bad"]
    ten_two_bad = [HEADER] + [GOOD] * 8 + ["bad", "bad"]
    lines = _lines(spark, {"a/fact_sales.csv": ten_one_bad, "b/fact_sales.csv": ten_two_bad, "c/fact_sales.csv": [HEADER]})
    target = shared_path(spark, "test_star_load", unique=True)
    status = {r["FilePath"]: (r["TotalRows"], r["LoadedRows"], r["Status"]) for r in load_jobs.load_star_tables(lines, target).collect()}
    assert status == {"a/fact_sales.csv": (10, 9, "Success"), "b/fact_sales.csv": (10, 0, "Fail"),
                      "c/fact_sales.csv": (0, 0, "Success")}
    assert spark.read.parquet(f"{target}/fact_sales").count() == 9


def test_export_is_minimally_quoted_crlf_text(spark, odd):
    dim = read_table(spark, odd, "dim_store")
    path = shared_path(spark, "test_export", unique=True)
    sinks.csv_export(dim, path, DIM_STORE.names, ["StoreKey", "StartDate"])
    got = [r["Line"] for r in sinks.exported_lines(spark, path).orderBy("LineNo").collect()]
    buf = io.StringIO()
    writer = csv.writer(buf, delimiter="|", quotechar='"', quoting=csv.QUOTE_MINIMAL, lineterminator="\r\n")
    writer.writerow(DIM_STORE.names)
    for r in dim.orderBy("StoreKey", "StartDate").collect():
        writer.writerow(["" if v is None else (v.isoformat() if hasattr(v, "isoformat") else v) for v in r])
    assert got == buf.getvalue().split("\r\n")[:-1]


def test_long_paths_cost_lines_nothing(spark):
    path = "/".join(["x" * 20000] * 3)
    begun = time.monotonic()
    names = delimited.split_lines(_lines(spark, {f"{path}/fact_sales.csv/part-0": ["", *[GOOD] * 100], f"{path}/notes/today.txt": ["", GOOD]}))
    assert sorted(map(tuple, names.groupBy("TableName").count().collect())) == [("", 1), ("fact_sales", 100)]
    assert time.monotonic() - begun < 20


def test_table_append_keeps_every_row_twice(spark, small):
    from starmart.plans.reporting import mart

    appended = load_jobs.table_append(spark, small)
    once = mart(spark, small)
    assert appended.count() == 2 * once.count()
    assert appended.exceptAll(once.unionAll(once)).count() == 0


def test_views_are_published(spark, small):
    counts = {r[0]: r[1] for r in load_jobs.view_publish(spark, small).collect()}
    assert len(counts) == 24
    assert counts["view_top_customers"] > 0
    assert spark.sql("SELECT COUNT(*) FROM view_revenue_category").collect()[0][0] == counts["view_revenue_category"]


def test_a_long_quoted_field_is_too_long_and_a_header_alone_passes(spark):
    long_name = '"' + "x" * 100_000 + '"'
    rows = [("a/dim_store.csv", 1, "header"), ("b/dim_store.csv", 1, "header"),
            ("a/dim_store.csv", 2, f"1|S000001|{long_name}|City|Province|Street|2024-01-01||1|1")]
    lines = spark.createDataFrame(rows, "FilePath string, LineNo long, Line string")
    assert [r.Reason for r in delimited.row_validate(lines).collect()] == ["too_long"]
    gate = {r.FilePath: tuple(r)[1:] for r in delimited.file_gate(lines).collect()}
    assert gate == {"a/dim_store.csv": (1, 1, 1.0, False), "b/dim_store.csv": (0, 0, 0.0, True)}


def test_quotes_in_the_midst_of_a_field_belong_to_it(spark):
    # Made-up lines of a store file with quotes in many places.
    lines = ["header", 'a|N "x|y" z|"b""c|d"|""|"open|e', '"' * 20_000 + "|b", "|" * 3, ""]
    rows = delimited.split_lines(_lines(spark, {"d/dim_store.csv": lines})).orderBy("LineNo").collect()
    assert [row["_nf"] for row in rows] == [5, 2, 4, 1]
    assert [rows[0][f"_f{i}"] for i in range(5)] == ["a", 'N "x|y" z', 'b"c|d', None, '"open|e']
    assert (rows[1]["_f0"], rows[1]["_f1"]) == ('"' * 9_999, "b")


@pytest.mark.parametrize("block_bytes", [7, 64, 100_000])
def test_files_are_read_in_blocks_whatever_their_fields_hold(spark, block_bytes):
    # Made-up texts that look like parts of a file.
    texts = ["a\nb", 'c"\n"d|', "\r\n\r\n", " e ", "é\n" * 9, '"', "plain", "\n|\n", None, "f\r"] * 5
    table = TableSpec("notes", (Column("id", "int"), Column("text", "string"), Column("more", "string")), "id")
    source = spark.createDataFrame([(i, text, text) for i, text in enumerate(texts)], table.struct())
    path = shared_path(spark, "test-files", unique=True) + "/notes.csv"
    sinks.files_export(source.repartition(3), path, table.names)
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        lines = delimited.delivered_lines(spark, path).collect()
        loaded = delimited.csv_load(delimited.delivered_lines(spark, path), table).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.id, r.text, r.more) for r in loaded) == [(i, text, text) for i, text in enumerate(texts)]
    for file in {line.FilePath for line in lines}:
        content = spark.read.format("binaryFile").load(file).first().content.decode()
        numbers = sorted((line.LineNo, line.Line) for line in lines if line.FilePath == file)
        assert [text for _, text in numbers] == re.findall(r'(?:[^"\n]|"[^"]*")+', content)
        assert all(content.split("\n")[n - 1] == text.split("\n")[0] for n, text in numbers)


def test_the_star_arrives_whole(spark, odd):
    arrived = load_jobs.star_transfer(spark, odd)
    for spec in (FACT_SALES, DIM_STORE):
        values = [F.nullif(sinks.plain_text(F.col(c.name), c.type), F.lit("")) for c in spec.columns]
        sent = read_table(spark, odd, spec.name).select(F.array(*values))
        rows = arrived.filter(F.col("TableName") == spec.name).select("Fields")
        assert sent.count() == rows.count() and sent.exceptAll(rows).count() == 0


def test_created_tables_hold_the_star(spark, small):
    counts = {(r.Database, r.TableName): r.RowCount for r in load_jobs.table_create(spark, small).collect()}
    assert counts.pop(("star", "dim_date")) == 29_585 and counts.pop(("datamart", "dm_sales")) == 0
    for (database, name), n in counts.items():
        source = read_table(spark, small, name)
        assert source.count() == n and spark.table(f"`{database}`.`{name}`").exceptAll(source).count() == 0


def test_export_keeps_line_feeds_quotes_and_separators(spark):
    values = ["a\nb", "c|d", 'e"f', " g ", "", None, "é\rh"]
    path = shared_path(spark, "test_export", unique=True)
    df = spark.createDataFrame(list(enumerate(values)), "id int, name string").repartition(5)
    sinks.csv_export(df, path, ["id", "name"], ["id"])
    files = spark.read.format("binaryFile").load(path).select("content").collect()
    assert len(files) == 1
    text = files[0].content.decode()
    assert list(csv.reader(io.StringIO(text, newline=""), delimiter="|")) == [["id", "name"]] + [[str(i), v or ""] for i, v in enumerate(values)]


def test_the_second_append_reads_the_stored_mart(spark, small, monkeypatch):
    sources, append = [], sinks.table_append
    monkeypatch.setattr(sinks, "table_append", lambda rows, table: (sources.append(str(rows.inputFiles())), append(rows, table)))
    load_jobs.table_append(spark, small)
    assert ["dim_customer" in files for files in sources] == [True, False]
