"""Typed specifications of the star and mart tables.

A ``TableSpec`` lists a table's columns in file order with their Spark SQL
type, whether the column is required (NOT NULL) and, for text, its length
limit. Loaders bind delimited fields to these columns by position, the
validator checks them, and ``table_create`` issues DDL from them.

Money is ``decimal(18,2)`` so that sums are exact and do not depend on row
order; sale times are ``timestamp_ntz`` (local time without zone).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    required: bool = False
    max_len: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: str

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)

    def struct(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl())


def _scd2() -> tuple[Column, ...]:
    return (
        Column("StartDate", "date"),
        Column("EndDate", "date"),
        Column("IsCurrent", "tinyint"),
        Column("Version", "int"),
    )


FACT_SALES = TableSpec(
    "fact_sales",
    (
        Column("SalesID", "bigint", True),
        Column("DateKey", "int", True),
        Column("CustomerKey", "bigint", True),
        Column("ProductKey", "bigint", True),
        Column("StoreKey", "bigint", True),
        Column("Quantity", "int", True),
        Column("UnitPrice", "decimal(18,2)", True),
        Column("DiscountAmount", "decimal(18,2)"),
        Column("TotalAmount", "decimal(18,2)", True),
        Column("PaymentMethod", "string", max_len=100),
        Column("OrderChannel", "string", max_len=100),
        Column("OrderStatus", "string", max_len=100),
        Column("TransactionTime", "timestamp_ntz"),
    ),
    key="SalesID",
)

DIM_DATE = TableSpec(
    "dim_date",
    (
        Column("DateKey", "int", True),
        Column("FullDate", "date"),
        Column("Day", "tinyint"),
        Column("DayOfWeek", "string", max_len=50),
        Column("WeekOfYear", "tinyint"),
        Column("Month", "string", max_len=50),
        Column("Year", "smallint"),
        Column("Quarter", "string", max_len=10),
        Column("IsWeekend", "string", max_len=10),
    ),
    key="DateKey",
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (
        Column("CustomerKey", "bigint", True),
        Column("CustomerID", "string", max_len=100),
        Column("Nickname", "string", max_len=100),
        Column("Gender", "string", max_len=50),
        Column("BirthYear", "smallint"),
        Column("MembershipLevel", "string", max_len=100),
        Column("City", "string", max_len=255),
        Column("Province", "string", max_len=255),
    )
    + _scd2(),
    key="CustomerKey",
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    (
        Column("ProductKey", "bigint", True),
        Column("ProductID", "string", max_len=100),
        Column("ProductName", "string", max_len=255),
        Column("Category", "string", max_len=255),
        Column("Size", "string", max_len=50),
        Column("Price", "decimal(18,2)"),
    )
    + _scd2(),
    key="ProductKey",
)

DIM_STORE = TableSpec(
    "dim_store",
    (
        Column("StoreKey", "bigint", True),
        Column("StoreID", "string", max_len=100),
        Column("StoreName", "string", max_len=255),
        Column("City", "string", max_len=255),
        Column("Province", "string", max_len=255),
        Column("Address", "string", max_len=255),
    )
    + _scd2(),
    key="StoreKey",
)

STAR_TABLES: dict[str, TableSpec] = {
    spec.name: spec for spec in (FACT_SALES, DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE)
}

# Descriptive columns each dimension contributes to the mart, in mart order,
# with the prefix they take there. Keys and version bookkeeping stay behind.
MART_SIDES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("Date", "DateKey", ("FullDate", "Day", "DayOfWeek", "WeekOfYear", "Month", "Year", "Quarter", "IsWeekend")),
    ("Customer", "CustomerKey", ("CustomerID", "Nickname", "Gender", "BirthYear", "MembershipLevel", "City", "Province")),
    ("Product", "ProductKey", ("ProductID", "ProductName", "Category", "Size", "Price")),
    ("Store", "StoreKey", ("StoreID", "StoreName", "City", "Province", "Address")),
)

MART_COLUMNS: list[str] = [f"Sales_{c}" for c in FACT_SALES.names] + [
    f"{prefix}_{c}" for prefix, _, cols in MART_SIDES for c in cols
]


def _mart_spec() -> TableSpec:
    types = {c.name: c.type for c in FACT_SALES.columns}
    cols = [Column(f"Sales_{c.name}", c.type) for c in FACT_SALES.columns]
    dims = {"Date": DIM_DATE, "Customer": DIM_CUSTOMER, "Product": DIM_PRODUCT, "Store": DIM_STORE}
    for prefix, _, names in MART_SIDES:
        types = {c.name: c.type for c in dims[prefix].columns}
        cols += [Column(f"{prefix}_{n}", types[n]) for n in names]
    return TableSpec("dm_sales", tuple(cols), key="Sales_SalesID")


DM_SALES = _mart_spec()
