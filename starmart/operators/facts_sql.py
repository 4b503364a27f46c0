"""Reference SQL (DuckDB dialect) for the fact-side operators.

The as-of lookups here join every valid version and keep the earliest
start, then the smallest key, per line: the plain statement of the rule
that ``asof.winning_periods`` implements without the second grouping.
"""

from __future__ import annotations

_DEDUP = """
lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY ReceiptID, LineNo ORDER BY ReceivedAt, ReceiptID, LineNo, StoreID NULLS LAST, CustomerID NULLS LAST,
                 ProductID NULLS LAST, TransactionTime NULLS LAST, Quantity NULLS LAST, DiscountAmount NULLS LAST,
                 PaymentMethod NULLS LAST, OrderChannel NULLS LAST, OrderStatus NULLS LAST) AS rn
        FROM pos_transactions) t
    WHERE rn = 1
)"""


def _asof(alias: str, dim: str, bk: str, key: str, extra: str = "") -> str:
    return f"""
{alias} AS (
    SELECT ReceiptID, LineNo, {key}{extra} FROM (
        SELECT l.ReceiptID, l.LineNo, d.{key}{extra.replace(', ', ', d.')},
               ROW_NUMBER() OVER (PARTITION BY l.ReceiptID, l.LineNo ORDER BY d.StartDate, d.{key}) AS rn
        FROM lines l JOIN {dim} d ON d.{bk} = l.{bk}
         AND d.StartDate <= CAST(l.TransactionTime AS DATE)
         AND (d.EndDate IS NULL OR CAST(l.TransactionTime AS DATE) <= d.EndDate)) t
    WHERE rn = 1
)"""


_RESOLVED = "WITH" + _DEDUP + "," + _asof("c", "dim_customer", "CustomerID", "CustomerKey") + "," + _asof(
    "s", "dim_store", "StoreID", "StoreKey") + "," + _asof("p", "dim_product", "ProductID", "ProductKey", ", Price") + """,
resolved AS (
    SELECT l.*, c.CustomerKey, s.StoreKey, CASE WHEN p.Price IS NOT NULL THEN p.ProductKey END AS ProductKey, p.Price
    FROM lines l
    LEFT JOIN c ON c.ReceiptID = l.ReceiptID AND c.LineNo = l.LineNo
    LEFT JOIN s ON s.ReceiptID = l.ReceiptID AND s.LineNo = l.LineNo
    LEFT JOIN p ON p.ReceiptID = l.ReceiptID AND p.LineNo = l.LineNo
)
"""

FACT_BUILD = _RESOLVED + """
SELECT CAST(ReceiptID * 100 + LineNo AS BIGINT) AS SalesID,
       CAST(strftime(TransactionTime, '%Y%m%d') AS INTEGER) AS DateKey,
       CustomerKey, ProductKey, StoreKey, Quantity, CAST(Price AS DECIMAL(18,2)) AS UnitPrice, DiscountAmount,
       CAST(GREATEST(Quantity * Price - COALESCE(DiscountAmount, 0), 0) AS DECIMAL(18,2)) AS TotalAmount,
       PaymentMethod, OrderChannel, OrderStatus, TransactionTime
FROM resolved
WHERE TransactionTime IS NOT NULL AND CustomerKey IS NOT NULL AND StoreKey IS NOT NULL AND ProductKey IS NOT NULL"""

UNRESOLVED_SALES = _RESOLVED + """
SELECT ReceiptID, LineNo,
       incomplete OR CustomerKey IS NULL AS MissingCustomer,
       incomplete OR StoreKey IS NULL AS MissingStore,
       incomplete OR ProductKey IS NULL AS MissingProduct
FROM (SELECT *, TransactionTime IS NULL OR CustomerID IS NULL OR StoreID IS NULL OR ProductID IS NULL AS incomplete FROM resolved)
WHERE TransactionTime IS NULL OR CustomerKey IS NULL OR StoreKey IS NULL OR ProductKey IS NULL"""

SCD2_ASOF_JOIN = """
WITH lines AS (SELECT ROW_NUMBER() OVER () AS rid, ReceiptID, LineNo, CustomerID,
                      CAST(TransactionTime AS DATE) AS SaleDate FROM pos_transactions),
m AS (
    SELECT rid, CustomerKey FROM (
        SELECT l.rid, d.CustomerKey,
               ROW_NUMBER() OVER (PARTITION BY l.rid ORDER BY d.StartDate, d.CustomerKey) AS rn
        FROM lines l JOIN dim_customer d ON d.CustomerID = l.CustomerID AND d.StartDate <= l.SaleDate
         AND (d.EndDate IS NULL OR l.SaleDate <= d.EndDate)) t
    WHERE rn = 1
)
SELECT l.ReceiptID, l.LineNo, l.CustomerID, l.SaleDate, m.CustomerKey
FROM lines l LEFT JOIN m ON m.rid = l.rid"""

POS_DEDUP = "WITH" + _DEDUP + "\nSELECT * FROM lines"

SALE_PRICING = """
SELECT SalesID, Quantity, UnitPrice, DiscountAmount,
       CAST(CASE WHEN Quantity IS NULL OR UnitPrice IS NULL THEN NULL
                 ELSE GREATEST(Quantity * UnitPrice - COALESCE(DiscountAmount, 0), 0) END AS DECIMAL(18,2)) AS TotalAmount
FROM fact_sales"""

LATE_SALES = """
SELECT ReceiptID, LineNo, TransactionTime, ReceivedAt,
       CAST(floor((epoch_us(ReceivedAt) - epoch_us(TransactionTime)) / 1000000) AS BIGINT) AS DelaySeconds
FROM pos_transactions
WHERE TransactionTime IS NOT NULL AND epoch_us(ReceivedAt) - epoch_us(TransactionTime) > CAST(7200000000 AS BIGINT)"""


def _audit(name: str, dim: str, key: str) -> str:
    return f"""
SELECT '{name}' AS Dimension, COUNT(*) AS FactRows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{key})) AS MissingKey,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{key})
           AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{key}
               AND d.StartDate <= try_strptime(CAST(f.DateKey AS VARCHAR), '%Y%m%d')
               AND (d.EndDate IS NULL OR try_strptime(CAST(f.DateKey AS VARCHAR), '%Y%m%d') <= d.EndDate))) AS NotValidOnDate
FROM fact_sales f"""


FACT_KEY_AUDIT = (
    _audit("customer", "dim_customer", "CustomerKey")
    + "\nUNION ALL" + _audit("product", "dim_product", "ProductKey")
    + "\nUNION ALL" + _audit("store", "dim_store", "StoreKey")
)

PRODUCT_PAIRS = "WITH" + _DEDUP + """,
items AS (SELECT DISTINCT ReceiptID, ProductID FROM lines WHERE Quantity >= 1 AND ProductID IS NOT NULL),
total AS (SELECT CAST(COUNT(DISTINCT ReceiptID) AS DOUBLE) AS n FROM items),
single AS (SELECT ProductID, COUNT(*) AS k FROM items GROUP BY ProductID),
pairs AS (SELECT a.ProductID AS ProductA, b.ProductID AS ProductB, COUNT(*) AS Baskets
          FROM items a JOIN items b ON a.ReceiptID = b.ReceiptID AND a.ProductID < b.ProductID GROUP BY ALL)
SELECT ProductA, ProductB, Baskets, Baskets / n AS Support, Baskets / CAST(a.k AS DOUBLE) AS ConfidenceAB,
       Baskets / CAST(b.k AS DOUBLE) AS ConfidenceBA, Baskets / n / ((a.k / n) * (b.k / n)) AS Lift
FROM pairs JOIN single a ON a.ProductID = ProductA JOIN single b ON b.ProductID = ProductB, total"""


def _mended(alias: str, dim: str, bk: str, key: str) -> str:
    return f"""
{alias}_starts AS (
    SELECT {bk} AS id, StartDate, MAX({key}) AS new_key FROM {dim} WHERE {bk} IS NOT NULL AND StartDate IS NOT NULL GROUP BY ALL
),
{alias}_periods AS (
    SELECT *, LEAD(StartDate) OVER (PARTITION BY id ORDER BY StartDate) AS next_start FROM {alias}_starts
),
{alias}_owners AS (
    SELECT {key} AS old_key, MIN({bk}) AS id FROM {dim} WHERE {bk} IS NOT NULL AND StartDate IS NOT NULL GROUP BY ALL
),
{alias} AS (
    SELECT o.old_key, p.* FROM {alias}_owners o JOIN {alias}_periods p ON p.id = o.id
)"""


def _covers(alias: str, key: str) -> str:
    return f"""
LEFT JOIN {alias} ON {alias}.old_key = f.{key} AND {alias}.StartDate <= f.day AND ({alias}.next_start IS NULL OR f.day < {alias}.next_start)"""


STAR_REPAIR = "WITH" + ",".join([
    _mended("c", "dim_customer", "CustomerID", "CustomerKey"), _mended("p", "dim_product", "ProductID", "ProductKey"),
    _mended("s", "dim_store", "StoreID", "StoreKey")]) + """,
f AS (SELECT *, CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM fact_sales)
SELECT SalesID, DateKey, COALESCE(c.new_key, f.CustomerKey) AS CustomerKey, COALESCE(p.new_key, f.ProductKey) AS ProductKey,
       COALESCE(s.new_key, f.StoreKey) AS StoreKey, Quantity, UnitPrice, DiscountAmount, TotalAmount,
       PaymentMethod, OrderChannel, OrderStatus, TransactionTime
FROM f""" + _covers("c", "CustomerKey") + _covers("p", "ProductKey") + _covers("s", "StoreKey")

FACTS_SQL: dict[str, str] = {
    "fact_build": FACT_BUILD,
    "unresolved_sales": UNRESOLVED_SALES,
    "scd2_asof_join": SCD2_ASOF_JOIN,
    "pos_dedup": POS_DEDUP,
    "sale_pricing": SALE_PRICING,
    "late_sales": LATE_SALES,
    "fact_key_audit": FACT_KEY_AUDIT,
    "product_pairs": PRODUCT_PAIRS,
}

_MENDED = "WITH pos_transactions AS (WITH" + _DEDUP.replace("FROM pos_transactions", "FROM main.pos_transactions") + """
    SELECT * REPLACE (upper(trim(StoreID)) AS StoreID, upper(trim(ProductID)) AS ProductID,
                      upper(trim(COALESCE(CustomerID, 'C000000000'))) AS CustomerID) FROM lines),
dim_customer AS (SELECT * REPLACE (upper(trim(CustomerID)) AS CustomerID) FROM main.dim_customer),
dim_store AS (SELECT * REPLACE (upper(trim(StoreID)) AS StoreID) FROM main.dim_store),
dim_product AS (SELECT * REPLACE (upper(trim(ProductID)) AS ProductID) FROM main.dim_product),"""

SALES_RECOVERY = "SELECT * FROM (" + _MENDED + FACT_BUILD.removeprefix("WITH") + ")\nWHERE SalesID NOT IN (SELECT SalesID FROM (" + FACT_BUILD + "))"
