"""Reference SQL (DuckDB dialect) for the dimension history operators.

Each constant states, over the stored tables registered as views, what one
operator returns; the tests compare the Spark operators with them.
"""

from __future__ import annotations

# Total orders of dim_customer rows: start, key, then the other columns (ties are planted faults).
_ROW_ORDER = "StartDate NULLS FIRST, CustomerKey NULLS FIRST, CustomerID NULLS FIRST, Nickname NULLS FIRST, Gender NULLS FIRST, BirthYear NULLS FIRST, MembershipLevel NULLS FIRST, City NULLS FIRST, Province NULLS FIRST, EndDate NULLS FIRST, IsCurrent NULLS FIRST, Version NULLS FIRST"
_ROW_ORDER_DESC = "StartDate DESC NULLS LAST, CustomerKey DESC NULLS LAST, CustomerID DESC NULLS LAST, Nickname DESC NULLS LAST, Gender DESC NULLS LAST, BirthYear DESC NULLS LAST, MembershipLevel DESC NULLS LAST, City DESC NULLS LAST, Province DESC NULLS LAST, EndDate DESC NULLS LAST, IsCurrent DESC NULLS LAST, Version DESC NULLS LAST"

_CUSTOMER_DAY_CHANGES = """
day_changes AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID, EffectiveDate
                                     ORDER BY UpdatedAt DESC, UpdateID DESC) AS rn
        FROM member_updates WHERE EffectiveDate IS NOT NULL) t
    WHERE rn = 1
),
periods AS (
    SELECT *, EffectiveDate AS StartDate,
           CAST(LEAD(EffectiveDate) OVER (PARTITION BY CustomerID ORDER BY EffectiveDate) - INTERVAL 1 DAY AS DATE) AS EndDate,
           CAST(ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY EffectiveDate) AS INTEGER) AS Version
    FROM day_changes
)"""

SCD2_PERIODS = "WITH" + _CUSTOMER_DAY_CHANGES + """
SELECT CustomerID, StartDate, EndDate, UpdateID FROM periods"""

SCD2_VERSIONS = "WITH" + _CUSTOMER_DAY_CHANGES + """
SELECT CustomerID, StartDate, EndDate, Version,
       CAST(CASE WHEN EndDate IS NULL THEN 1 ELSE 0 END AS TINYINT) AS IsCurrent
FROM periods"""

SURROGATE_KEYS = "WITH" + _CUSTOMER_DAY_CHANGES + """
SELECT CustomerID, StartDate,
       CAST(ROW_NUMBER() OVER (ORDER BY CustomerID, StartDate) AS BIGINT) AS SurrogateKey
FROM periods"""

CUSTOMER_DIM = "WITH" + _CUSTOMER_DAY_CHANGES + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY p.CustomerID, p.StartDate) AS BIGINT) AS CustomerKey,
       p.CustomerID, f.Nickname, f.Gender, f.BirthYear, p.MembershipLevel, p.City, p.Province,
       p.StartDate, p.EndDate, CAST(CASE WHEN p.EndDate IS NULL THEN 1 ELSE 0 END AS TINYINT) AS IsCurrent,
       p.Version
FROM periods p JOIN periods f ON f.CustomerID = p.CustomerID AND f.Version = 1"""

STORE_DIM = """
WITH day_changes AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY StoreID, EffectiveDate ORDER BY UpdatedAt DESC, UpdateID DESC) AS rn
        FROM store_updates WHERE EffectiveDate IS NOT NULL) t
    WHERE rn = 1
),
periods AS (
    SELECT *, EffectiveDate AS StartDate,
           CAST(LEAD(EffectiveDate) OVER (PARTITION BY StoreID ORDER BY EffectiveDate) - INTERVAL 1 DAY AS DATE) AS EndDate,
           CAST(ROW_NUMBER() OVER (PARTITION BY StoreID ORDER BY EffectiveDate) AS INTEGER) AS Version
    FROM day_changes
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY p.StoreID, p.StartDate) AS BIGINT) AS StoreKey, p.StoreID,
       COALESCE(p.StoreName, CASE WHEN p.Version > 1 THEN f.StoreName || ' - ' || p.City END) AS StoreName,
       p.City, p.Province, p.Address, p.StartDate, p.EndDate,
       CAST(CASE WHEN p.EndDate IS NULL THEN 1 ELSE 0 END AS TINYINT) AS IsCurrent, p.Version
FROM periods p JOIN periods f ON f.StoreID = p.StoreID AND f.Version = 1"""

_VARIANTS = """
sizes AS (SELECT DISTINCT Size, SizeCode, SizeOrder FROM size_prices),
prices AS (SELECT Category, Size, FIRST(BasePrice) AS BasePrice FROM size_prices GROUP BY Category, Size),
variants AS (
    SELECT 'P' || lpad(CAST((m.ProductNo - 1) * 3 + s.SizeOrder AS VARCHAR), 3, '0') || '-' || s.SizeCode AS ProductID,
           m.ProductNo, m.ProductName, m.Category, s.Size, p.BasePrice, m.LaunchDate
    FROM menu_products m CROSS JOIN sizes s
    LEFT JOIN prices p ON p.Category = m.Category AND p.Size = s.Size
)"""

PRODUCT_VARIANTS = "WITH" + _VARIANTS + """
SELECT ProductID, ProductNo, ProductName, Category, Size, BasePrice FROM variants"""

PRODUCT_DIM = "WITH" + _VARIANTS + """,
changes AS (
    SELECT * FROM (
        SELECT u.ProductID, u.EffectiveDate AS StartDate, u.NewPrice AS Price,
               ROW_NUMBER() OVER (PARTITION BY u.ProductID, u.EffectiveDate ORDER BY u.UpdatedAt DESC, u.UpdateID DESC) AS rn
        FROM price_updates u JOIN variants v ON v.ProductID = u.ProductID
        WHERE u.NewPrice IS NOT NULL AND u.EffectiveDate > v.LaunchDate) t
    WHERE rn = 1
),
versions AS (
    SELECT ProductID, LaunchDate AS StartDate, BasePrice AS Price FROM variants
    UNION ALL SELECT ProductID, StartDate, Price FROM changes
),
periods AS (
    SELECT *, CAST(LEAD(StartDate) OVER (PARTITION BY ProductID ORDER BY StartDate) - INTERVAL 1 DAY AS DATE) AS EndDate,
           CAST(ROW_NUMBER() OVER (PARTITION BY ProductID ORDER BY StartDate) AS INTEGER) AS Version
    FROM versions
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY p.ProductID, p.StartDate) AS BIGINT) AS ProductKey, p.ProductID,
       v.ProductName, v.Category, v.Size, CAST(p.Price AS DECIMAL(18,2)) AS Price, p.StartDate, p.EndDate,
       CAST(CASE WHEN p.EndDate IS NULL THEN 1 ELSE 0 END AS TINYINT) AS IsCurrent, p.Version
FROM periods p JOIN variants v ON v.ProductID = p.ProductID"""

SCD2_AUDIT = f"""
WITH r AS (SELECT DISTINCT * FROM dim_customer),
w AS (
    SELECT *, LAG(EndDate) OVER (PARTITION BY CustomerID ORDER BY {_ROW_ORDER}) AS prev_end,
           ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY {_ROW_ORDER}) AS pos
    FROM r
),
issues AS (
    SELECT CustomerID, CustomerKey, 'inverted' AS Issue FROM w WHERE EndDate < StartDate
    UNION ALL SELECT CustomerID, CustomerKey, 'gap' FROM w WHERE pos > 1 AND StartDate > prev_end + INTERVAL 1 DAY
    UNION ALL SELECT CustomerID, CustomerKey, 'overlap' FROM w WHERE pos > 1 AND (prev_end IS NULL OR prev_end >= StartDate)
    UNION ALL SELECT CustomerID, CustomerKey, 'wrong_current' FROM w
        WHERE (EndDate IS NULL) <> COALESCE(IsCurrent = 1, FALSE)
    UNION ALL SELECT CustomerID, CustomerKey, 'wrong_version' FROM w WHERE Version IS DISTINCT FROM pos
    UNION ALL SELECT CustomerID, CustomerKey, 'repeated_key' FROM r
        WHERE CustomerKey IN (SELECT CustomerKey FROM r GROUP BY CustomerKey HAVING COUNT(*) > 1)
)
SELECT DISTINCT CustomerID, CustomerKey, Issue FROM issues"""

CURRENT_DIMENSION = f"""
SELECT CustomerKey, CustomerID, Nickname, Gender, BirthYear, MembershipLevel, City, Province,
       StartDate, EndDate, IsCurrent, Version
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY {_ROW_ORDER_DESC}) AS rn
      FROM (SELECT DISTINCT * FROM dim_customer) d) t
WHERE rn = 1"""

MEMBERSHIP_TRANSITIONS = f"""
WITH w AS (
    SELECT CustomerID, LAG(MembershipLevel) OVER (PARTITION BY CustomerID ORDER BY {_ROW_ORDER}) AS FromLevel,
           MembershipLevel AS ToLevel,
           ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY {_ROW_ORDER}) AS pos
    FROM (SELECT DISTINCT * FROM dim_customer) d
)
SELECT FromLevel, ToLevel, COUNT(*) AS Transitions, COUNT(DISTINCT CustomerID) AS Customers
FROM w WHERE pos > 1 GROUP BY FromLevel, ToLevel"""

PREFIX_COLUMNS = """
SELECT CustomerID AS Customer_CustomerID, Nickname AS Customer_Nickname, Gender AS Customer_Gender,
       BirthYear AS Customer_BirthYear, MembershipLevel AS Customer_MembershipLevel, City AS Customer_City,
       Province AS Customer_Province
FROM dim_customer"""

SCD_SQL: dict[str, str] = {
    "scd2_periods": SCD2_PERIODS,
    "scd2_versions": SCD2_VERSIONS,
    "surrogate_keys": SURROGATE_KEYS,
    "customer_dim": CUSTOMER_DIM,
    "store_dim": STORE_DIM,
    "product_variants": PRODUCT_VARIANTS,
    "product_dim": PRODUCT_DIM,
    "scd2_audit": SCD2_AUDIT,
    "current_dimension": CURRENT_DIMENSION,
    "membership_transitions": MEMBERSHIP_TRANSITIONS,
    "prefix_columns": PREFIX_COLUMNS,
}
