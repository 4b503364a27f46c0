"""Reference SQL (DuckDB dialect) for the mart, its reports and KPIs.

Each constant is an independent statement of what a report returns, over
the star tables registered as views named ``fact_sales``, ``dim_customer``,
``dim_product`` and ``dim_store``. The tests run them in DuckDB and compare
with the Spark operators. The calendar is generated in SQL with the same
rules (Sunday-first week numbers as ``%U``).
"""

from __future__ import annotations

CALENDAR_SQL = """
calendar AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateKey,
           CAST(d AS DATE) AS FullDate,
           CAST(day(d) AS TINYINT) AS Day,
           strftime(d, '%A') AS DayOfWeek,
           CAST(CAST(strftime(d, '%U') AS INTEGER) AS TINYINT) AS WeekOfYear,
           strftime(d, '%B') AS Month,
           CAST(year(d) AS SMALLINT) AS Year,
           'Q' || CAST(quarter(d) AS VARCHAR) AS Quarter,
           CASE WHEN dayofweek(d) IN (0, 6) THEN 'Yes' ELSE 'No' END AS IsWeekend
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2100-12-31', INTERVAL 1 DAY) AS t(d)
)"""

SALES_MART_SQL = """
mart AS (
    SELECT f.SalesID AS Sales_SalesID, f.DateKey AS Sales_DateKey, f.CustomerKey AS Sales_CustomerKey,
           f.ProductKey AS Sales_ProductKey, f.StoreKey AS Sales_StoreKey, f.Quantity AS Sales_Quantity,
           f.UnitPrice AS Sales_UnitPrice, f.DiscountAmount AS Sales_DiscountAmount,
           f.TotalAmount AS Sales_TotalAmount, f.PaymentMethod AS Sales_PaymentMethod,
           f.OrderChannel AS Sales_OrderChannel, f.OrderStatus AS Sales_OrderStatus,
           f.TransactionTime AS Sales_TransactionTime,
           d.FullDate AS Date_FullDate, d.Day AS Date_Day, d.DayOfWeek AS Date_DayOfWeek,
           d.WeekOfYear AS Date_WeekOfYear, d.Month AS Date_Month, d.Year AS Date_Year,
           d.Quarter AS Date_Quarter, d.IsWeekend AS Date_IsWeekend,
           c.CustomerID AS Customer_CustomerID, c.Nickname AS Customer_Nickname, c.Gender AS Customer_Gender,
           c.BirthYear AS Customer_BirthYear, c.MembershipLevel AS Customer_MembershipLevel,
           c.City AS Customer_City, c.Province AS Customer_Province,
           p.ProductID AS Product_ProductID, p.ProductName AS Product_ProductName,
           p.Category AS Product_Category, p.Size AS Product_Size, p.Price AS Product_Price,
           s.StoreID AS Store_StoreID, s.StoreName AS Store_StoreName, s.City AS Store_City,
           s.Province AS Store_Province, s.Address AS Store_Address
    FROM fact_sales f
    LEFT JOIN calendar d ON f.DateKey = d.DateKey
    LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
    LEFT JOIN dim_product p ON f.ProductKey = p.ProductKey
    LEFT JOIN dim_store s ON f.StoreKey = s.StoreKey
)"""

_WITH = "WITH" + CALENDAR_SQL + "," + SALES_MART_SQL + "\n"


def _over_mart(body: str) -> str:
    return _WITH + body.strip() + "\n"


SALES_MART = _over_mart("SELECT * FROM mart")

TOP_CUSTOMERS = _over_mart("""
SELECT Customer_CustomerID, Customer_Nickname, SUM(Sales_TotalAmount) AS TotalRevenue,
       COUNT(Sales_SalesID) AS TotalOrders
FROM mart GROUP BY Customer_CustomerID, Customer_Nickname ORDER BY TotalRevenue DESC""")

AVG_ORDER_VALUE = _over_mart("""
SELECT Customer_CustomerID, Customer_Nickname,
       CAST(SUM(Sales_TotalAmount) AS DOUBLE) / NULLIF(COUNT(Sales_SalesID), 0) AS AvgOrderValue,
       COUNT(Sales_SalesID) AS TotalOrders
FROM mart GROUP BY Customer_CustomerID, Customer_Nickname""")

CUSTOMER_GENDER = _over_mart("""
SELECT Customer_Gender, COUNT(DISTINCT Customer_CustomerID) AS TotalCustomers, SUM(Sales_TotalAmount) AS TotalRevenue
FROM mart GROUP BY Customer_Gender""")

MEMBERSHIP_REVENUE = _over_mart("""
SELECT Customer_MembershipLevel, COUNT(DISTINCT Customer_CustomerID) AS TotalCustomers,
       SUM(Sales_TotalAmount) AS TotalRevenue
FROM mart GROUP BY Customer_MembershipLevel""")

CUSTOMER_LTV = _over_mart("""
SELECT Customer_CustomerID, Customer_Nickname, SUM(Sales_TotalAmount) AS LifetimeRevenue,
       COUNT(Sales_SalesID) AS TotalOrders
FROM mart GROUP BY Customer_CustomerID, Customer_Nickname""")

REPEAT_PURCHASE = _over_mart("""
SELECT Customer_CustomerID, Customer_Nickname, COUNT(Sales_SalesID) AS TotalOrders,
       COUNT(DISTINCT Date_FullDate) AS ActiveDays
FROM mart GROUP BY Customer_CustomerID, Customer_Nickname""")

HIGH_VALUE_CUSTOMERS = _over_mart("""
SELECT Customer_CustomerID, Customer_Nickname, SUM(Sales_TotalAmount) AS TotalRevenue
FROM mart GROUP BY Customer_CustomerID, Customer_Nickname HAVING SUM(Sales_TotalAmount) > 100000""")

NEW_VS_RETURNING = _over_mart("""
SELECT CASE WHEN first_day = last_day THEN 'New' ELSE 'Returning' END AS CustomerType,
       COUNT(Customer_CustomerID) AS CustomerCount, SUM(rev) AS TotalRevenue
FROM (SELECT Customer_CustomerID, MIN(Date_FullDate) AS first_day, MAX(Date_FullDate) AS last_day,
             SUM(Sales_TotalAmount) AS rev
      FROM mart GROUP BY Customer_CustomerID) t
GROUP BY 1""")

CUSTOMER_COHORTS = _over_mart("""
SELECT CohortMonth, CAST(date_diff('month', CohortMonth, Date_FullDate) AS INTEGER) AS MonthsSince, ANY_VALUE(CohortSize) AS CohortSize,
       COUNT(DISTINCT Customer_CustomerID) AS ActiveCustomers,
       100.0 * COUNT(DISTINCT Customer_CustomerID) / ANY_VALUE(CohortSize) AS RetentionPct, SUM(Sales_TotalAmount) AS Revenue
FROM (SELECT *, COUNT(DISTINCT Customer_CustomerID) OVER (PARTITION BY CohortMonth) AS CohortSize
      FROM (SELECT *, CAST(date_trunc('month', MIN(Date_FullDate) OVER (PARTITION BY Customer_CustomerID)) AS DATE) AS CohortMonth
            FROM mart WHERE Customer_CustomerID IS NOT NULL AND Date_FullDate IS NOT NULL) m) t
GROUP BY 1, 2""")

MONTHLY_REPEAT_ORDERS = _over_mart("""
SELECT Date_Year, Date_Month, Customer_CustomerID, COUNT(Sales_SalesID) AS OrdersThisMonth
FROM mart GROUP BY Date_Year, Date_Month, Customer_CustomerID HAVING COUNT(Sales_SalesID) > 1""")

TOP_PRODUCTS = _over_mart("""
SELECT Product_ProductID, Product_ProductName, SUM(Sales_TotalAmount) AS TotalRevenue, COUNT(Sales_SalesID) AS TotalOrders
FROM mart GROUP BY Product_ProductID, Product_ProductName""")

REVENUE_CATEGORY = _over_mart("""
SELECT Product_Category, SUM(Sales_TotalAmount) AS TotalRevenue, COUNT(Sales_SalesID) AS TotalOrders
FROM mart GROUP BY Product_Category""")

PRODUCT_SIZE = _over_mart("""
SELECT Product_Size, SUM(Sales_TotalAmount) AS TotalRevenue, COUNT(Sales_SalesID) AS TotalOrders
FROM mart GROUP BY Product_Size""")

TOP_PRODUCT_STORE = _over_mart("""
SELECT Store_StoreID, Store_StoreName, Product_ProductID, Product_ProductName, SUM(Sales_TotalAmount) AS TotalRevenue
FROM mart GROUP BY Store_StoreID, Store_StoreName, Product_ProductID, Product_ProductName
ORDER BY Store_StoreID NULLS FIRST, TotalRevenue DESC""")

CATEGORY_TRENDS = _over_mart("""
SELECT Product_Category, Date_Year, Date_Month, SUM(Sales_TotalAmount) AS TotalRevenue
FROM mart GROUP BY Product_Category, Date_Year, Date_Month
ORDER BY Product_Category NULLS FIRST, Date_Year NULLS FIRST, Date_Month NULLS FIRST""")

REVENUE_STORE = _over_mart("""
SELECT Store_StoreID, Store_StoreName, SUM(Sales_TotalAmount) AS TotalRevenue, COUNT(Sales_SalesID) AS TotalOrders
FROM mart GROUP BY Store_StoreID, Store_StoreName""")

STORE_CUSTOMERS = _over_mart("""
SELECT Store_StoreID, Store_StoreName, COUNT(DISTINCT Customer_CustomerID) AS UniqueCustomers
FROM mart GROUP BY Store_StoreID, Store_StoreName""")

STORE_PERFORMANCE = _over_mart("""
SELECT Store_StoreID, Store_StoreName, Date_Year, Date_Month, SUM(Sales_TotalAmount) AS TotalRevenue,
       COUNT(Sales_SalesID) AS TotalOrders
FROM mart GROUP BY Store_StoreID, Store_StoreName, Date_Year, Date_Month""")

REVENUE_TIME = _over_mart("""
SELECT Date_Year, Date_Month, SUM(Sales_TotalAmount) AS TotalRevenue, COUNT(Sales_SalesID) AS TotalOrders
FROM mart GROUP BY Date_Year, Date_Month ORDER BY Date_Year NULLS FIRST, Date_Month NULLS FIRST""")

ORDERS_WEEKDAY = _over_mart("""
SELECT Date_DayOfWeek, COUNT(Sales_SalesID) AS TotalOrders, SUM(Sales_TotalAmount) AS TotalRevenue
FROM mart GROUP BY Date_DayOfWeek""")

ORDERS_BY_HOUR = _over_mart("""
SELECT CAST(hour(Sales_TransactionTime) AS INTEGER) AS HourOfDay, COUNT(Sales_SalesID) AS TotalOrders,
       SUM(Sales_TotalAmount) AS TotalRevenue
FROM mart GROUP BY 1 ORDER BY HourOfDay NULLS FIRST""")

WEEKEND_VS_WEEKDAY = _over_mart("""
SELECT Date_IsWeekend, COUNT(Sales_SalesID) AS TotalOrders, SUM(Sales_TotalAmount) AS TotalRevenue
FROM mart GROUP BY Date_IsWeekend""")

DISCOUNT_USAGE = _over_mart("""
SELECT CASE WHEN Sales_DiscountAmount > 0 THEN 'Yes' ELSE 'No' END AS DiscountUsed,
       COUNT(Sales_SalesID) AS TotalOrders, SUM(Sales_TotalAmount) AS TotalRevenue
FROM mart GROUP BY 1""")

TOP_DISCOUNTED_PRODUCTS = _over_mart("""
SELECT Product_ProductID, Product_ProductName, SUM(Sales_DiscountAmount) AS TotalDiscount
FROM mart GROUP BY Product_ProductID, Product_ProductName ORDER BY TotalDiscount DESC""")

DISCOUNT_EFFECTIVENESS = _over_mart("""
SELECT CASE WHEN Sales_DiscountAmount > 0 THEN 'Discounted' ELSE 'FullPrice' END AS OrderType,
       COUNT(Sales_SalesID) AS TotalOrders, SUM(Sales_TotalAmount) AS TotalRevenue
FROM mart GROUP BY 1""")

KPI_SUMMARY = _over_mart("""
SELECT SUM(Sales_TotalAmount) AS TotalSales, COUNT(Sales_SalesID) AS TotalOrders,
       CAST(SUM(Sales_TotalAmount) AS DOUBLE) / NULLIF(COUNT(Sales_SalesID), 0) AS AvgOrderValue
FROM mart""")

YEARLY_SALES = _over_mart("""
SELECT Date_Year, SUM(Sales_TotalAmount) AS TotalRevenue FROM mart GROUP BY Date_Year""")

MOST_POPULAR_ITEM = _over_mart("""
SELECT Product_ProductName, SUM(Sales_Quantity) AS UnitsSold
FROM mart WHERE Product_ProductName IS NOT NULL GROUP BY Product_ProductName
ORDER BY UnitsSold DESC NULLS LAST, Product_ProductName LIMIT 1""")

PEAK_HOUR = _over_mart("""
SELECT CAST(hour(Sales_TransactionTime) AS INTEGER) AS HourOfDay, COUNT(Sales_SalesID) AS TotalOrders
FROM mart WHERE Sales_TransactionTime IS NOT NULL GROUP BY 1
ORDER BY TotalOrders DESC, HourOfDay LIMIT 1""")

TOP_N_CUSTOMERS = _over_mart("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY TotalRevenue DESC NULLS LAST, Customer_CustomerID, Customer_Nickname NULLS FIRST) AS INTEGER) AS Rank,
       Customer_CustomerID, Customer_Nickname, TotalRevenue, TotalOrders
FROM (SELECT Customer_CustomerID, Customer_Nickname, SUM(Sales_TotalAmount) AS TotalRevenue,
             COUNT(Sales_SalesID) AS TotalOrders
      FROM mart WHERE Customer_CustomerID IS NOT NULL GROUP BY Customer_CustomerID, Customer_Nickname) t
ORDER BY Rank LIMIT 5""")

TOP_N_PRODUCTS = _over_mart("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY TotalRevenue DESC NULLS LAST, Product_ProductID, Product_ProductName NULLS FIRST) AS INTEGER) AS Rank,
       Product_ProductID, Product_ProductName, TotalRevenue, TotalOrders
FROM (SELECT Product_ProductID, Product_ProductName, SUM(Sales_TotalAmount) AS TotalRevenue,
             COUNT(Sales_SalesID) AS TotalOrders
      FROM mart WHERE Product_ProductID IS NOT NULL GROUP BY Product_ProductID, Product_ProductName) t
ORDER BY Rank LIMIT 5""")

BEST_PRODUCT_PER_STORE = _over_mart("""
SELECT Store_StoreID, Product_ProductID, TotalRevenue FROM (
    SELECT Store_StoreID, Product_ProductID, SUM(Sales_TotalAmount) AS TotalRevenue,
           ROW_NUMBER() OVER (PARTITION BY Store_StoreID ORDER BY SUM(Sales_TotalAmount) DESC NULLS LAST, Product_ProductID) AS rn
    FROM mart WHERE Store_StoreID IS NOT NULL AND Product_ProductID IS NOT NULL
    GROUP BY Store_StoreID, Product_ProductID) t
WHERE rn = 1""")

CLV_DISTRIBUTION = _over_mart("""
SELECT CAST(floor(rev / 500000) * 500000 AS DECIMAL(28,2)) AS BinStart, COUNT(*) AS Customers
FROM (SELECT Customer_CustomerID, SUM(Sales_TotalAmount) AS rev FROM mart
      WHERE Customer_CustomerID IS NOT NULL GROUP BY Customer_CustomerID) t
WHERE rev IS NOT NULL GROUP BY 1""")

DISCOUNT_SHARE = _over_mart("""
SELECT CASE WHEN Sales_DiscountAmount > 0 THEN 'Yes' ELSE 'No' END AS DiscountUsed,
       COUNT(Sales_SalesID) AS TotalOrders,
       100.0 * COUNT(Sales_SalesID) / (SELECT COUNT(Sales_SalesID) FROM mart) AS SharePct
FROM mart GROUP BY 1""")

SALES_TREND = _over_mart("""
SELECT CAST(date_trunc('month', Date_FullDate) AS DATE) AS Period, SUM(Sales_TotalAmount) AS TotalRevenue,
       COUNT(Sales_SalesID) AS TotalOrders
FROM mart GROUP BY 1 ORDER BY Period NULLS FIRST""")

TOP_CONTRIBUTORS = _over_mart("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY TotalRevenue DESC NULLS LAST, Sales_OrderChannel) AS INTEGER) AS Rank,
       Sales_OrderChannel, TotalRevenue,
       100.0 * CAST(TotalRevenue AS DOUBLE) / CAST((SELECT SUM(Sales_TotalAmount) FROM mart) AS DOUBLE) AS SharePct
FROM (SELECT Sales_OrderChannel, SUM(Sales_TotalAmount) AS TotalRevenue FROM mart
      WHERE Sales_OrderChannel IS NOT NULL GROUP BY Sales_OrderChannel) t
ORDER BY Rank LIMIT 3""")

GEO_SALES = _over_mart("""
SELECT Store_Province, SUM(Sales_TotalAmount) AS TotalRevenue, COUNT(Sales_SalesID) AS TotalOrders
FROM mart GROUP BY Store_Province""")

SALES_CROSSTAB = _over_mart("""
SELECT Store_StoreID,
       COALESCE(SUM(CASE WHEN Date_Year = 2024 THEN Sales_TotalAmount END), 0) AS Y2024,
       COALESCE(SUM(CASE WHEN Date_Year = 2025 THEN Sales_TotalAmount END), 0) AS Y2025
FROM mart GROUP BY Store_StoreID""")

GLOBAL_FILTER = _over_mart("""
SELECT * FROM mart
WHERE Date_FullDate BETWEEN DATE '2024-03-01' AND DATE '2024-08-31'
  AND Store_Province IN ('North Vale', 'Sunhaven') AND Product_Category IN ('Coffee', 'Tea')""")

CROSS_FILTER = _over_mart("""
SELECT m.* FROM mart m
WHERE EXISTS (
    SELECT 1 FROM (
        SELECT Product_Category, SUM(Sales_TotalAmount) AS rev FROM mart GROUP BY Product_Category
        ORDER BY rev DESC NULLS LAST, Product_Category NULLS LAST LIMIT 2) s
    WHERE s.Product_Category IS NOT DISTINCT FROM m.Product_Category)""")

ROW_LEVEL_FILTER = _over_mart("""
SELECT m.* FROM mart m
WHERE upper(trim(m.Store_StoreID)) IN (
    SELECT upper(trim(StoreID)) FROM branch_access WHERE UserName = 'hq.regional00' AND RevokedAt IS NULL)""")

ROLLING_BUYERS = _WITH.rstrip() + """,
visits AS (
    SELECT DISTINCT unnest([Store_StoreID, '*']) AS StoreID, Date_FullDate AS Day, Customer_CustomerID AS Buyer FROM mart
    WHERE Store_StoreID IS NOT NULL AND Date_FullDate IS NOT NULL AND Customer_CustomerID IS NOT NULL),
days AS (
    SELECT StoreID, CAST(unnest(generate_series(CAST(MIN(Day) AS TIMESTAMP), CAST(MAX(Day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS Day
    FROM visits GROUP BY StoreID)
SELECT d.StoreID, d.Day, COUNT(DISTINCT CASE WHEN v.Day = d.Day THEN Buyer END) AS Buyers1,
       COUNT(DISTINCT CASE WHEN v.Day > d.Day - 7 THEN Buyer END) AS Buyers7,
       COUNT(DISTINCT CASE WHEN v.Day > d.Day - 30 THEN Buyer END) AS Buyers30, COUNT(DISTINCT Buyer) AS BuyersToDate
FROM days d JOIN visits v ON v.StoreID = d.StoreID AND v.Day <= d.Day GROUP BY d.StoreID, d.Day
"""


def _favourite(source: str, by: str, value: str, weight: str, name: str) -> str:
    return f"""
{name} AS (SELECT {by}, {value} AS {name} FROM {source} WHERE {value} IS NOT NULL GROUP BY {by}, {value}
           QUALIFY ROW_NUMBER() OVER (PARTITION BY {by} ORDER BY {weight} DESC, {value}) = 1)"""


CUSTOMER_PROFILE = _WITH.rstrip() + "," + ",".join([
    _favourite("mart", "Customer_CustomerID", "Product_ProductName", "SUM(Sales_Quantity)", "TopProduct"),
    _favourite("mart", "Customer_CustomerID", "Store_StoreID", "COUNT(*)", "TopStore"),
    _favourite("mart", "Customer_CustomerID", "Sales_OrderChannel", "COUNT(*)", "TopChannel"),
    _favourite("mart", "Customer_CustomerID", "CAST(hour(Sales_TransactionTime) AS INTEGER)", "COUNT(*)", "TopHour")]) + """,
totals AS (SELECT Customer_CustomerID, COUNT(*) AS Orders, SUM(Sales_TotalAmount) AS Revenue,
                  MIN(Date_FullDate) AS FirstPurchase, MAX(Date_FullDate) AS LastPurchase FROM mart GROUP BY Customer_CustomerID),
newest AS (SELECT *, CustomerID AS Customer_CustomerID FROM dim_customer WHERE CustomerID IS NOT NULL
           QUALIFY ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY StartDate DESC NULLS LAST, CustomerKey DESC,
               Nickname NULLS LAST, Gender NULLS LAST, BirthYear NULLS LAST, MembershipLevel NULLS LAST, City NULLS LAST,
               Province NULLS LAST, EndDate NULLS LAST, IsCurrent NULLS LAST, Version NULLS LAST) = 1)
SELECT CustomerID, Nickname, MembershipLevel, City, COALESCE(Orders, 0) AS Orders, COALESCE(Revenue, 0) AS Revenue,
       FirstPurchase, LastPurchase, TopProduct, TopStore, TopChannel, TopHour
FROM newest LEFT JOIN totals USING (Customer_CustomerID) LEFT JOIN TopProduct USING (Customer_CustomerID)
LEFT JOIN TopStore USING (Customer_CustomerID) LEFT JOIN TopChannel USING (Customer_CustomerID)
LEFT JOIN TopHour USING (Customer_CustomerID)
"""

BRANCH_DIGEST = _WITH.rstrip() + """,
grants AS (SELECT DISTINCT UserName, upper(trim(StoreID)) AS Store FROM branch_access WHERE RevokedAt IS NULL),
seen AS (SELECT UserName, m.* FROM grants JOIN mart m ON upper(trim(m.Store_StoreID)) = Store),""" + ",".join([
    _favourite("seen", "UserName", "Product_ProductName", "SUM(Sales_Quantity)", "PopularItem"),
    _favourite("seen", "UserName", "CAST(hour(Sales_TransactionTime) AS INTEGER)", "COUNT(*)", "PeakHour")]) + """,
totals AS (SELECT UserName, SUM(Sales_TotalAmount) AS TotalSales, COUNT(*) AS TotalOrders,
                  COUNT(DISTINCT Customer_CustomerID) AS Buyers FROM seen GROUP BY UserName),
stores AS (SELECT UserName, COUNT(*) AS Stores FROM grants GROUP BY UserName)
SELECT UserName, COALESCE(Stores, 0) AS Stores, COALESCE(TotalSales, 0) AS TotalSales, COALESCE(TotalOrders, 0) AS TotalOrders,
       CAST(TotalSales AS DOUBLE) / TotalOrders AS AvgOrderValue, COALESCE(Buyers, 0) AS Buyers, PopularItem, PeakHour
FROM (SELECT DISTINCT UserName FROM branch_access) LEFT JOIN stores USING (UserName) LEFT JOIN totals USING (UserName)
LEFT JOIN PopularItem USING (UserName) LEFT JOIN PeakHour USING (UserName)
"""

LABEL_CLEANUP = """
WITH texts AS (
    SELECT 'fact_sales' AS TableName, unnest(['PaymentMethod', 'OrderChannel', 'OrderStatus']) AS ColumnName,
           unnest([PaymentMethod, OrderChannel, OrderStatus]) AS Spelling FROM fact_sales
    UNION ALL SELECT 'dim_customer', unnest(['Gender', 'MembershipLevel', 'City', 'Province']),
           unnest([Gender, MembershipLevel, City, Province]) FROM dim_customer
    UNION ALL SELECT 'dim_product', unnest(['Category', 'Size']), unnest([Category, Size]) FROM dim_product
    UNION ALL SELECT 'dim_store', unnest(['City', 'Province']), unnest([City, Province]) FROM dim_store),
standards AS (
    SELECT ColumnName, lower(trim(Spelling)) AS Label, trim(Spelling) AS Standard FROM texts WHERE Spelling IS NOT NULL
    GROUP BY ColumnName, lower(trim(Spelling)), trim(Spelling)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ColumnName, lower(trim(Spelling)) ORDER BY COUNT(*) DESC, trim(Spelling)) = 1)
SELECT TableName, t.ColumnName, Spelling, Standard, COUNT(*) AS Rows
FROM texts t JOIN standards s ON s.ColumnName = t.ColumnName AND s.Label = lower(trim(Spelling)) GROUP BY ALL
"""

REPORT_SQL: dict[str, str] = {
    "sales_mart": SALES_MART,
    "top_customers": TOP_CUSTOMERS,
    "customer_cohorts": CUSTOMER_COHORTS,
    "rolling_buyers": ROLLING_BUYERS,
    "customer_profile": CUSTOMER_PROFILE,
    "branch_digest": BRANCH_DIGEST,
    "label_cleanup": LABEL_CLEANUP,
    "avg_order_value": AVG_ORDER_VALUE,
    "customer_gender": CUSTOMER_GENDER,
    "membership_revenue": MEMBERSHIP_REVENUE,
    "customer_ltv": CUSTOMER_LTV,
    "repeat_purchase": REPEAT_PURCHASE,
    "high_value_customers": HIGH_VALUE_CUSTOMERS,
    "new_vs_returning": NEW_VS_RETURNING,
    "monthly_repeat_orders": MONTHLY_REPEAT_ORDERS,
    "top_products": TOP_PRODUCTS,
    "revenue_category": REVENUE_CATEGORY,
    "product_size": PRODUCT_SIZE,
    "top_product_store": TOP_PRODUCT_STORE,
    "category_trends": CATEGORY_TRENDS,
    "revenue_store": REVENUE_STORE,
    "store_customers": STORE_CUSTOMERS,
    "store_performance": STORE_PERFORMANCE,
    "revenue_time": REVENUE_TIME,
    "orders_weekday": ORDERS_WEEKDAY,
    "orders_by_hour": ORDERS_BY_HOUR,
    "weekend_vs_weekday": WEEKEND_VS_WEEKDAY,
    "discount_usage": DISCOUNT_USAGE,
    "top_discounted_products": TOP_DISCOUNTED_PRODUCTS,
    "discount_effectiveness": DISCOUNT_EFFECTIVENESS,
    "kpi_summary": KPI_SUMMARY,
    "yearly_sales": YEARLY_SALES,
    "most_popular_item": MOST_POPULAR_ITEM,
    "peak_hour": PEAK_HOUR,
    "top_n_customers": TOP_N_CUSTOMERS,
    "top_n_products": TOP_N_PRODUCTS,
    "best_product_per_store": BEST_PRODUCT_PER_STORE,
    "clv_distribution": CLV_DISTRIBUTION,
    "discount_share": DISCOUNT_SHARE,
    "sales_trend": SALES_TREND,
    "top_contributors": TOP_CONTRIBUTORS,
    "geo_sales": GEO_SALES,
    "sales_crosstab": SALES_CROSSTAB,
    "global_filter": GLOBAL_FILTER,
    "cross_filter": CROSS_FILTER,
    "row_level_filter": ROW_LEVEL_FILTER,
}
