-- star schema integrity: DuckDB statement of the expected rows.
WITH
{fact},
calendar AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS k FROM (
    SELECT unnest(generate_series(min(CAST(TransactionDate AS DATE)), max(CAST(TransactionDate AS DATE)), INTERVAL 1 DAY)) AS d
    FROM (SELECT TransactionDate FROM card_money_in UNION ALL SELECT TransactionDate FROM account_money_in))
),
used AS (SELECT Currency FROM card_money_in UNION SELECT Currency FROM account_money_in UNION SELECT CurrencyCode FROM currency_codes),
keys AS (
  SELECT 'Fact_Money_In' AS t, 'Fact_MoneyIn_SK' AS c, CAST(Fact_MoneyIn_SK AS VARCHAR) AS k FROM fact
  UNION ALL SELECT 'Fact_Money_In', 'TransactionID', TransactionID FROM fact
  UNION ALL SELECT 'Dim_Customer', 'CustomerID', CustomerID FROM (SELECT DISTINCT CustomerID FROM customer_profiles)
  UNION ALL SELECT 'Dim_Company', 'CompanyID', CompanyID FROM (SELECT DISTINCT CompanyID FROM companies)
  UNION ALL SELECT 'Dim_Currency', 'CurrencyCode', Currency FROM used WHERE Currency IS NOT NULL
  UNION ALL SELECT 'Dim_Date', 'Date_SK', CAST(k AS VARCHAR) FROM calendar
),
refs AS (
  SELECT 'CustomerID' AS c, 'Dim_Customer' AS dim, CustomerID AS k FROM fact
  UNION ALL SELECT 'CompanyID', 'Dim_Company', CompanyID FROM fact
  UNION ALL SELECT 'Currency', 'Dim_Currency', Currency FROM fact
  UNION ALL SELECT 'TransactionDate_SK', 'Dim_Date', CAST(TransactionDate_SK AS VARCHAR) FROM fact
)
SELECT t AS table_name, c AS column_name, 'UNIQUE' AS rule, CAST(sum(n) AS BIGINT) AS row_count, count(k) AS distinct_values,
  CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations
FROM (SELECT t, c, k, count(*) AS n FROM keys GROUP BY t, c, k) GROUP BY t, c
UNION ALL
SELECT 'Fact_Money_In', c, 'REFERENCE', count(*), count(DISTINCT k),
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM keys d WHERE d.t = refs.dim AND d.k = refs.k))
FROM refs GROUP BY c
