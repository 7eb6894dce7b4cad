-- top companies usd revenue: DuckDB statement of the expected rows.
WITH
{fact}
SELECT * FROM (
  SELECT month, CompanyID, revenue_usd, CAST(rank() OVER (PARTITION BY month ORDER BY revenue_usd DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('month', CAST(strptime(CAST(TransactionDate_SK AS VARCHAR), '%Y%m%d') AS DATE)) AS DATE) AS month, CompanyID, CAST(sum(Amount_USD) AS DECIMAL(28,4)) AS revenue_usd FROM fact GROUP BY ALL)
  WHERE revenue_usd IS NOT NULL) WHERE rank <= 10
