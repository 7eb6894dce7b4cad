-- currency exposure: DuckDB statement of the expected rows.
WITH
{fact}
SELECT CAST(date_trunc('month', CAST(strptime(CAST(TransactionDate_SK AS VARCHAR), '%Y%m%d') AS DATE)) AS DATE) AS month, Currency, count(*) AS transactions, CAST(sum(Amount) AS DECIMAL(28,4)) AS amount_local,
  CAST(sum(Amount_USD) AS DECIMAL(28,4)) AS amount_usd, count(*) FILTER (WHERE Amount_USD IS NULL) AS unconverted
FROM fact GROUP BY ALL
