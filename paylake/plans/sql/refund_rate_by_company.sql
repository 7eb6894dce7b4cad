-- refund rate by company: DuckDB statement of the expected rows.
WITH
{fact}
SELECT CompanyID, count(*) AS transactions, count(*) FILTER (WHERE Amount < 0) AS refunds,
  CAST(count(*) FILTER (WHERE Amount < 0) AS DOUBLE) / count(*) AS refund_rate,
  CAST(sum(-Amount_USD) FILTER (WHERE Amount < 0) AS DECIMAL(28,4)) AS refunded_usd
FROM fact GROUP BY CompanyID
