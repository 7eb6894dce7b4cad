-- customer cohort retention: DuckDB statement of the expected rows.
WITH
{fact},
days AS (SELECT CustomerID, Amount_USD, CAST(strptime(CAST(TransactionDate_SK // 100 AS VARCHAR), '%Y%m') AS DATE) AS month FROM fact),
firsts AS (SELECT CustomerID, min(month) AS cohort_month FROM days GROUP BY CustomerID),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, any_value(cohort_customers) AS cohort_customers,
  count(DISTINCT CustomerID) AS active_customers, count(DISTINCT CustomerID) / any_value(cohort_customers) AS retention,
  CAST(sum(Amount_USD) AS DECIMAL(28,4)) AS revenue_usd
FROM days JOIN firsts USING (CustomerID) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
