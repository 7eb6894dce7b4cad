-- daily revenue by category: DuckDB statement of the expected rows.
WITH
{fact}
SELECT TransactionDate_SK, CompanyCategory, count(*) AS transactions, CAST(sum(Amount_USD) AS DECIMAL(28,4)) AS revenue_usd,
       CAST(sum(In_Fee) AS DECIMAL(28,4)) AS fees FROM fact GROUP BY ALL
