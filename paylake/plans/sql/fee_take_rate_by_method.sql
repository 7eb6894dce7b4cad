-- fee take rate by method: DuckDB statement of the expected rows.
WITH
{fact}
SELECT Transaction_Source, upper(trim(TransactionMethod)) AS method, count(*) AS transactions,
       CAST(sum(In_Fee) AS DECIMAL(28,4)) AS fees, CAST(sum(Amount) AS DECIMAL(28,4)) AS volume,
       CASE WHEN sum(Amount) <> 0 THEN CAST(sum(In_Fee) AS DOUBLE) / CAST(sum(Amount) AS DOUBLE) END AS take_rate
FROM fact WHERE Currency = 'USD' AND In_Fee IS NOT NULL GROUP BY ALL
