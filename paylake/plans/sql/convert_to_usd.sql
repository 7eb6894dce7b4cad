-- convert to usd: DuckDB statement of the expected rows.
WITH
{fact}
SELECT TransactionID, Currency, Amount, CASE WHEN abs(wide) < 100000000000000 THEN CAST(wide AS DECIMAL(18,4)) END AS Amount_USD, CASE WHEN Currency = 'USD' THEN CAST(1 AS DECIMAL(18,6)) ELSE Rate END AS Exchange_Rate_Used, CASE WHEN Currency = 'USD' THEN TransactionDate ELSE Rate_Date END AS Exchange_Rate_Date, coalesce(abs(wide) >= 100000000000000, false) AS overflow FROM conv
