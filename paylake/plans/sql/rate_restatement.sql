-- rate restatement: DuckDB statement of the expected rows.
WITH
{fact},
newest_correction AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CurrencyFrom, RateDay ORDER BY CorrectedAt DESC, Rate DESC NULLS LAST) AS rn
    FROM rate_corrections WHERE CurrencyTo = 'USD') WHERE rn = 1
),
current_rates AS (
  SELECT CurrencyFrom, RateDay AS day, Rate FROM newest_correction
  UNION ALL
  SELECT r.CurrencyFrom, r.Rate_Date, r.Rate FROM usd_rates r
  WHERE NOT EXISTS (SELECT 1 FROM newest_correction c WHERE c.CurrencyFrom = r.CurrencyFrom AND c.RateDay = r.Rate_Date)
),
looked_up AS (
  SELECT f.*, (SELECT max(day) FROM current_rates c WHERE c.CurrencyFrom = f.Currency
    AND c.day <= CAST(strptime(CAST(f.TransactionDate_SK AS VARCHAR), '%Y%m%d') AS DATE)) AS day
  FROM fact f WHERE Currency <> 'USD'
)
SELECT l.TransactionID, l.Currency, l.TransactionDate_SK, l.Amount, l.Exchange_Rate_Used, l.Amount_USD,
  c.Rate AS Restated_Rate, l.day AS Restated_Rate_Date,
  CASE WHEN abs(round(CAST(l.Amount AS DECIMAL(28,4)) * c.Rate, 4)) < 100000000000000
    THEN CAST(round(CAST(l.Amount AS DECIMAL(28,4)) * c.Rate, 4) AS DECIMAL(18,4)) END AS Restated_Amount_USD
FROM looked_up l LEFT JOIN current_rates c ON c.CurrencyFrom = l.Currency AND c.day = l.day
WHERE l.Exchange_Rate_Used IS DISTINCT FROM c.Rate
