-- usd daily rates: DuckDB statement of the expected rows.
SELECT CurrencyFrom, Rate_Date, Rate, lead(Rate_Date) OVER (PARTITION BY CurrencyFrom ORDER BY Rate_Date) AS Valid_To FROM (
  SELECT CurrencyFrom, CAST("Date" AS DATE) AS Rate_Date, Rate,
    row_number() OVER (PARTITION BY CurrencyFrom, CAST("Date" AS DATE) ORDER BY "Date" DESC, Rate DESC NULLS LAST) AS rn
  FROM currency_rates WHERE CurrencyTo = 'USD') WHERE rn = 1
