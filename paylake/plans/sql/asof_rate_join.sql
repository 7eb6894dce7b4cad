-- asof rate join: DuckDB statement of the expected rows.
WITH
{fact}
SELECT b.TransactionID, b.Currency, b.TransactionDate, a.Rate_Date, r.Rate FROM base b LEFT JOIN asof_day a USING (TransactionID) LEFT JOIN usd_rates r ON r.CurrencyFrom = b.Currency AND r.Rate_Date = a.Rate_Date
