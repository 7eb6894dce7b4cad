-- dedup latest versions: DuckDB statement of the expected rows.
WITH
{fact}
SELECT TransactionID, Transaction_Source, CustomerID, TransactionDate, Currency, Amount, CompanyID, CompanyCategory, UpdateDate FROM base
