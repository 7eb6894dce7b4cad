-- null defaults: DuckDB statement of the expected rows.
SELECT TransactionID, coalesce(TransactionMethod, 'UNKNOWN') AS TransactionMethod, coalesce(In_fee, CAST(0 AS DECIMAL(18,4))) AS In_fee, UpdateDate FROM money_in_details
