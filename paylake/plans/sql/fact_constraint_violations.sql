-- fact constraint violations: DuckDB statement of the expected rows.
WITH
{fact}
SELECT TransactionID, Transaction_Source, failed_rules FROM transformed WHERE len(failed_rules) > 0
