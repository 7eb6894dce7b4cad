-- pending orphan details: DuckDB statement of the expected rows.
WITH
{fact}
SELECT TransactionID, TransactionMethod, In_fee, UpdateDate FROM det WHERE TransactionID NOT IN (SELECT TransactionID FROM pooled)
