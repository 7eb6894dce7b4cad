-- dq custom sql check: DuckDB statement of the expected rows.
WITH
{fact}
SELECT TransactionID, 'refund_has_category' AS rule FROM base WHERE NOT coalesce(Amount >= 0 OR CompanyCategory IS NOT NULL, true)
UNION ALL SELECT TransactionID, 'currency_upper' FROM base WHERE NOT coalesce(Currency = upper(trim(Currency)), true)
