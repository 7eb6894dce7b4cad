-- conformed sources: DuckDB statement of the expected rows.
SELECT TransactionID, CustomerID, CAST(TransactionDate AS DATE) AS TransactionDate, Currency, Amount, CompanyID, CompanyCategory, UpdateDate, 'CARD' AS Transaction_Source FROM card_money_in
UNION ALL
SELECT TransactionID, CustomerID, CAST(TransactionDate AS DATE), Currency, Amount, CompanyID, CompanyCategory, UpdateDate, 'ACCOUNT' FROM account_money_in
