-- dq not null check: DuckDB statement of the expected rows.
WITH
conf AS (
  SELECT TransactionID, CustomerID, CAST(TransactionDate AS DATE) AS TransactionDate, Currency, Amount, CompanyID, CompanyCategory, UpdateDate, 'CARD' AS Transaction_Source FROM card_money_in
  UNION ALL
  SELECT TransactionID, CustomerID, CAST(TransactionDate AS DATE), Currency, Amount, CompanyID, CompanyCategory, UpdateDate, 'ACCOUNT' FROM account_money_in
)
SELECT DISTINCT Transaction_Source, TransactionID, UpdateDate, column_name FROM (
  SELECT Transaction_Source, TransactionID, UpdateDate, 'CustomerID' AS column_name FROM conf WHERE CustomerID IS NULL
  UNION ALL SELECT Transaction_Source, TransactionID, UpdateDate, 'Currency' FROM conf WHERE Currency IS NULL
  UNION ALL SELECT Transaction_Source, TransactionID, UpdateDate, 'Amount' FROM conf WHERE Amount IS NULL
  UNION ALL SELECT Transaction_Source, TransactionID, UpdateDate, 'CompanyID' FROM conf WHERE CompanyID IS NULL
  UNION ALL SELECT Transaction_Source, TransactionID, UpdateDate, 'UpdateDate' FROM conf WHERE UpdateDate IS NULL)
