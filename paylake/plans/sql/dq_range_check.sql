-- dq range check: DuckDB statement of the expected rows.
SELECT DISTINCT * FROM (
  SELECT 'card_money_in' AS table_name, TransactionID, UpdateDate, 'amount_range' AS rule FROM card_money_in WHERE Amount < 0 OR Amount > 1000000000
  UNION ALL SELECT 'card_money_in', TransactionID, UpdateDate, 'date_range' FROM card_money_in WHERE TransactionDate < TIMESTAMP '2020-01-01 00:00:00' OR TransactionDate > UpdateDate
  UNION ALL SELECT 'account_money_in', TransactionID, UpdateDate, 'amount_range' FROM account_money_in WHERE Amount < 0 OR Amount > 1000000000
  UNION ALL SELECT 'account_money_in', TransactionID, UpdateDate, 'date_range' FROM account_money_in WHERE TransactionDate < TIMESTAMP '2020-01-01 00:00:00' OR TransactionDate > UpdateDate
  UNION ALL SELECT 'money_in_details', TransactionID, UpdateDate, 'fee_range' FROM money_in_details WHERE In_fee < 0 OR In_fee > 10000)
