-- affected transactions: DuckDB statement of the expected rows.
SELECT TransactionID, bool_or(b) AS base_changed, bool_or(d) AS detail_changed FROM (
  SELECT TransactionID, true AS b, false AS d FROM card_money_in WHERE UpdateDate > TIMESTAMP '2024-04-01 00:00:00'
  UNION ALL SELECT TransactionID, true, false FROM account_money_in WHERE UpdateDate > TIMESTAMP '2024-04-01 00:00:00'
  UNION ALL SELECT TransactionID, false, true FROM money_in_details WHERE UpdateDate > TIMESTAMP '2024-04-01 00:00:00')
GROUP BY TransactionID
