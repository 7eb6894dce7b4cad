-- late version report: DuckDB statement of the expected rows.
SELECT Transaction_Source, CAST(date_trunc('month', TransactionDate) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE UpdateDate > TransactionDate + INTERVAL 30 DAY) AS late_rows,
  count(DISTINCT TransactionID) FILTER (WHERE multi) AS multi_version_ids
FROM (
  SELECT r.*, m.TransactionID IS NOT NULL AS multi FROM (
    SELECT TransactionID, TransactionDate, UpdateDate, 'CARD' AS Transaction_Source FROM card_money_in WHERE UpdateDate IS NOT NULL
    UNION ALL SELECT TransactionID, TransactionDate, UpdateDate, 'ACCOUNT' FROM account_money_in WHERE UpdateDate IS NOT NULL) r
  LEFT JOIN (
    SELECT 'CARD' AS Transaction_Source, TransactionID FROM card_money_in WHERE UpdateDate IS NOT NULL GROUP BY 2 HAVING count(DISTINCT UpdateDate) >= 2
    UNION ALL SELECT 'ACCOUNT', TransactionID FROM account_money_in WHERE UpdateDate IS NOT NULL GROUP BY 2 HAVING count(DISTINCT UpdateDate) >= 2) m
  USING (Transaction_Source, TransactionID))
GROUP BY ALL
