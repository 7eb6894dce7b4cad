-- cross source id collisions: DuckDB statement of the expected rows.
WITH
{fact}
SELECT c.TransactionID, c.card_rows, a.account_rows, b.Transaction_Source AS winner
FROM (SELECT TransactionID, count(*) AS card_rows FROM card_money_in GROUP BY 1) c
JOIN (SELECT TransactionID, count(*) AS account_rows FROM account_money_in GROUP BY 1) a USING (TransactionID)
LEFT JOIN base b USING (TransactionID)
