-- high water marks: DuckDB statement of the expected rows.
SELECT Table_Name, old_mark, coalesce(m, old_mark) AS new_mark, n AS extracted_rows FROM (
  SELECT 'Card_MoneyIn' AS Table_Name, TIMESTAMP '2024-03-01 00:00:00' AS old_mark, max(UpdateDate) AS m, count(*) AS n FROM card_money_in WHERE UpdateDate > TIMESTAMP '2024-03-01 00:00:00'
  UNION ALL SELECT 'Account_MoneyIn', TIMESTAMP '2024-09-01 00:00:00', max(UpdateDate), count(*) FROM account_money_in WHERE UpdateDate > TIMESTAMP '2024-09-01 00:00:00'
  UNION ALL SELECT 'MoneyIn_Extended_Details', TIMESTAMP '2030-01-01 00:00:00', max(UpdateDate), count(*) FROM money_in_details WHERE UpdateDate > TIMESTAMP '2030-01-01 00:00:00')
