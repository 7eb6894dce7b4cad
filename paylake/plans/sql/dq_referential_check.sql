-- dq referential check: DuckDB statement of the expected rows.
SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'CompanyID' AS column_name, CompanyID AS value FROM card_money_in WHERE CompanyID IS NOT NULL AND CompanyID NOT IN (SELECT CompanyID FROM companies WHERE CompanyID IS NOT NULL)
  UNION ALL SELECT 'CompanyID', CompanyID FROM account_money_in WHERE CompanyID IS NOT NULL AND CompanyID NOT IN (SELECT CompanyID FROM companies WHERE CompanyID IS NOT NULL)
  UNION ALL SELECT 'CustomerID', CustomerID FROM card_money_in WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT CustomerID FROM customer_profiles WHERE CustomerID IS NOT NULL)
  UNION ALL SELECT 'CustomerID', CustomerID FROM account_money_in WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT CustomerID FROM customer_profiles WHERE CustomerID IS NOT NULL)
  UNION ALL SELECT 'Currency', Currency FROM card_money_in WHERE Currency IS NOT NULL AND Currency NOT IN (SELECT CurrencyCode FROM currency_codes)
  UNION ALL SELECT 'Currency', Currency FROM account_money_in WHERE Currency IS NOT NULL AND Currency NOT IN (SELECT CurrencyCode FROM currency_codes))
GROUP BY ALL
