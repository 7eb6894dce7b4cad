-- dq score report: DuckDB statement of the expected rows.
WITH
conf AS (
  SELECT TransactionID, CustomerID, CAST(TransactionDate AS DATE) AS TransactionDate, Currency, Amount, CompanyID, CompanyCategory, UpdateDate, 'CARD' AS Transaction_Source FROM card_money_in
  UNION ALL
  SELECT TransactionID, CustomerID, CAST(TransactionDate AS DATE), Currency, Amount, CompanyID, CompanyCategory, UpdateDate, 'ACCOUNT' FROM account_money_in
),
flags AS (
  SELECT c.*, list_filter([
    CASE WHEN CustomerID IS NULL THEN 'not_null_customer' END,
    CASE WHEN CompanyID IS NULL THEN 'not_null_company' END,
    CASE WHEN Amount IS NULL THEN 'not_null_amount' END,
    CASE WHEN UpdateDate IS NULL THEN 'not_null_update' END,
    CASE WHEN Amount < 0 THEN 'amount_range' END,
    CASE WHEN CompanyID IS NOT NULL AND CompanyID NOT IN (SELECT CompanyID FROM companies WHERE CompanyID IS NOT NULL) THEN 'known_company' END
  ], lambda x: x IS NOT NULL) AS failed_rules FROM conf c
)
SELECT batch_day, rule, count(*) AS checked, count(*) FILTER (WHERE NOT list_contains(failed_rules, rule)) AS passed,
  CAST(count(*) FILTER (WHERE NOT list_contains(failed_rules, rule)) AS DOUBLE) / count(*) AS pass_rate,
  CAST(count(*) FILTER (WHERE NOT list_contains(failed_rules, rule)) AS DOUBLE) / count(*) < 0.99 AS below_threshold
FROM (SELECT TransactionDate AS batch_day, failed_rules FROM flags),
     (SELECT unnest(['not_null_customer', 'not_null_company', 'not_null_amount', 'not_null_update', 'amount_range', 'known_company']) AS rule)
GROUP BY ALL
