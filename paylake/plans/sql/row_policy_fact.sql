-- row policy fact: DuckDB statement of the expected rows.
WITH
{fact},
dim_company AS (
  SELECT c.CompanyID, c.CompanyName, c.CategoryCode, l3.CategoryName AS Category_L3, l2.CategoryName AS Category_L2,
         l1.CategoryName AS Category_L1, l2.ParentCode AS L1_Code, c.CountryCode, c.Status, c.UpdateDate
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY CompanyID ORDER BY UpdateDate DESC) rn FROM companies) WHERE rn = 1) c
  LEFT JOIN company_categories l3 ON l3.CategoryCode = c.CategoryCode
  LEFT JOIN company_categories l2 ON l2.CategoryCode = l3.ParentCode
  LEFT JOIN company_categories l1 ON l1.CategoryCode = l2.ParentCode
),
dim_currency AS (
  SELECT coalesce(u.Currency, k.CurrencyCode) AS CurrencyCode, k.CurrencyName, k.Region, k.MinorUnits,
         u.Currency IS NOT NULL AS in_transactions
  FROM (SELECT DISTINCT Currency FROM (SELECT Currency FROM card_money_in UNION ALL SELECT Currency FROM account_money_in) WHERE Currency IS NOT NULL) u
  FULL OUTER JOIN currency_codes k ON k.CurrencyCode = u.Currency
)
SELECT DISTINCT g.Principal, r.TransactionID FROM (
  SELECT f.TransactionID, f.CompanyID, k.Region, c.L1_Code FROM fact f
  LEFT JOIN dim_company c USING (CompanyID) LEFT JOIN dim_currency k ON k.CurrencyCode = f.Currency) r
JOIN access_grants g ON g.GrantKind IS NULL OR (g.GrantKind = 'COMPANY' AND g.GrantValue = r.CompanyID)
  OR (g.GrantKind = 'REGION' AND g.GrantValue = r.Region) OR (g.GrantKind = 'CATEGORY' AND g.GrantValue = r.L1_Code)
