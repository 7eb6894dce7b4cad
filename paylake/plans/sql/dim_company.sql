-- dim company: DuckDB statement of the expected rows.
WITH
dim_company AS (
  SELECT c.CompanyID, c.CompanyName, c.CategoryCode, l3.CategoryName AS Category_L3, l2.CategoryName AS Category_L2,
         l1.CategoryName AS Category_L1, l2.ParentCode AS L1_Code, c.CountryCode, c.Status, c.UpdateDate
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY CompanyID ORDER BY UpdateDate DESC) rn FROM companies) WHERE rn = 1) c
  LEFT JOIN company_categories l3 ON l3.CategoryCode = c.CategoryCode
  LEFT JOIN company_categories l2 ON l2.CategoryCode = l3.ParentCode
  LEFT JOIN company_categories l1 ON l1.CategoryCode = l2.ParentCode
)
SELECT * EXCLUDE (L1_Code) FROM dim_company
