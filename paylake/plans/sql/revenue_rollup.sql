-- revenue rollup: DuckDB statement of the expected rows.
WITH
{fact},
dim_company AS (
  SELECT c.CompanyID, c.CompanyName, c.CategoryCode, l3.CategoryName AS Category_L3, l2.CategoryName AS Category_L2,
         l1.CategoryName AS Category_L1, l2.ParentCode AS L1_Code, c.CountryCode, c.Status, c.UpdateDate
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY CompanyID ORDER BY UpdateDate DESC) rn FROM companies) WHERE rn = 1) c
  LEFT JOIN company_categories l3 ON l3.CategoryCode = c.CategoryCode
  LEFT JOIN company_categories l2 ON l2.CategoryCode = l3.ParentCode
  LEFT JOIN company_categories l1 ON l1.CategoryCode = l2.ParentCode
)
SELECT CASE grouping(month, Category_L1, Category_L2) WHEN 0 THEN 'l2' WHEN 1 THEN 'l1' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       month, Category_L1, Category_L2, count(*) AS transactions, CAST(sum(Amount_USD) AS DECIMAL(28,4)) AS revenue_usd
FROM (SELECT f.*, CAST(date_trunc('month', CAST(strptime(CAST(TransactionDate_SK AS VARCHAR), '%Y%m%d') AS DATE)) AS DATE) AS month, d.Category_L1, d.Category_L2 FROM fact f LEFT JOIN dim_company d USING (CompanyID))
GROUP BY ROLLUP (month, Category_L1, Category_L2)
