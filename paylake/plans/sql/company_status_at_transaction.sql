-- company status at transaction: DuckDB statement of the expected rows.
WITH
{fact},
in_force AS (
  SELECT f.TransactionID, arg_max(struct_pack(s := c.Status, k := c.CategoryCode, u := c.UpdateDate), c.UpdateDate) AS v
  FROM fact f JOIN companies c ON c.CompanyID = f.CompanyID
    AND CAST(c.UpdateDate AS DATE) <= CAST(strptime(CAST(f.TransactionDate_SK AS VARCHAR), '%Y%m%d') AS DATE)
  GROUP BY f.TransactionID
)
SELECT f.TransactionID, f.TransactionDate_SK, f.CompanyID, v.s AS Status, v.k AS CategoryCode, n.CategoryName, v.u AS Version_UpdateDate
FROM fact f LEFT JOIN in_force USING (TransactionID) LEFT JOIN company_categories n ON n.CategoryCode = v.k
