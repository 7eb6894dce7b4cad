-- customer revenue summary: DuckDB statement of the expected rows.
WITH
{fact},
dim_customer AS (
  SELECT c.CustomerID,
    regexp_replace(c.FullName, '[\p{L}\p{Nd}]', '*', 'g') AS FullName,
    CASE WHEN c.Email IS NULL THEN NULL WHEN strpos(c.Email, '@') > 0
      THEN regexp_replace(regexp_extract(c.Email, '^([\s\S]*)@[^@]*$', 1), '[\p{L}\p{Nd}]', '*', 'g') || '@' || regexp_extract(c.Email, '@([^@]*)$', 1)
      ELSE regexp_replace(c.Email, '[\p{L}\p{Nd}]', '*', 'g') END AS Email,
    CAST(year(c.BirthDate) AS INTEGER) AS BirthYear, c.CountryCode, c.Segment, c.UpdateDate, n.version_count
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY UpdateDate DESC) rn FROM customer_profiles) WHERE rn = 1) c
  JOIN (SELECT CustomerID, count(*) AS version_count FROM customer_profiles GROUP BY CustomerID) n USING (CustomerID)
)
SELECT f.CustomerID, d.Segment, f.transactions, f.revenue_usd, f.first_day, f.last_day, f.companies FROM (
  SELECT CustomerID, count(*) AS transactions, CAST(sum(Amount_USD) AS DECIMAL(28,4)) AS revenue_usd,
    min(CAST(strptime(CAST(TransactionDate_SK AS VARCHAR), '%Y%m%d') AS DATE)) AS first_day,
    max(CAST(strptime(CAST(TransactionDate_SK AS VARCHAR), '%Y%m%d') AS DATE)) AS last_day,
    count(DISTINCT CompanyID) AS companies FROM fact GROUP BY CustomerID) f
LEFT JOIN dim_customer d USING (CustomerID)
