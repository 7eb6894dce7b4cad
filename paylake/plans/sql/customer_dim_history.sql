-- customer dim history: DuckDB statement of the expected rows.
WITH
{fact},
versions AS (
  SELECT *, CAST(UpdateDate AS DATE) AS Valid_From,
    CAST(lead(UpdateDate) OVER (PARTITION BY CustomerID ORDER BY UpdateDate) AS DATE) AS Valid_To
  FROM customer_profiles
),
days AS (SELECT *, CAST(strptime(CAST(TransactionDate_SK AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM fact)
SELECT v.CustomerID, v.UpdateDate, v.Valid_From, v.Valid_To, v.Valid_To IS NULL AS Is_Current,
  regexp_replace(v.FullName, '[\p{L}\p{Nd}]', '*', 'g') AS FullName,
  CASE WHEN v.Email IS NULL THEN NULL WHEN strpos(v.Email, '@') > 0
    THEN regexp_replace(regexp_extract(v.Email, '^([\s\S]*)@[^@]*$', 1), '[\p{L}\p{Nd}]', '*', 'g') || '@' || regexp_extract(v.Email, '@([^@]*)$', 1)
    ELSE regexp_replace(v.Email, '[\p{L}\p{Nd}]', '*', 'g') END AS Email,
  CAST(year(v.BirthDate) AS INTEGER) AS BirthYear, v.CountryCode, v.Segment,
  (SELECT count(*) FROM days d WHERE d.CustomerID = v.CustomerID AND d.day >= v.Valid_From AND (v.Valid_To IS NULL OR d.day < v.Valid_To)) AS transactions,
  (SELECT CAST(sum(Amount_USD) AS DECIMAL(28,4)) FROM days d
    WHERE d.CustomerID = v.CustomerID AND d.day >= v.Valid_From AND (v.Valid_To IS NULL OR d.day < v.Valid_To)) AS revenue_usd
FROM versions v
