-- pii mask customers: DuckDB statement of the expected rows.
SELECT CustomerID, regexp_replace(FullName, '[\p{L}\p{Nd}]', '*', 'g') AS FullName,
  CASE WHEN Email IS NULL THEN NULL WHEN strpos(Email, '@') > 0
    THEN regexp_replace(regexp_extract(Email, '^([\s\S]*)@[^@]*$', 1), '[\p{L}\p{Nd}]', '*', 'g') || '@' || regexp_extract(Email, '@([^@]*)$', 1)
    ELSE regexp_replace(Email, '[\p{L}\p{Nd}]', '*', 'g') END AS Email,
  CASE WHEN Phone IS NULL THEN NULL ELSE
    (SELECT string_agg(CASE WHEN ch SIMILAR TO '[0-9]' AND d > greatest(nd - 4, 0) THEN ch
                            WHEN ch SIMILAR TO '[0-9]' THEN '*' ELSE ch END, '' ORDER BY i)
     FROM (SELECT i, ch, sum(CASE WHEN ch SIMILAR TO '[0-9]' THEN 1 ELSE 0 END) OVER (ORDER BY i) AS d,
                  length(regexp_replace(Phone, '[^0-9]', '', 'g')) AS nd
           FROM (SELECT unnest(range(1, length(Phone) + 1)) AS i, substr(Phone, unnest(range(1, length(Phone) + 1)), 1) AS ch)))
  END AS Phone,
  CAST(year(BirthDate) AS INTEGER) AS BirthYear, CountryCode, Segment, UpdateDate
FROM customer_profiles
