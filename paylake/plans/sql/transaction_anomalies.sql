-- transaction anomalies: DuckDB statement of the expected rows.
WITH
{fact}
SELECT * FROM (
  SELECT s.TransactionID, s.CompanyID, s.Currency, s.Amount_USD, s.median, m.mad,
    CASE WHEN m.mad <> 0 THEN s.dev / (1.4826 * m.mad) END AS score
  FROM (SELECT f.*, g.median, abs(CAST(f.Amount_USD AS DOUBLE) - g.median) AS dev FROM fact f
        JOIN (SELECT CompanyID, Currency, quantile_cont(CAST(Amount_USD AS DOUBLE), 0.5) AS median, count(*) AS n
              FROM fact WHERE Amount_USD IS NOT NULL GROUP BY ALL HAVING count(*) >= 20) g USING (CompanyID, Currency)
        WHERE f.Amount_USD IS NOT NULL) s
  JOIN (SELECT CompanyID, Currency, quantile_cont(dev, 0.5) AS mad FROM (
          SELECT f.CompanyID, f.Currency, abs(CAST(f.Amount_USD AS DOUBLE) - g.median) AS dev FROM fact f
          JOIN (SELECT CompanyID, Currency, quantile_cont(CAST(Amount_USD AS DOUBLE), 0.5) AS median FROM fact
                WHERE Amount_USD IS NOT NULL GROUP BY ALL HAVING count(*) >= 20) g USING (CompanyID, Currency)
          WHERE f.Amount_USD IS NOT NULL) GROUP BY ALL) m USING (CompanyID, Currency)
) WHERE score > 3.5
