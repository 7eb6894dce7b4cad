-- volume anomaly alert: DuckDB statement of the expected rows.
WITH
vol AS (
  SELECT source_system, day, files, avg_7d, coalesce(abs(files - avg_7d) > 0.5 * avg_7d, false) AS alert FROM (
    SELECT source_system, day, files,
      CASE WHEN row_number() OVER w > 7 THEN avg(files) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS avg_7d
    FROM (
      SELECT cal.source_system, cal.day, coalesce(n.files, 0) AS files FROM (
        SELECT source_system, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day
        FROM (SELECT DISTINCT source_system, file_name, CAST(landed_at AS DATE) AS d FROM landed_records) GROUP BY 1) cal
      LEFT JOIN (SELECT source_system, d AS day, count(*) AS files FROM
                 (SELECT DISTINCT source_system, file_name, CAST(landed_at AS DATE) AS d FROM landed_records) GROUP BY ALL) n
      USING (source_system, day))
    WINDOW w AS (PARTITION BY source_system ORDER BY day))
)
SELECT * FROM vol
