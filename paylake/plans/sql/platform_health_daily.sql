-- platform health daily: DuckDB statement of the expected rows.
WITH
lag AS (
  SELECT CAST(date_trunc('hour', started_at) AS TIMESTAMP) AS hour, count(*) AS batches,
    max(CAST(epoch_us(started_at) - epoch_us(oldest_arrival_at) AS DOUBLE) / 1e6) AS max_lag_seconds
  FROM run_log WHERE kind = 'STREAM' AND oldest_arrival_at IS NOT NULL GROUP BY 1
),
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
SELECT d.day, coalesce(j.job_failed, false) AS job_failed, coalesce(r.high_rejects, false) AS high_rejects,
  coalesce(l.lag_alert, false) AS lag_alert, coalesce(v.volume_alert, false) AS volume_alert,
  coalesce(j.job_failed, false) AND coalesce(r.high_rejects, false) AS composite_alert
FROM (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day) d
LEFT JOIN (SELECT CAST(started_at AS DATE) AS day, bool_or(status IN ('FAILED', 'TIMED_OUT')) AS job_failed FROM run_log WHERE kind = 'BATCH' GROUP BY 1) j USING (day)
LEFT JOIN (SELECT CAST(started_at AS DATE) AS day, bool_or(rows_read > 0 AND CAST(rows_rejected AS DOUBLE) / rows_read > 0.05) AS high_rejects FROM run_log WHERE kind IN ('BATCH', 'STREAM') GROUP BY 1) r USING (day)
LEFT JOIN (SELECT CAST(hour AS DATE) AS day, bool_or(max_lag_seconds > 300) AS lag_alert FROM lag GROUP BY 1) l USING (day)
LEFT JOIN (SELECT day, bool_or(alert) AS volume_alert FROM vol GROUP BY 1) v USING (day)
