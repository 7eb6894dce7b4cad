-- stream lag alert: DuckDB statement of the expected rows.
WITH
lag AS (
  SELECT CAST(date_trunc('hour', started_at) AS TIMESTAMP) AS hour, count(*) AS batches,
    max(CAST(epoch_us(started_at) - epoch_us(oldest_arrival_at) AS DOUBLE) / 1e6) AS max_lag_seconds
  FROM run_log WHERE kind = 'STREAM' AND oldest_arrival_at IS NOT NULL GROUP BY 1
)
SELECT hour, batches, max_lag_seconds, max_lag_seconds > 300 AS alert FROM lag
