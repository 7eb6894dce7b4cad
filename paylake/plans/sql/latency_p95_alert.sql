-- latency p95 alert: DuckDB statement of the expected rows.
SELECT workgroup, CAST(started_at AS DATE) AS day, count(*) AS queries,
  quantile_cont(CAST(epoch_us(ended_at) - epoch_us(started_at) AS DOUBLE) / 1e6, 0.95) AS p95,
  quantile_cont(CAST(epoch_us(ended_at) - epoch_us(started_at) AS DOUBLE) / 1e6, 0.95) > 30 AS alert
FROM run_log WHERE kind = 'QUERY' AND ended_at IS NOT NULL GROUP BY ALL
