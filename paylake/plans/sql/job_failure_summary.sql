-- job failure summary: DuckDB statement of the expected rows.
SELECT job_name, CAST(started_at AS DATE) AS day, count(*) AS runs,
  count(*) FILTER (WHERE status IN ('FAILED', 'TIMED_OUT')) AS failures, count(*) FILTER (WHERE attempt > 1) AS retries,
  count(*) FILTER (WHERE status = 'RUNNING') AS running, CAST(coalesce(sum(rows_rejected), 0) AS BIGINT) AS rejected,
  count(*) FILTER (WHERE status IN ('FAILED', 'TIMED_OUT')) > 0 AS alert
FROM run_log WHERE kind = 'BATCH' GROUP BY ALL
