WITH audit_long_jobs AS (
  SELECT run_id, host, run_as, runtime_s,
    CASE WHEN has_keytab = false AND runtime_s > 7 * 86400 THEN 'needs_keytab' ELSE 'ok' END AS status
  FROM (SELECT *, ((epoch_us(coalesce(ended_at, TIMESTAMPTZ '2026-03-31 00:00:00+00')) - epoch_us(started_at)) / 1e6) AS runtime_s FROM query_runs)
)
SELECT * FROM audit_long_jobs
