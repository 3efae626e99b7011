SELECT run_id, host, engine, run_as, ((epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(coalesce(last_progress_at, started_at))) / 1e6) AS idle_s,
  last_progress_at IS NULL AS never_progressed
FROM query_runs WHERE ended_at IS NULL AND ((epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(coalesce(last_progress_at, started_at))) / 1e6) > 1800
