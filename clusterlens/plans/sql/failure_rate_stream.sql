WITH evd AS (
  SELECT event_id, ts, ingested_at, host, component, level, principal, kvno, flow_id, message
  FROM service_logs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), ev AS (SELECT event_id, component, ts, level FROM evd)
SELECT component, make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS window_start,
  make_timestamp((epoch_us(ts) // 3600000000) * 3600000000 + 3600000000) AS window_end,
  count(*) AS events, count(*) FILTER (WHERE upper(trim(level)) IN ('ERROR', 'FATAL')) AS errors, count(*) FILTER (WHERE upper(trim(level)) IN ('ERROR', 'FATAL')) / count(*) AS error_ratio
FROM ev GROUP BY ALL
