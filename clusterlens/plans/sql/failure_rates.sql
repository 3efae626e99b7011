WITH evd AS (
  SELECT event_id, ts, ingested_at, host, component, level, principal, kvno, flow_id, message
  FROM service_logs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), ev AS (SELECT event_id, host, ts, level FROM evd),
x AS (SELECT host, level, unnest(range(epoch_us(ts) // 21600000000 - 3, epoch_us(ts) // 21600000000 + 1)) AS s FROM ev)
SELECT host, make_timestamp(s * 21600000000) AS window_start, make_timestamp(s * 21600000000 + 86400000000) AS window_end,
  count(*) AS events, count(*) FILTER (WHERE upper(trim(level)) IN ('ERROR', 'FATAL')) AS errors, count(*) FILTER (WHERE upper(trim(level)) IN ('ERROR', 'FATAL')) / count(*) AS error_ratio
FROM x GROUP BY host, s
