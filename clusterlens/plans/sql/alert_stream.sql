WITH evd AS (
  SELECT event_id, ts, ingested_at, host, component, level, principal, kvno, flow_id, message
  FROM service_logs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), ev AS (SELECT event_id, host, ts, coalesce(upper(trim(level)) IN ('ERROR', 'FATAL'), false) AS e FROM evd),
o AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY ts, event_id) AS pos FROM ev),
g AS (SELECT *,
  coalesce(max(CASE WHEN NOT e THEN pos END) OVER (PARTITION BY host ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_ne,
  coalesce(max(CASE WHEN NOT e THEN pos END) OVER (PARTITION BY host ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev_ne
  FROM o)
SELECT host, event_id, ts, state FROM (
  SELECT host, event_id, ts, CASE WHEN e AND pos - last_ne = 3 THEN 'firing' WHEN NOT e AND pos - 1 - prev_ne >= 3 THEN 'resolved' END AS state FROM g)
WHERE state IS NOT NULL
