WITH evd AS (
  SELECT event_id, ts, ingested_at, host, component, level, principal, kvno, flow_id, message
  FROM service_logs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), ev AS (SELECT event_id, host, ts FROM evd WHERE upper(trim(level)) IN ('ERROR', 'FATAL')),
p AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
      FROM ev WINDOW w AS (PARTITION BY host ORDER BY ts, event_id)),
q AS (SELECT *, sum(st) OVER (PARTITION BY host ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS inc FROM p)
SELECT host, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS errors FROM q GROUP BY host, inc
