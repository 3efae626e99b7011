WITH evd AS (
  SELECT event_id, ts, ingested_at, host, component, level, principal, kvno, flow_id, message
  FROM service_logs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), ev AS (
  SELECT event_id, host, ts, level, upper(regexp_extract(message, '^\s*(\S+)', 1)) AS step
  FROM evd WHERE component = 'kdc')
SELECT host, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS minute, count(*) AS events,
  count(*) FILTER (WHERE step = 'AS_REQ') AS as_req, count(*) FILTER (WHERE step = 'TGS_REQ') AS tgs_req,
  count(*) FILTER (WHERE step IN ('AS_REP', 'TGS_REP')) AS replies, count(*) FILTER (WHERE upper(trim(level)) IN ('ERROR', 'FATAL')) AS failures
FROM ev GROUP BY ALL
