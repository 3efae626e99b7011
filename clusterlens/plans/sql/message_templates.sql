WITH evd AS (
  SELECT event_id, ts, ingested_at, host, component, level, principal, kvno, flow_id, message
  FROM service_logs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), ev AS (SELECT event_id, ts, host, message FROM evd WHERE upper(trim(level)) IN ('ERROR', 'FATAL')),
t AS (SELECT trim(regexp_replace(regexp_replace(lower(regexp_extract(message, '^([^\r\n]*)', 1)), '[0-9]+', '#', 'g'), '\s+', ' ', 'g')) AS template, ts, host FROM ev)
SELECT template, count(*) AS events, count(DISTINCT host) AS hosts, min(ts) AS first_seen, max(ts) AS last_seen FROM t GROUP BY template
