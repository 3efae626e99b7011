WITH evd AS (
  SELECT event_id, ts, ingested_at, host, component, level, principal, kvno, flow_id, message
  FROM service_logs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), ev AS (SELECT event_id, host, ts, level, message FROM evd),
a AS (SELECT host, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS events, sum(strlen(message))::BIGINT AS bytes,
        count(*) FILTER (WHERE upper(trim(level)) IN ('ERROR', 'FATAL')) AS errors FROM ev GROUP BY ALL)
SELECT host, day, events, bytes, errors, events / sum(events) OVER (PARTITION BY day) AS share FROM a
