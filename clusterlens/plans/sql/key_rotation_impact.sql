WITH evd AS (
  SELECT event_id, ts, ingested_at, host, component, level, principal, kvno, flow_id, message
  FROM service_logs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), ch AS (SELECT DISTINCT principal, kvno, changed_at FROM principal_keys WHERE kdc = 'kdc01'
), chv AS (SELECT principal, kvno, changed_at, lead(changed_at) OVER (PARTITION BY principal ORDER BY kvno) AS valid_to FROM ch
), ev AS (SELECT event_id, principal, kvno, ts, host, level FROM evd WHERE principal IS NOT NULL AND kvno IS NOT NULL)
SELECT c.principal, c.kvno, c.changed_at, count(e.event_id) AS old_key_events,
  count(e.event_id) FILTER (WHERE upper(trim(e.level)) IN ('ERROR', 'FATAL')) AS error_events, count(DISTINCT e.host) AS hosts
FROM chv c LEFT JOIN ev e ON e.principal = c.principal AND e.kvno < c.kvno AND e.ts >= c.changed_at
  AND (c.valid_to IS NULL OR e.ts < c.valid_to)
WHERE c.kvno >= 2 GROUP BY c.principal, c.kvno, c.changed_at
