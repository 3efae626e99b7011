WITH evd AS (
  SELECT event_id, ts, ingested_at, host, component, level, principal, kvno, flow_id, message
  FROM service_logs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), reg AS (
  SELECT principal, first(kvno ORDER BY changed_at DESC, kvno DESC) AS current_kvno FROM principal_keys
  WHERE kdc = 'kdc01' AND NOT starts_with(principal, 'krbtgt/') GROUP BY principal),
seen AS (SELECT principal, max(ts) AS last_seen, bool_or(ts >= TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 14 DAY AND ts < TIMESTAMPTZ '2026-03-31 00:00:00+00') AS recent
  FROM evd WHERE principal IS NOT NULL GROUP BY principal)
SELECT reg.principal, last_seen, current_kvno::INT AS current_kvno FROM reg LEFT JOIN seen USING (principal) WHERE NOT coalesce(recent, false)
