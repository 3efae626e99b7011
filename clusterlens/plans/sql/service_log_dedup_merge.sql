WITH evd AS (
  SELECT event_id, ts, ingested_at, host, component, level, principal, kvno, flow_id, message
  FROM service_logs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), d AS (SELECT event_id, count(DISTINCT ingested_at)::INT AS deliveries FROM service_logs GROUP BY event_id)
SELECT event_id, ts, host, component, level, principal, kvno, flow_id, message, ingested_at AS first_ingested_at, deliveries
FROM evd JOIN d USING (event_id)
