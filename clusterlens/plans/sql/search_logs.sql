WITH evd AS (
  SELECT event_id, ts, ingested_at, host, component, level, principal, kvno, flow_id, message
  FROM service_logs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), ev AS (SELECT event_id, host, component, ts, message FROM evd),
o AS (SELECT *, contains(lower(message), 'outofmemoryerror') AS m, row_number() OVER (PARTITION BY host, component ORDER BY ts, event_id) AS pos FROM ev),
mp AS (SELECT host, component, pos FROM o WHERE m)
SELECT event_id, host, component, ts, m AS is_match, message FROM o
WHERE EXISTS (SELECT 1 FROM mp WHERE mp.host = o.host AND mp.component = o.component AND abs(mp.pos - o.pos) <= 2)
