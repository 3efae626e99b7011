WITH l AS (
  SELECT host, probe, ok, row_number() OVER (PARTITION BY host, probe ORDER BY ts DESC, probe_id DESC) AS rn
  FROM probe_results WHERE ts <= TIMESTAMPTZ '2026-03-31 00:00:00+00' AND probe IN ('kinit', 'kvno', 'access', 'cross_realm')),
h AS (SELECT DISTINCT host FROM probe_results),
p AS (SELECT h.host,
  bool_or(ok) FILTER (WHERE probe = 'kinit') AS kinit, bool_or(ok) FILTER (WHERE probe = 'kvno') AS kvno,
  bool_or(ok) FILTER (WHERE probe = 'access') AS access, bool_or(ok) FILTER (WHERE probe = 'cross_realm') AS cross_realm
  FROM h LEFT JOIN l ON l.host = h.host AND l.rn = 1 GROUP BY h.host)
SELECT host,
  CASE WHEN kinit IS NOT TRUE THEN 'kinit' WHEN kvno IS NOT TRUE THEN 'kvno' WHEN access IS NOT TRUE THEN 'access'
       WHEN cross_realm IS NOT TRUE THEN 'cross_realm' END AS level,
  CASE WHEN kinit = false THEN 'failed' WHEN kinit IS NULL THEN 'untested' WHEN kvno = false THEN 'failed' WHEN kvno IS NULL THEN 'untested'
       WHEN access = false THEN 'failed' WHEN access IS NULL THEN 'untested' WHEN cross_realm = false THEN 'failed'
       WHEN cross_realm IS NULL THEN 'untested' ELSE 'ok' END AS status
FROM p
