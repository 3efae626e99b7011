WITH evd AS (
  SELECT event_id, ts, ingested_at, host, component, level, principal, kvno, flow_id, message
  FROM service_logs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), ev_err AS (
  SELECT event_id, ts, host, component, principal, message
  FROM evd WHERE upper(trim(level)) IN ('ERROR', 'FATAL')
), ce AS (
  SELECT event_id, ts, host, component, principal, message, error_code,
    CASE WHEN error_code IN ('SKEW', 'OOM') THEN 'environment'
         WHEN error_code IN ('NO_CREDS', 'KVNO', 'HTTP_401', 'PREAUTH') THEN 'credentials'
         WHEN error_code = 'NO_SERVER' THEN 'naming'
         WHEN error_code = 'TRUST' THEN 'trust' END AS category
  FROM (
    SELECT *,
      CASE WHEN contains(m, 'clock skew too great') THEN 'SKEW'
           WHEN contains(m, 'no valid credentials') THEN 'NO_CREDS'
           WHEN contains(m, 'key version') THEN 'KVNO'
           WHEN contains(m, 'not found in realm database') THEN 'NO_SERVER'
           WHEN contains(m, 'cross-realm') THEN 'TRUST'
           WHEN contains(m, 'http 401') THEN 'HTTP_401'
           WHEN contains(m, 'outofmemoryerror') THEN 'OOM'
           WHEN contains(m, 'pre-authentication failed') THEN 'PREAUTH'
           ELSE 'UNKNOWN' END AS error_code
    FROM (SELECT *, lower(regexp_replace(message, '\s+', ' ', 'g')) AS m FROM ev_err)
  )
), oom AS (SELECT event_id, host, ts FROM ce WHERE error_code = 'OOM'),
p AS (SELECT host, ts FROM probe_results WHERE probe = 'port' AND ok = false AND process_alive = true)
SELECT o.event_id, o.host, o.ts AS oom_at, min(p.ts) AS first_failed_at, count(*) AS failed_probes
FROM oom o JOIN p ON p.host = o.host AND p.ts > o.ts AND p.ts <= o.ts + INTERVAL 6 HOUR
GROUP BY o.event_id, o.host, o.ts
