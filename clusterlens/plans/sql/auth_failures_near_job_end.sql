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
),
runs AS (SELECT run_id, host, ended_at FROM query_runs WHERE status = 'FAILED' AND ended_at IS NOT NULL),
ae AS (SELECT host, ts, error_code FROM ce WHERE error_code IN ('SKEW', 'NO_CREDS', 'KVNO', 'PREAUTH', 'HTTP_401')),
pc AS (
  SELECT r.run_id, r.host, r.ended_at, a.error_code, count(*) AS n
  FROM runs r JOIN ae a ON a.host = r.host AND a.ts >= r.ended_at - INTERVAL 1 HOUR AND a.ts <= r.ended_at
  GROUP BY ALL)
SELECT run_id, host, ended_at, sum(n)::BIGINT AS auth_errors, first(error_code ORDER BY n DESC, error_code) AS top_code
FROM pc GROUP BY run_id, host, ended_at
