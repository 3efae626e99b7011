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
cells AS (SELECT DISTINCT host, epoch_us(ts) // 3600000000 AS h, error_code FROM ce),
pairs AS (SELECT a.error_code AS code_a, b.error_code AS code_b, a.host FROM cells a JOIN cells b ON a.host = b.host AND a.h = b.h AND a.error_code < b.error_code),
pc AS (SELECT error_code, count(*) AS n FROM cells GROUP BY error_code),
tot AS (SELECT count(*) AS allc FROM (SELECT DISTINCT host, h FROM cells))
SELECT code_a, code_b, count(*) AS cells, count(DISTINCT host) AS hosts, pa.n AS cells_a, pb.n AS cells_b,
  count(*) * any_value(tot.allc) / (pa.n * pb.n) AS lift
FROM pairs JOIN pc pa ON pa.error_code = code_a JOIN pc pb ON pb.error_code = code_b CROSS JOIN tot
GROUP BY code_a, code_b, pa.n, pb.n
