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
), obs AS (SELECT DISTINCT host, error_code FROM ce),
rules(rule_id, code, root_cause, size) AS (VALUES (1, 'SKEW', 'clock drift', 2), (1, 'NO_CREDS', 'clock drift', 2),
  (2, 'NO_SERVER', 'bad DNS', 3), (2, 'TRUST', 'bad DNS', 3), (2, 'HTTP_401', 'bad DNS', 3), (3, 'OOM', 'memory leak', 1),
  (4, 'KVNO', 'stale keytab', 2), (4, 'NO_CREDS', 'stale keytab', 2), (5, 'PREAUTH', 'wrong key', 1)),
m AS (SELECT o.host, r.rule_id, r.root_cause, r.size FROM obs o JOIN rules r ON r.code = o.error_code
      GROUP BY o.host, r.rule_id, r.root_cause, r.size HAVING count(*) = r.size)
SELECT host, rule_id::INT AS rule_id, root_cause, size::INT AS symptoms, row_number() OVER (PARTITION BY host ORDER BY size DESC, rule_id) AS rank FROM m
