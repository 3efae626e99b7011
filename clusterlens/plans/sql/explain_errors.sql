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
)
SELECT event_id, error_code, category,
  CASE error_code WHEN 'SKEW' THEN 'clock drift' WHEN 'NO_CREDS' THEN 'no ticket' WHEN 'KVNO' THEN 'stale keytab'
    WHEN 'NO_SERVER' THEN 'unknown service principal' WHEN 'TRUST' THEN 'no trust path' WHEN 'HTTP_401' THEN 'no SPNEGO ticket'
    WHEN 'OOM' THEN 'memory exhausted' WHEN 'PREAUTH' THEN 'wrong key or password' END AS root_cause,
  CASE error_code WHEN 'SKEW' THEN 'sync the host clock' WHEN 'NO_CREDS' THEN 'log in again or renew' WHEN 'KVNO' THEN 're-export the keytab'
    WHEN 'NO_SERVER' THEN 'check the FQDN and principal' WHEN 'TRUST' THEN 'check cross-realm keys' WHEN 'HTTP_401' THEN 'log in again'
    WHEN 'OOM' THEN 'check for a leak' WHEN 'PREAUTH' THEN 'reset the key' END AS fix
FROM ce
