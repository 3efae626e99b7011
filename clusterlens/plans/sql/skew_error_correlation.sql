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
), sk AS (SELECT host, CASE WHEN clock_offset_s IS NULL THEN 'unknown' WHEN abs(clock_offset_s) > 300 THEN 'skewed' ELSE 'ok' END AS skew_class FROM hosts),
pcl AS (SELECT skew_class, count(*) AS hosts_in_class FROM sk GROUP BY skew_class),
j AS (SELECT ce.host, ce.error_code, coalesce(sk.skew_class, 'unlisted') AS skew_class FROM ce LEFT JOIN sk USING (host)),
a AS (SELECT skew_class, error_code, count(*) AS errors, count(DISTINCT host) AS hosts_with FROM j GROUP BY ALL)
SELECT a.skew_class, a.error_code, a.errors, a.hosts_with, pcl.hosts_in_class, a.errors / pcl.hosts_in_class AS errors_per_host
FROM a LEFT JOIN pcl USING (skew_class)
