WITH evd AS (
  SELECT event_id, ts, ingested_at, host, component, level, principal, kvno, flow_id, message
  FROM service_logs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), k AS (SELECT DISTINCT host, path, principal, kvno FROM keytab_entries
), cur AS (
  SELECT principal, kvno AS kdc_kvno FROM (
    SELECT principal, kvno, row_number() OVER (PARTITION BY principal ORDER BY changed_at DESC, kvno DESC) AS rn
    FROM principal_keys WHERE kdc = 'kdc01' AND changed_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00') WHERE rn = 1
), audit_kvno AS (
  SELECT host, path, principal, max(kvno)::INT AS keytab_kvno, max(kdc_kvno)::INT AS kdc_kvno,
    CASE WHEN max(kdc_kvno) IS NULL THEN 'not_in_kdc' WHEN bool_or(kvno = kdc_kvno) THEN 'ok'
         WHEN max(kvno) < max(kdc_kvno) THEN 'stale' ELSE 'ahead' END AS status
  FROM k LEFT JOIN cur USING (principal) GROUP BY host, path, principal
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
f AS (SELECT host, path, principal, status FROM audit_kvno WHERE status <> 'ok'),
c AS (SELECT host, count(*) FILTER (WHERE error_code = 'KVNO') AS kvno_errors, count(*) AS cred_errors, max(ts) AS last_error
      FROM ce WHERE error_code IN ('NO_CREDS', 'KVNO', 'PREAUTH') GROUP BY host)
SELECT f.host, f.path, f.principal, f.status, coalesce(c.kvno_errors, 0) AS kvno_errors, coalesce(c.cred_errors, 0) AS cred_errors, c.last_error
FROM f LEFT JOIN c USING (host)
