WITH RECURSIVE evd AS (
  SELECT event_id, ts, ingested_at, host, component, level, principal, kvno, flow_id, message
  FROM service_logs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), tedges AS (
  SELECT DISTINCT regexp_extract(principal, '^krbtgt/([^@]+)@(.+)$', 2) AS src, regexp_extract(principal, '^krbtgt/([^@]+)@(.+)$', 1) AS dst
  FROM principal_keys WHERE kdc = 'kdc01' AND regexp_matches(principal, '^krbtgt/([^@]+)@(.+)$')
), te AS (SELECT * FROM tedges WHERE src <> dst
), tpaths(src, dst, hops) AS (
  SELECT src, dst, 1 FROM te
  UNION
  SELECT p.src, te.dst, p.hops + 1 FROM tpaths p JOIN te ON te.src = p.dst WHERE p.hops < 4
), trust_paths AS (SELECT src AS src_realm, dst AS dst_realm, min(hops)::INT AS hops FROM tpaths WHERE src <> dst GROUP BY src, dst), ev_err AS (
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
), rf AS (
  SELECT host, upper(regexp_extract(lower(message), 'referral failed from (\S+) to (\S+)', 1)) AS src_realm,
    upper(regexp_extract(lower(message), 'referral failed from (\S+) to (\S+)', 2)) AS dst_realm
  FROM ce WHERE error_code = 'TRUST')
SELECT r.src_realm, r.dst_realm, count(*) AS failures, count(DISTINCT host) AS hosts, any_value(t.hops) AS hops
FROM rf r LEFT JOIN trust_paths t ON t.src_realm = r.src_realm AND t.dst_realm = r.dst_realm
WHERE r.src_realm <> '' GROUP BY r.src_realm, r.dst_realm
