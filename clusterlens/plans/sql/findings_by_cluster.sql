WITH audit_clock_skew AS (SELECT host, CASE WHEN clock_offset_s IS NULL THEN 'unknown' WHEN abs(clock_offset_s) > 300 THEN 'skewed' ELSE 'ok' END AS status FROM hosts), audit_dns AS (WITH h AS (
  SELECT host, fqdn, ip, forward_ip, reverse_name,
    regexp_replace(lower(fqdn), '\.$', '') AS nf, regexp_replace(lower(reverse_name), '\.$', '') AS nr
  FROM hosts)
SELECT host, fqdn,
  CASE WHEN NOT contains(nf, '.') THEN 'not_fqdn' WHEN forward_ip IS NULL THEN 'no_forward'
       WHEN reverse_name IS NULL THEN 'no_reverse' WHEN forward_ip <> ip OR nr <> nf THEN 'mismatch' ELSE 'ok' END AS status
FROM h), jp AS (
  SELECT host, jce_policy,
    CASE WHEN regexp_full_match(java_version, '1\.8\.0_(\d+)(-.*)?') OR regexp_full_match(java_version, '8u(\d+)') THEN 8
         WHEN regexp_full_match(java_version, '(\d+)\.(\d+)\.(\d+)') AND TRY_CAST(regexp_extract(java_version, '^(\d+)', 1) AS INT) >= 9
           THEN TRY_CAST(regexp_extract(java_version, '^(\d+)', 1) AS INT) END AS major,
    CASE WHEN regexp_full_match(java_version, '1\.8\.0_(\d+)(-.*)?') THEN TRY_CAST(regexp_extract(java_version, '^1\.8\.0_(\d+)', 1) AS INT)
         WHEN regexp_full_match(java_version, '8u(\d+)') THEN TRY_CAST(regexp_extract(java_version, '^8u(\d+)', 1) AS INT) END AS upd
  FROM hosts
), audit_jce AS (
  SELECT host, major::INT AS java_major, upd::INT AS java_update,
    CASE WHEN major IS NULL THEN 'unknown' WHEN major <> 8 OR upd >= 152 THEN 'ok'
         WHEN jce_policy = false THEN 'needs_policy' WHEN jce_policy = true THEN 'ok' ELSE 'unknown' END AS status
  FROM jp
), pol(component, key, rule, expected) AS (VALUES
  ('krb5', 'rdns', 'eq', 'false'), ('krb5', 'dns_lookup_kdc', 'eq', 'false'), ('krb5', 'udp_preference_limit', 'eq', '1'),
  ('krb5', 'default_ccache_name', 'prefix', ''), ('hadoop', 'hadoop.security.authentication', 'eq', 'kerberos'),
  ('hive', 'hive.server2.authentication', 'eq', 'kerberos')
), c AS (SELECT host, component, lower(trim(key)) AS nkey, trim(value) AS tv FROM config_entries
), run AS (SELECT DISTINCT host, component FROM config_entries
), vals AS (
  SELECT r.host, p.component, p.key, p.rule, p.expected, c.tv
  FROM run r JOIN pol p ON p.component = r.component
  LEFT JOIN c ON c.host = r.host AND c.component = p.component AND c.nkey = p.key
), audit_config AS (
  SELECT host, component, key,
    CASE WHEN count(tv) = 0 THEN 'missing'
         WHEN bool_or(tv IS NOT NULL AND NOT (CASE WHEN rule = 'eq' THEN lower(tv) = expected
              ELSE starts_with(lower(tv), 'file:') OR starts_with(lower(tv), 'dir:') OR starts_with(lower(tv), 'keyring:') END)) THEN 'violation'
         ELSE 'ok' END AS status,
    coalesce(list_sort(list(DISTINCT tv) FILTER (WHERE tv IS NOT NULL)), []) AS "values"
  FROM vals GROUP BY host, component, key
), audit_keytab_modes AS (
  SELECT host, path, mode,
    CASE WHEN mode IS NULL THEN 'unknown'
         WHEN regexp_full_match(trim(mode), '[0-7]{1,4}') AND lpad(trim(mode), 4, '0') = '0400' THEN 'ok'
         ELSE 'bad_mode' END AS status
  FROM (SELECT host, path, max(mode) AS mode FROM keytab_entries GROUP BY host, path)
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
), er AS (
  SELECT host, principal,
    CASE WHEN starts_with(lower(enctype), 'des3-') THEN 2 WHEN starts_with(lower(enctype), 'des-') THEN 1
         WHEN starts_with(lower(enctype), 'arcfour-') OR starts_with(lower(enctype), 'rc4-') THEN 3
         WHEN starts_with(lower(enctype), 'aes') THEN 4 END AS rk
  FROM keytab_entries
), ea AS (SELECT host, principal, min(rk) AS lo, max(rk) AS hi, bool_or(rk IS NULL) AS unrec FROM er GROUP BY host, principal
), audit_enctypes AS (
  SELECT host, principal,
    CASE lo WHEN 1 THEN 'DES' WHEN 2 THEN '3DES' WHEN 3 THEN 'RC4' WHEN 4 THEN 'AES' END AS weakest,
    CASE hi WHEN 1 THEN 'DES' WHEN 2 THEN '3DES' WHEN 3 THEN 'RC4' WHEN 4 THEN 'AES' END AS strongest,
    CASE WHEN unrec THEN 'unknown' WHEN coalesce(hi, 0) < 4 THEN 'weak_only' WHEN lo < 4 THEN 'mixed' ELSE 'ok' END AS status
  FROM ea
), need AS (
  SELECT host, CASE role WHEN 'dn' THEN 'dn' WHEN 'nm' THEN 'nm' WHEN 'hs2' THEN 'hive' WHEN 'hms' THEN 'hive' WHEN 'kyuubi' THEN 'kyuubi'
    WHEN 'zk' THEN 'zookeeper' WHEN 'rm' THEN 'rm' WHEN 'nn' THEN 'nn' WHEN 'gw' THEN 'spark' WHEN 'kdc' THEN 'kadmin' END
    || '/' || regexp_replace(lower(fqdn), '\.$', '') || '@' || upper(cluster) || '.EXAMPLE.NET' AS principal
  FROM hosts
), missing_principals AS (
  SELECT host, principal, 'missing' AS status FROM need
  WHERE principal IS NOT NULL AND NOT EXISTS (SELECT 1 FROM keytab_entries k WHERE k.host = need.host AND k.principal = need.principal)
), audit_long_jobs AS (
  SELECT run_id, host, run_as, runtime_s,
    CASE WHEN has_keytab = false AND runtime_s > 7 * 86400 THEN 'needs_keytab' ELSE 'ok' END AS status
  FROM (SELECT *, ((epoch_us(coalesce(ended_at, TIMESTAMPTZ '2026-03-31 00:00:00+00')) - epoch_us(started_at)) / 1e6) AS runtime_s FROM query_runs)
), audit_proxy_users AS (
  SELECT run_id, host, proxy_user, run_as, CASE WHEN proxy_user IN ('hive', 'kyuubi') THEN 'ok' ELSE 'ungranted' END AS status
  FROM query_runs WHERE proxy_user IS NOT NULL),
fleet_doctor AS (
  SELECT 'clock_skew' AS "check", host, host AS subject, status FROM audit_clock_skew WHERE status <> 'ok'
  UNION ALL SELECT 'dns', host, host, status FROM audit_dns WHERE status <> 'ok'
  UNION ALL SELECT 'jce', host, host, status FROM audit_jce WHERE status <> 'ok'
  UNION ALL SELECT 'config', host, component || '/' || key, status FROM audit_config WHERE status <> 'ok'
  UNION ALL SELECT 'keytab_mode', host, path, status FROM audit_keytab_modes WHERE status <> 'ok'
  UNION ALL SELECT 'kvno', host, path || ' ' || principal, status FROM audit_kvno WHERE status <> 'ok'
  UNION ALL SELECT 'enctype', host, principal, status FROM audit_enctypes WHERE status <> 'ok'
  UNION ALL SELECT 'missing_principal', host, principal, status FROM missing_principals WHERE status <> 'ok'
  UNION ALL SELECT 'long_job', host, CAST(run_id AS VARCHAR), status FROM audit_long_jobs WHERE status <> 'ok'
  UNION ALL SELECT 'proxy_user', host, CAST(run_id AS VARCHAR), status FROM audit_proxy_users WHERE status <> 'ok'), t AS (SELECT f.*, hh.cluster FROM fleet_doctor f LEFT JOIN hosts hh ON hh.host = f.host)
SELECT CASE grouping(cluster, "check") WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS node_level, cluster, "check",
  count(*) AS findings, count(DISTINCT host) AS hosts, count(*) FILTER (WHERE status = 'unknown') AS unknown
FROM t GROUP BY ROLLUP (cluster, "check")
