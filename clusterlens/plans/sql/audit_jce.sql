WITH jp AS (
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
)
SELECT * FROM audit_jce
