WITH er AS (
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
)
SELECT * FROM audit_enctypes
