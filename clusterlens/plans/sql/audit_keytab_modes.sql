WITH audit_keytab_modes AS (
  SELECT host, path, mode,
    CASE WHEN mode IS NULL THEN 'unknown'
         WHEN regexp_full_match(trim(mode), '[0-7]{1,4}') AND lpad(trim(mode), 4, '0') = '0400' THEN 'ok'
         ELSE 'bad_mode' END AS status
  FROM (SELECT host, path, max(mode) AS mode FROM keytab_entries GROUP BY host, path)
)
SELECT * FROM audit_keytab_modes
