WITH k AS (SELECT DISTINCT host, path, principal, kvno FROM keytab_entries
), cur AS (
  SELECT principal, kvno AS kdc_kvno FROM (
    SELECT principal, kvno, row_number() OVER (PARTITION BY principal ORDER BY changed_at DESC, kvno DESC) AS rn
    FROM principal_keys WHERE kdc = 'kdc01' AND changed_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00') WHERE rn = 1
), audit_kvno AS (
  SELECT host, path, principal, max(kvno)::INT AS keytab_kvno, max(kdc_kvno)::INT AS kdc_kvno,
    CASE WHEN max(kdc_kvno) IS NULL THEN 'not_in_kdc' WHEN bool_or(kvno = kdc_kvno) THEN 'ok'
         WHEN max(kvno) < max(kdc_kvno) THEN 'stale' ELSE 'ahead' END AS status
  FROM k LEFT JOIN cur USING (principal) GROUP BY host, path, principal
)
SELECT * FROM audit_kvno
