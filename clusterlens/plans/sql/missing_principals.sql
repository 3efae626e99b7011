WITH need AS (
  SELECT host, CASE role WHEN 'dn' THEN 'dn' WHEN 'nm' THEN 'nm' WHEN 'hs2' THEN 'hive' WHEN 'hms' THEN 'hive' WHEN 'kyuubi' THEN 'kyuubi'
    WHEN 'zk' THEN 'zookeeper' WHEN 'rm' THEN 'rm' WHEN 'nn' THEN 'nn' WHEN 'gw' THEN 'spark' WHEN 'kdc' THEN 'kadmin' END
    || '/' || regexp_replace(lower(fqdn), '\.$', '') || '@' || upper(cluster) || '.EXAMPLE.NET' AS principal
  FROM hosts
), missing_principals AS (
  SELECT host, principal, 'missing' AS status FROM need
  WHERE principal IS NOT NULL AND NOT EXISTS (SELECT 1 FROM keytab_entries k WHERE k.host = need.host AND k.principal = need.principal)
)
SELECT * FROM missing_principals
