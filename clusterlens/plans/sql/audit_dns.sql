WITH h AS (
  SELECT host, fqdn, ip, forward_ip, reverse_name,
    regexp_replace(lower(fqdn), '\.$', '') AS nf, regexp_replace(lower(reverse_name), '\.$', '') AS nr
  FROM hosts)
SELECT host, fqdn,
  CASE WHEN NOT contains(nf, '.') THEN 'not_fqdn' WHEN forward_ip IS NULL THEN 'no_forward'
       WHEN reverse_name IS NULL THEN 'no_reverse' WHEN forward_ip <> ip OR nr <> nf THEN 'mismatch' ELSE 'ok' END AS status
FROM h
