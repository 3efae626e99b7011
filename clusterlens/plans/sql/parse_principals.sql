WITH n AS (SELECT DISTINCT host, principal FROM keytab_entries),
j AS (SELECT n.host, n.principal, regexp_replace(lower(h.fqdn), '\.$', '') AS hf FROM n LEFT JOIN hosts h ON h.host = n.host),
p AS (SELECT *, regexp_full_match(principal, '([^/@]+)(/([^/@]+))?@([^/@]+)') AS wf,
  regexp_extract(principal, '^([^/@]+)(/([^/@]+))?@([^/@]+)$', 1) AS pr, regexp_extract(principal, '^([^/@]+)(/([^/@]+))?@([^/@]+)$', 2) AS slash,
  regexp_extract(principal, '^([^/@]+)(/([^/@]+))?@([^/@]+)$', 3) AS inst, regexp_extract(principal, '^([^/@]+)(/([^/@]+))?@([^/@]+)$', 4) AS rlm FROM j),
q AS (SELECT *, wf AND slash <> '' AND inst = '_HOST' AS expanded FROM p),
r AS (SELECT *, wf AND NOT (expanded AND hf IS NULL) AS valid FROM q)
SELECT host, principal, CASE WHEN valid THEN pr END AS "primary",
  CASE WHEN valid THEN (CASE WHEN expanded THEN hf WHEN slash <> '' THEN inst END) END AS instance,
  CASE WHEN valid THEN rlm END AS realm, expanded, valid FROM r
