WITH RECURSIVE tedges AS (
  SELECT DISTINCT regexp_extract(principal, '^krbtgt/([^@]+)@(.+)$', 2) AS src, regexp_extract(principal, '^krbtgt/([^@]+)@(.+)$', 1) AS dst
  FROM principal_keys WHERE kdc = 'kdc01' AND regexp_matches(principal, '^krbtgt/([^@]+)@(.+)$')
), te AS (SELECT * FROM tedges WHERE src <> dst
), tpaths(src, dst, hops) AS (
  SELECT src, dst, 1 FROM te
  UNION
  SELECT p.src, te.dst, p.hops + 1 FROM tpaths p JOIN te ON te.src = p.dst WHERE p.hops < 4
), trust_paths AS (SELECT src AS src_realm, dst AS dst_realm, min(hops)::INT AS hops FROM tpaths WHERE src <> dst GROUP BY src, dst)
SELECT * FROM trust_paths
