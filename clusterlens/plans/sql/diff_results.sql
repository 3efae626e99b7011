WITH lft AS (SELECT principal, kvno, count(*) AS n FROM principal_keys WHERE kdc = 'kdc01' GROUP BY ALL),
rgt AS (SELECT principal, kvno, count(*) AS n FROM principal_keys WHERE kdc = 'kdc02' GROUP BY ALL)
SELECT CASE WHEN coalesce(lft.n, 0) > coalesce(rgt.n, 0) THEN 'only_left' ELSE 'only_right' END AS side,
  CASE WHEN lft.n IS NOT NULL THEN lft.principal ELSE rgt.principal END AS principal,
  CASE WHEN lft.n IS NOT NULL THEN lft.kvno ELSE rgt.kvno END AS kvno,
  abs(coalesce(lft.n, 0) - coalesce(rgt.n, 0))::BIGINT AS copies
FROM lft FULL JOIN rgt ON lft.principal IS NOT DISTINCT FROM rgt.principal AND lft.kvno IS NOT DISTINCT FROM rgt.kvno
WHERE coalesce(lft.n, 0) <> coalesce(rgt.n, 0)
