WITH cur AS (SELECT kdc, principal, first(kvno ORDER BY changed_at DESC, kvno DESC) AS kvno FROM principal_keys GROUP BY kdc, principal),
p AS (SELECT principal, kvno FROM cur WHERE kdc = 'kdc01'),
reps AS (SELECT DISTINCT kdc FROM principal_keys WHERE kdc <> 'kdc01'),
pr AS (SELECT reps.kdc AS replica, p.principal, p.kvno FROM p CROSS JOIN reps),
r AS (SELECT kdc AS replica, principal, kvno FROM cur WHERE kdc <> 'kdc01')
SELECT coalesce(pr.replica, r.replica) AS replica, coalesce(pr.principal, r.principal) AS principal,
  CASE WHEN r.kvno IS NULL THEN 'missing' WHEN pr.kvno IS NULL THEN 'extra' ELSE 'kvno_differs' END AS status,
  pr.kvno::INT AS primary_kvno, r.kvno::INT AS replica_kvno
FROM pr FULL JOIN r ON pr.replica = r.replica AND pr.principal = r.principal WHERE pr.kvno IS DISTINCT FROM r.kvno
