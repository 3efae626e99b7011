WITH k AS (SELECT DISTINCT kdc, principal, kvno, changed_at FROM principal_keys),
p AS (SELECT principal, kvno, min(changed_at) AS pat FROM k WHERE kdc = 'kdc01' GROUP BY ALL),
reps AS (SELECT DISTINCT kdc FROM principal_keys WHERE kdc <> 'kdc01'),
r AS (SELECT kdc, principal, kvno, min(changed_at) AS rat FROM k WHERE kdc <> 'kdc01' GROUP BY ALL),
j AS (SELECT reps.kdc AS replica, (epoch_us(r.rat) - epoch_us(p.pat)) / 1e6 AS lag FROM p CROSS JOIN reps
      LEFT JOIN r ON r.kdc = reps.kdc AND r.principal = p.principal AND r.kvno = p.kvno)
SELECT replica, count(*) AS changes, count(lag) AS arrived, count(*) - count(lag) AS missing,
  quantile_cont(lag, 0.5) AS median_s, quantile_cont(lag, 0.95) AS p95_s, max(lag) AS max_s FROM j GROUP BY replica
