WITH r AS (SELECT host, probe, ok, lag(ok) OVER (PARTITION BY host, probe ORDER BY ts, probe_id) AS prev FROM probe_results WHERE ok IS NOT NULL),
a AS (SELECT host, probe, count(*) AS runs, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> ok) AS flips FROM r GROUP BY host, probe)
SELECT host, probe, runs, flips, CASE WHEN runs > 1 THEN flips / (runs - 1) END AS flip_rate,
  coalesce(runs >= 5 AND flips / (runs - 1) >= 0.3, false) AS flapping FROM a
