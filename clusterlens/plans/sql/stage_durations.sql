WITH s AS (SELECT incident_id, lower(trim(stage)) AS st, ts FROM incident_events),
t AS (SELECT incident_id, min(ts) FILTER (WHERE st = 'report') AS report, min(ts) FILTER (WHERE st = 'reproduce') AS reproduce, min(ts) FILTER (WHERE st = 'probe') AS probe, min(ts) FILTER (WHERE st = 'locate') AS locate, min(ts) FILTER (WHERE st = 'fix') AS fix, min(ts) FILTER (WHERE st = 'record') AS record FROM s GROUP BY incident_id),
d AS (SELECT 'report' AS fs, ((epoch_us(reproduce) - epoch_us(report)) / 1e6) AS d FROM t
  UNION ALL SELECT 'reproduce' AS fs, ((epoch_us(probe) - epoch_us(reproduce)) / 1e6) AS d FROM t
  UNION ALL SELECT 'probe' AS fs, ((epoch_us(locate) - epoch_us(probe)) / 1e6) AS d FROM t
  UNION ALL SELECT 'locate' AS fs, ((epoch_us(fix) - epoch_us(locate)) / 1e6) AS d FROM t
  UNION ALL SELECT 'fix' AS fs, ((epoch_us(record) - epoch_us(fix)) / 1e6) AS d FROM t)
SELECT p.fs AS from_stage, p.ts2 AS to_stage, count(d.d) AS incidents, quantile_cont(d.d, 0.5) AS median_s, quantile_cont(d.d, 0.95) AS p95_s
FROM (VALUES ('report', 'reproduce'), ('reproduce', 'probe'), ('probe', 'locate'), ('locate', 'fix'), ('fix', 'record')) p(fs, ts2)
LEFT JOIN d ON d.fs = p.fs AND d.d IS NOT NULL GROUP BY p.fs, p.ts2
