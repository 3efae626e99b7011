WITH r AS (
  SELECT incident_id, ts, host, lower(trim(stage)) AS st,
    CASE lower(trim(stage)) WHEN 'report' THEN 1 WHEN 'reproduce' THEN 2 WHEN 'probe' THEN 3 WHEN 'locate' THEN 4 WHEN 'fix' THEN 5 END AS o
  FROM incident_events WHERE ts <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
), a AS (
  SELECT incident_id, first(host ORDER BY ts, host) AS host, min(ts) AS opened_at,
    first(st ORDER BY ts DESC, o DESC) FILTER (WHERE o IS NOT NULL) AS last_stage, bool_or(st = 'record') AS closed
  FROM r GROUP BY incident_id)
SELECT incident_id, host, opened_at, last_stage, ((epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(opened_at)) / 1e6) AS age_s FROM a WHERE NOT closed
