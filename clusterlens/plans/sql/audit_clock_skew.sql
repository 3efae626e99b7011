SELECT host, clock_offset_s AS offset_s,
  CASE WHEN clock_offset_s IS NULL THEN 'unknown' WHEN abs(clock_offset_s) > 300 THEN 'skewed' ELSE 'ok' END AS status
FROM hosts
