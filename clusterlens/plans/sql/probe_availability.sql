SELECT *, CASE WHEN passed + failed > 0 THEN passed / (passed + failed) END AS availability FROM (
  SELECT host, probe, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS runs, count(*) FILTER (WHERE ok) AS passed,
    count(*) FILTER (WHERE NOT ok) AS failed, count(*) FILTER (WHERE ok IS NULL) AS no_verdict
  FROM probe_results GROUP BY ALL)
