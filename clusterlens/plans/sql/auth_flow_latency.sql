WITH evd AS (
  SELECT event_id, ts, ingested_at, host, component, level, principal, kvno, flow_id, message
  FROM service_logs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), steps AS (
  SELECT event_id, flow_id, ts, upper(regexp_extract(message, '^\s*(\S+)', 1)) AS step
  FROM evd WHERE flow_id IS NOT NULL
), ft AS (
  SELECT flow_id, min(ts) FILTER (WHERE step = 'AS_REQ') AS t1, min(ts) FILTER (WHERE step = 'AS_REP') AS t2,
    min(ts) FILTER (WHERE step = 'TGS_REQ') AS t3, min(ts) FILTER (WHERE step = 'TGS_REP') AS t4,
    min(ts) FILTER (WHERE step = 'AP_REQ') AS t5, min(ts) FILTER (WHERE step = 'AP_REP') AS t6
  FROM steps GROUP BY flow_id
), fr AS (
  SELECT *, CASE WHEN t1 IS NULL THEN 0 WHEN t2 IS NULL OR t2 < t1 THEN 1 WHEN t3 IS NULL OR t3 < t2 THEN 2
    WHEN t4 IS NULL OR t4 < t3 THEN 3 WHEN t5 IS NULL OR t5 < t4 THEN 4 WHEN t6 IS NULL OR t6 < t5 THEN 5 ELSE 6 END AS reached
  FROM ft), lat AS (SELECT CAST(timezone('UTC', t1) AS DATE) AS day, ((epoch_us(t6) - epoch_us(t1)) / 1e6) AS l FROM fr WHERE reached = 6)
SELECT day, count(*) AS flows, quantile_cont(l, 0.5) AS median_s, quantile_cont(l, 0.95) AS p95_s, max(l) AS max_s FROM lat GROUP BY day
