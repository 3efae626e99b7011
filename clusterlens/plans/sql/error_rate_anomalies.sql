WITH evd AS (
  SELECT event_id, ts, ingested_at, host, component, level, principal, kvno, flow_id, message
  FROM service_logs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), ev AS (SELECT event_id, host, ts, level FROM evd),
span AS (SELECT host, min(epoch_us(ts) // 3600000000) AS h0, max(epoch_us(ts) // 3600000000) AS h1 FROM ev GROUP BY host),
series AS (SELECT host, unnest(range(h0, h1 + 1)) AS h FROM span),
errs AS (SELECT host, epoch_us(ts) // 3600000000 AS h, count(*) AS n FROM ev WHERE upper(trim(level)) IN ('ERROR', 'FATAL') GROUP BY ALL),
f AS (SELECT s.host, s.h, coalesce(e.n, 0) AS errors FROM series s LEFT JOIN errs e ON e.host = s.host AND e.h = s.h),
b AS (SELECT host, h, errors, avg(errors) OVER w AS bm, stddev_pop(errors) OVER w AS bs, count(*) OVER w AS k
      FROM f WINDOW w AS (PARTITION BY host ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT host, make_timestamp(h * 3600000000) AS hour, errors, bm AS baseline_mean, bs AS baseline_std,
  CASE WHEN bs <> 0 THEN (errors - bm) / bs END AS z
FROM b WHERE k = 24 AND errors > bm + 3 * bs AND errors >= 5
