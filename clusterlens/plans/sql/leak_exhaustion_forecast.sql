WITH s AS (SELECT DISTINCT host, process, ts, heap_mb, rss_mb, threads FROM process_metrics WHERE heap_mb IS NOT NULL AND rss_mb IS NOT NULL),
x AS (SELECT host, process, ts, (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00')) / 86400e6 AS x, rss_mb - heap_mb AS y FROM s),
fit AS (SELECT host, process, count(*) AS points, count(DISTINCT ts) AS times,
  CASE WHEN count(DISTINCT ts) >= 3 THEN regr_slope(y, x) END AS slope_mb_per_day,
  CASE WHEN count(DISTINCT ts) >= 3 AND min(y) <> max(y) THEN power(corr(x, y), 2) END AS r2, avg(x) AS mx, avg(y) AS my
  FROM x GROUP BY host, process), f AS (
  SELECT host, process, slope_mb_per_day AS slope, my - slope_mb_per_day * mx + slope_mb_per_day * 30 AS fitted_mb
  FROM fit WHERE slope_mb_per_day >= 10 AND r2 >= 0.8),
g AS (SELECT *, CASE WHEN fitted_mb >= 4096 THEN 0.0 ELSE (4096 - fitted_mb) / slope END AS days_left FROM f)
SELECT host, process, fitted_mb, days_left, make_timestamp(epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') + round(days_left * 86400e6)::BIGINT) AS exhausts_at FROM g
