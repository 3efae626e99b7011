WITH pe AS (SELECT event_id, arg_min(component, ingested_at) AS component, arg_min(ts, ingested_at) AS ts, min(ingested_at) AS fi,
  count(DISTINCT ingested_at) AS copies FROM service_logs GROUP BY event_id),
d AS (SELECT component, (epoch_us(fi) - epoch_us(ts)) / 1e6 AS d, copies FROM pe),
a AS (SELECT component, count(*) AS events, list_sort(list(d)) AS ds, max(d) AS max_delay_s,
  count(*) FILTER (WHERE d > 3600) AS over_1h, count(*) FILTER (WHERE copies > 1) AS redelivered FROM d GROUP BY component)
SELECT component, events, ds[greatest(ceil(0.5 * events), 1)::BIGINT] AS p50_s, ds[greatest(ceil(0.95 * events), 1)::BIGINT] AS p95_s,
  ds[greatest(ceil(0.99 * events), 1)::BIGINT] AS p99_s, max_delay_s, over_1h, redelivered FROM a
