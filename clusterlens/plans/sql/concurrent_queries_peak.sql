WITH runs AS (
  SELECT run_id, host, epoch_us(started_at) AS s, epoch_us(coalesce(ended_at, TIMESTAMPTZ '2026-03-31 00:00:00+00')) AS e FROM query_runs),
days AS (SELECT DISTINCT host, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS d FROM runs WHERE e > s),
cand AS (
  SELECT host, d, d * 86400000000 AS t FROM days
  UNION SELECT r.host, days.d, r.s FROM runs r JOIN days ON r.host = days.host AND r.s // 86400000000 = days.d),
conc AS (SELECT c.host, c.d, c.t, count(r.run_id) AS n FROM cand c LEFT JOIN runs r ON r.host = c.host AND r.s <= c.t AND r.e > c.t GROUP BY ALL),
st AS (SELECT host, s // 86400000000 AS d, count(*) AS started FROM runs GROUP BY ALL)
SELECT conc.host, CAST(make_timestamp(conc.d * 86400000000) AS DATE) AS day, max(n) AS peak, coalesce(any_value(st.started), 0) AS started
FROM conc LEFT JOIN st ON st.host = conc.host AND st.d = conc.d GROUP BY conc.host, conc.d
