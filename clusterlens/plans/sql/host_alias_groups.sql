WITH RECURSIVE links AS (
  SELECT host, 'ip:' || ip AS tok FROM hosts WHERE ip IS NOT NULL
  UNION SELECT host, 'ip:' || forward_ip FROM hosts WHERE forward_ip IS NOT NULL
  UNION SELECT host, 'fq:' || regexp_replace(lower(fqdn), '\.$', '') FROM hosts WHERE fqdn IS NOT NULL),
edges AS (SELECT DISTINCT a.host AS x, b.host AS y FROM links a JOIN links b ON a.tok = b.tok),
reach(x, y) AS (SELECT x, y FROM edges UNION SELECT r.x, e.y FROM reach r JOIN edges e ON e.x = r.y),
comp AS (SELECT x AS host, min(y) AS group_id, count(DISTINCT y) AS group_size FROM reach GROUP BY x)
SELECT host, group_id, group_size FROM comp WHERE group_size >= 2
