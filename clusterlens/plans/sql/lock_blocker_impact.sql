WITH RECURSIVE l AS (
  SELECT DISTINCT snapshot_id, host, owner, resource, lower(trim(state)) AS st
  FROM lock_snapshots WHERE lower(trim(state)) IN ('held', 'waiting')
), we AS (
  SELECT w.snapshot_id, w.owner AS src, h.owner AS dst, h.resource
  FROM l w JOIN l h ON w.snapshot_id = h.snapshot_id AND w.resource = h.resource
  WHERE w.st = 'waiting' AND h.st = 'held' AND w.owner <> h.owner
), e AS (SELECT DISTINCT snapshot_id, src, dst FROM we), paths(snapshot_id, src, dst) AS (
  SELECT snapshot_id, src, dst FROM e
  UNION
  SELECT p.snapshot_id, p.src, e.dst FROM paths p JOIN e ON e.snapshot_id = p.snapshot_id AND e.src = p.dst
)
SELECT d.snapshot_id, d.owner, d.direct_waiters, t.blocked_total, t.in_cycle
FROM (SELECT snapshot_id, dst AS owner, count(DISTINCT src) AS direct_waiters FROM e GROUP BY ALL) d
LEFT JOIN (SELECT snapshot_id, dst AS owner, count(DISTINCT src) FILTER (WHERE src <> dst) AS blocked_total,
                  bool_or(src = dst) AS in_cycle FROM paths GROUP BY ALL) t USING (snapshot_id, owner)
