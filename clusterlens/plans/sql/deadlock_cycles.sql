WITH RECURSIVE l AS (
  SELECT DISTINCT snapshot_id, host, owner, resource, lower(trim(state)) AS st
  FROM lock_snapshots WHERE lower(trim(state)) IN ('held', 'waiting')
), we AS (
  SELECT w.snapshot_id, w.owner AS src, h.owner AS dst, h.resource
  FROM l w JOIN l h ON w.snapshot_id = h.snapshot_id AND w.resource = h.resource
  WHERE w.st = 'waiting' AND h.st = 'held' AND w.owner <> h.owner
), e AS (SELECT DISTINCT snapshot_id, src, dst FROM we), paths(snapshot_id, start, node, len) AS (
  SELECT snapshot_id, src, dst, 1 FROM e
  UNION
  SELECT p.snapshot_id, p.start, e.dst, p.len + 1 FROM paths p JOIN e ON e.snapshot_id = p.snapshot_id AND e.src = p.node
  WHERE p.len < 6 AND p.node <> p.start
)
SELECT snapshot_id, start AS owner, min(len)::INT AS cycle_len FROM paths WHERE node = start GROUP BY snapshot_id, start
