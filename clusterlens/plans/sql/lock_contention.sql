WITH l AS (
  SELECT DISTINCT snapshot_id, host, owner, resource, lower(trim(state)) AS st
  FROM lock_snapshots WHERE lower(trim(state)) IN ('held', 'waiting')
), we AS (
  SELECT w.snapshot_id, w.owner AS src, h.owner AS dst, h.resource
  FROM l w JOIN l h ON w.snapshot_id = h.snapshot_id AND w.resource = h.resource
  WHERE w.st = 'waiting' AND h.st = 'held' AND w.owner <> h.owner
), e AS (SELECT DISTINCT snapshot_id, src, dst FROM we)
SELECT we.snapshot_id, sh.host, we.resource, we.dst AS holder, count(DISTINCT we.src) AS waiters
FROM we JOIN (SELECT snapshot_id, min(host) AS host FROM lock_snapshots GROUP BY snapshot_id) sh USING (snapshot_id)
GROUP BY we.snapshot_id, sh.host, we.resource, we.dst
