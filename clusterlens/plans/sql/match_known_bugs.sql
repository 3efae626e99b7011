WITH hv AS (
  SELECT host, hive_version, CASE WHEN regexp_full_match(hive_version, '\d+(\.\d+)*')
    THEN list_transform(string_split(hive_version, '.'), lambda x: x::DECIMAL(38, 0)) END AS v FROM hosts),
bugs AS (SELECT * FROM (VALUES ('DEMO-1', [2, 3, 0]::DECIMAL(38, 0)[], [2, 3, 10]::DECIMAL(38, 0)[]),
  ('DEMO-2', [3, 0, 0]::DECIMAL(38, 0)[], NULL), ('DEMO-3', [3, 1, 2]::DECIMAL(38, 0)[], [3, 1, 3]::DECIMAL(38, 0)[])) t(bug_id, lo, hi))
SELECT hv.host, hv.hive_version, bugs.bug_id FROM hv JOIN bugs ON hv.v >= bugs.lo AND (bugs.hi IS NULL OR hv.v < bugs.hi) WHERE hv.v IS NOT NULL
