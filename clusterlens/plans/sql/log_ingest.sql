WITH ll AS (SELECT DISTINCT host, path, line_no, regexp_replace(line, '\r$', '') AS x FROM log_lines),
pl AS (SELECT host, path, line_no, x,
  regexp_full_match(x, '(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) (\S+) \[([^\]\s]+)\] (.*)') AS c1,
  regexp_full_match(x, '(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})Z (\S+) ([^\s:]+): (.*)') AS c2 FROM ll),
pt AS (SELECT *, CASE WHEN c1 THEN try_strptime(regexp_extract(x, '^(\S+ \S+)', 1), '%Y-%m-%d %H:%M:%S,%g')
                      WHEN c2 THEN try_strptime(regexp_extract(x, '^(\S+)Z', 1), '%Y-%m-%dT%H:%M:%S') END AS t FROM pl),
log_ingest AS (
  SELECT host, path, line_no, t IS NOT NULL AS parsed, t AS ts,
    CASE WHEN t IS NULL THEN NULL WHEN c1 THEN upper(regexp_extract(x, '^(\S+) (\S+) (\S+)', 3)) ELSE upper(regexp_extract(x, '^(\S+) (\S+)', 2)) END AS level,
    CASE WHEN t IS NULL THEN NULL WHEN c1 THEN regexp_extract(x, '^\S+ \S+ \S+ \[([^\]\s]+)\] ', 1) ELSE regexp_extract(x, '^\S+ \S+ ([^\s:]+): ', 1) END AS component,
    CASE WHEN t IS NULL THEN NULL WHEN c1 THEN regexp_extract(x, '^\S+ \S+ \S+ \[[^\]\s]+\] (.*)$', 1) ELSE regexp_extract(x, '^\S+ \S+ [^\s:]+: (.*)$', 1) END AS message
  FROM pt)
SELECT * FROM log_ingest
