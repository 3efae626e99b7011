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
  FROM pt), el AS (
  SELECT host, ts, component, CASE WHEN contains(m, 'clock skew too great') THEN 'SKEW'
           WHEN contains(m, 'no valid credentials') THEN 'NO_CREDS' WHEN contains(m, 'key version') THEN 'KVNO'
           WHEN contains(m, 'not found in realm database') THEN 'NO_SERVER' WHEN contains(m, 'cross-realm') THEN 'TRUST'
           WHEN contains(m, 'http 401') THEN 'HTTP_401' WHEN contains(m, 'outofmemoryerror') THEN 'OOM'
           WHEN contains(m, 'pre-authentication failed') THEN 'PREAUTH' ELSE 'UNKNOWN' END AS error_code
  FROM (SELECT *, lower(regexp_replace(message, '\s+', ' ', 'g')) AS m FROM log_ingest WHERE parsed AND level IN ('ERROR', 'FATAL')))
SELECT component, error_code,
  CASE WHEN error_code IN ('SKEW', 'OOM') THEN 'environment' WHEN error_code IN ('NO_CREDS', 'KVNO', 'HTTP_401', 'PREAUTH') THEN 'credentials'
       WHEN error_code = 'NO_SERVER' THEN 'naming' WHEN error_code = 'TRUST' THEN 'trust' END AS category,
  count(*) AS lines, count(DISTINCT host) AS hosts, min(ts) AS first_seen, max(ts) AS last_seen,
  row_number() OVER (PARTITION BY component ORDER BY count(*) DESC, error_code) AS rank
FROM el GROUP BY component, error_code QUALIFY rank <= 50
