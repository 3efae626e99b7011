WITH v AS (
  SELECT DISTINCT c.host, c.component, trim(c.key) AS key, lower(trim(c.value)) AS value, h.cluster, h.role
  FROM config_entries c JOIN hosts h ON h.host = c.host WHERE c.value IS NOT NULL),
pv AS (SELECT cluster, role, component, key, value, count(*) AS n FROM v GROUP BY ALL),
maj AS (SELECT cluster, role, component, key, first(value ORDER BY n DESC, value) AS majority_value, max(n) AS hosts_with_majority FROM pv GROUP BY ALL),
ph AS (SELECT host, cluster, role, component, key, list_sort(list(value)) AS host_values FROM v GROUP BY ALL),
ig AS (SELECT cluster, role, component, key, count(*) AS hosts_in_group FROM ph GROUP BY ALL)
SELECT ph.host, ph.cluster, ph.role, ph.component, ph.key, maj.majority_value, ph.host_values, ig.hosts_in_group, maj.hosts_with_majority
FROM ph JOIN maj USING (cluster, role, component, key) JOIN ig USING (cluster, role, component, key)
WHERE ph.host_values <> [maj.majority_value]
