WITH f AS (SELECT DISTINCT principal, host, path FROM keytab_entries)
SELECT principal, count(DISTINCT host) AS hosts, list_sort(list(DISTINCT host)) AS host_list, count(*) AS paths
FROM f GROUP BY principal HAVING count(DISTINCT host) >= 2
