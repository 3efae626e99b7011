WITH pol(component, key, rule, expected) AS (VALUES
  ('krb5', 'rdns', 'eq', 'false'), ('krb5', 'dns_lookup_kdc', 'eq', 'false'), ('krb5', 'udp_preference_limit', 'eq', '1'),
  ('krb5', 'default_ccache_name', 'prefix', ''), ('hadoop', 'hadoop.security.authentication', 'eq', 'kerberos'),
  ('hive', 'hive.server2.authentication', 'eq', 'kerberos')
), c AS (SELECT host, component, lower(trim(key)) AS nkey, trim(value) AS tv FROM config_entries
), run AS (SELECT DISTINCT host, component FROM config_entries
), vals AS (
  SELECT r.host, p.component, p.key, p.rule, p.expected, c.tv
  FROM run r JOIN pol p ON p.component = r.component
  LEFT JOIN c ON c.host = r.host AND c.component = p.component AND c.nkey = p.key
), audit_config AS (
  SELECT host, component, key,
    CASE WHEN count(tv) = 0 THEN 'missing'
         WHEN bool_or(tv IS NOT NULL AND NOT (CASE WHEN rule = 'eq' THEN lower(tv) = expected
              ELSE starts_with(lower(tv), 'file:') OR starts_with(lower(tv), 'dir:') OR starts_with(lower(tv), 'keyring:') END)) THEN 'violation'
         ELSE 'ok' END AS status,
    coalesce(list_sort(list(DISTINCT tv) FILTER (WHERE tv IS NOT NULL)), []) AS "values"
  FROM vals GROUP BY host, component, key
)
SELECT * FROM audit_config
