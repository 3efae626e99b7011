WITH audit_proxy_users AS (
  SELECT run_id, host, proxy_user, run_as, CASE WHEN proxy_user IN ('hive', 'kyuubi') THEN 'ok' ELSE 'ungranted' END AS status
  FROM query_runs WHERE proxy_user IS NOT NULL)
SELECT * FROM audit_proxy_users
