"""SQL statements of the configuration jobs, over the stored tables by name."""

RESOLVE_ENV_SETTINGS_SQL = r"""
WITH s AS (
  SELECT instance_id, name,
         NULLIF(direct_value, '') AS d,
         NULLIF(regexp_replace(file_value, '\n+$', ''), '') AS f,
         NULLIF(default_value, '') AS df
  FROM env_settings
)
SELECT instance_id, name,
       CASE WHEN d IS NOT NULL AND f IS NOT NULL THEN NULL ELSE coalesce(d, f, df) END AS value,
       CASE WHEN d IS NOT NULL AND f IS NOT NULL THEN 'conflict'
            WHEN d IS NOT NULL THEN 'direct' WHEN f IS NOT NULL THEN 'file'
            WHEN df IS NOT NULL THEN 'default' ELSE 'unset' END AS status
FROM s
"""

CHECK_REQUIRED_SETTINGS_SQL = f"""
WITH r AS ({RESOLVE_ENV_SETTINGS_SQL}),
req(name) AS (VALUES ('DB_HOST'), ('DB_USER'), ('DB_PASS'), ('DB_NAME')),
miss AS (
  SELECT d.instance_id, req.name FROM deployments d CROSS JOIN req
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.instance_id = d.instance_id AND r.name = req.name
                    AND r.status IN ('direct', 'file', 'default'))
)
SELECT d.instance_id,
       coalesce((SELECT list_sort(list(m.name)) FROM miss m WHERE m.instance_id = d.instance_id), []) AS missing,
       NOT EXISTS (SELECT 1 FROM miss m WHERE m.instance_id = d.instance_id) AS ok
FROM deployments d
"""
