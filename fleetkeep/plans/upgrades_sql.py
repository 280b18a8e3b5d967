"""SQL statements of the start-up planning jobs, over the stored tables by name."""

from fleetkeep.operators.env_sql import RESOLVE_ENV_SETTINGS_SQL
from fleetkeep.operators.settings_sql import INSTALLED_VERSIONS_SQL

_YES = "coalesce(lower({c}) IN ('1', 'yes', 'true'), false)"
_NAT = r"regexp_full_match({c}, '[0-9]+(\.[0-9]+)*')"
_PARTS = "list_transform(string_split({c}, '.'), lambda p: CAST(p AS HUGEINT))"


def _newer(a: str, b: str) -> str:
    return (f"coalesce(CASE WHEN {_NAT.format(c=a)} AND {_NAT.format(c=b)} "
            f"THEN {_PARTS.format(c=a)} > {_PARTS.format(c=b)} END, false)")


def _newer_major(a: str, b: str) -> str:
    return (f"coalesce(CASE WHEN {_NAT.format(c=a)} AND {_NAT.format(c=b)} "
            f"THEN {_PARTS.format(c=a)}[1] > {_PARTS.format(c=b)}[1] END, false)")


PARSE_ENV_FLAGS_SQL = f"""
SELECT instance_id, {_YES.format(c='auto_install')} AS auto_install,
       {_YES.format(c='cron_worker')} AS cron_worker, {_YES.format(c='restore_flag')} AS restore_flag
FROM deployments
"""

COMPARE_APP_VERSIONS_SQL = f"""
WITH iv AS ({INSTALLED_VERSIONS_SQL})
SELECT d.instance_id, d.app_version, iv.version AS installed_version,
       {_newer('d.app_version', 'iv.version')} AS newer_full,
       {_newer_major('d.app_version', 'iv.version')} AS newer_major
FROM deployments d LEFT JOIN iv USING (instance_id)
"""

PLAN_UPGRADES_SQL = f"""
WITH iv AS ({INSTALLED_VERSIONS_SQL}),
j AS (
  SELECT d.*, iv.version AS installed_version,
         CASE WHEN NOT {_YES.format(c='d.auto_install')} OR {_YES.format(c='d.cron_worker')}
                   OR coalesce(d.locked, false) OR coalesce(d.db_type = 'pgsql', false) THEN 'skip'
              WHEN iv.version IS NULL THEN
                   CASE WHEN {_YES.format(c='d.restore_flag')} THEN 'restore' ELSE 'initialize' END
              WHEN {_newer('d.app_version', 'iv.version')} THEN 'migrate'
              ELSE 'none' END AS action
  FROM deployments d LEFT JOIN iv USING (instance_id)
)
SELECT instance_id, action, installed_version,
       CASE WHEN action = 'migrate' THEN
            string_split(app_version, '.')[1] || '.' || coalesce(string_split(app_version, '.')[2], '0') || '.0'
       END AS target_version
FROM j
"""

ACTION_SUMMARY_SQL = f"""
WITH p AS ({PLAN_UPGRADES_SQL})
SELECT p.action, d.db_type, count(*) AS instances
FROM p JOIN deployments d USING (instance_id) GROUP BY p.action, d.db_type
"""

DUMP_FILE_NAMES_SQL = f"""
WITH p AS ({PLAN_UPGRADES_SQL}), r AS ({RESOLVE_ENV_SETTINGS_SQL})
SELECT p.instance_id,
       'mysqldump_' || coalesce(r.value, 'erp') || '_' || p.installed_version || '_2026-12-31.sql' AS name
FROM p LEFT JOIN r ON r.instance_id = p.instance_id AND r.name = 'DB_NAME'
                    AND r.status IN ('direct', 'file', 'default')
WHERE p.action = 'migrate'
"""
