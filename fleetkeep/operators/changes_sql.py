"""SQL statements of the table-change jobs, over the stored tables by name."""

DELETE_SETTINGS_BY_NAME_SQL = """
SELECT * FROM const_entries
WHERE name IS NULL OR lower(name) NOT IN ('main_version_last_install', 'main_not_installed', 'main_lang_default')
"""

STAMP_INSTALLED_VERSION_SQL = """
SELECT * FROM const_entries c
WHERE c.name IS NULL OR lower(c.name) NOT IN ('main_version_last_install', 'main_not_installed')
   OR c.instance_id NOT IN (SELECT instance_id FROM deployments)
UNION ALL
SELECT NULL, instance_id, 'MAIN_VERSION_LAST_INSTALL', app_version, 'chaine', 0, NULL, 0, NULL
FROM deployments WHERE app_version IS NOT NULL
"""

DETACH_CLOSED_COMPANIES_SQL = """
SELECT a.member_id, a.instance_id,
       CASE WHEN a.fk_soc IN (SELECT soc_id FROM thirdparties WHERE status = 0) THEN NULL ELSE a.fk_soc END AS fk_soc,
       a.login, a.datec
FROM adherents a
"""

ORPHAN_MEMBER_LINKS_SQL = """
SELECT member_id, instance_id, fk_soc FROM adherents a
WHERE fk_soc IS NOT NULL AND NOT EXISTS (SELECT 1 FROM thirdparties t WHERE t.soc_id = a.fk_soc)
"""
