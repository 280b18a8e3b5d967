"""Plain SQL statements of the settings jobs, written against the stored tables by name.

They state the same results as the DataFrame jobs in ``settings.py`` in
portable SQL and serve as independent checks of them.
"""

# A version part of value 0..255, leading zeros allowed.
_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# Packed key of ``value``: up to four parts base 256, NULL when malformed.
VERSION_KEY_EXPR = rf"""
CASE WHEN regexp_full_match(value, '{_PART}(?:\.{_PART}){{0,3}}') THEN
      TRY_CAST(string_split(value, '.')[1] AS BIGINT) * 16777216
    + COALESCE(TRY_CAST(string_split(value, '.')[2] AS BIGINT), 0) * 65536
    + COALESCE(TRY_CAST(string_split(value, '.')[3] AS BIGINT), 0) * 256
    + COALESCE(TRY_CAST(string_split(value, '.')[4] AS BIGINT), 0)
END"""

SELECT_VERSION_SETTINGS_SQL = """
SELECT rowid, instance_id, name, value FROM const_entries
WHERE entity = 0 AND lower(name) IN ('main_version_last_install', 'main_version_last_upgrade')
"""

VERSION_KEYS_SQL = f"""
SELECT rowid, instance_id, value, {VERSION_KEY_EXPR} AS version_key FROM const_entries
WHERE lower(name) IN ('main_version_last_install', 'main_version_last_upgrade')
"""

INSTALLED_VERSIONS_SQL = f"""
WITH cand AS (
  SELECT instance_id, value, {VERSION_KEY_EXPR} AS vk FROM const_entries
  WHERE entity = 0 AND lower(name) IN ('main_version_last_install', 'main_version_last_upgrade')
), ranked AS (
  SELECT instance_id, value AS version, vk AS version_key,
         row_number() OVER (PARTITION BY instance_id
                            ORDER BY vk DESC NULLS LAST, value DESC NULLS LAST) AS rn
  FROM cand
)
SELECT instance_id, version, version_key FROM ranked WHERE rn = 1
"""

INSTALLED_VERSION_HISTOGRAM_SQL = f"""
WITH iv AS ({INSTALLED_VERSIONS_SQL})
SELECT TRY_CAST(NULLIF(regexp_extract(version, '^([0-9]+)', 1), '') AS BIGINT) AS major,
       count(*) AS instances
FROM iv GROUP BY 1
"""

DEDUPE_SETTINGS_SQL = "SELECT DISTINCT * FROM const_entries"

SETTING_VALUE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM const_entries),
w AS (
  SELECT rowid, instance_id, entity, name, tms, value,
         lag(value) OVER (PARTITION BY instance_id, entity, name ORDER BY tms, rowid) AS previous_value,
         row_number() OVER (PARTITION BY instance_id, entity, name ORDER BY tms, rowid) AS rn
  FROM d
)
SELECT rowid, instance_id, entity, name, tms, value, previous_value FROM w
WHERE rn = 1 OR value IS DISTINCT FROM previous_value
"""

SETTING_NAME_COLLISIONS_SQL = """
WITH d AS (SELECT DISTINCT rowid, instance_id, entity, name, value FROM const_entries)
SELECT instance_id, entity, lower(name) AS name_lower, count(DISTINCT rowid) AS rows,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       list_sort(list_distinct(list(name))) AS names
FROM d GROUP BY instance_id, entity, lower(name)
HAVING count(DISTINCT rowid) >= 2
"""

SETTINGS_DRIFT_SQL = f"""
WITH iv AS ({INSTALLED_VERSIONS_SQL}),
latest AS (
  SELECT instance_id, entity, lower(name) AS name, value,
         row_number() OVER (PARTITION BY instance_id, entity, lower(name) ORDER BY tms DESC, rowid DESC) AS rn
  FROM const_entries
), s AS (
  SELECT latest.instance_id, entity, name, value, version
  FROM latest JOIN iv ON latest.instance_id = iv.instance_id WHERE rn = 1 AND version IS NOT NULL
), counts AS (
  SELECT version, entity, name, value, count(*) AS n FROM s GROUP BY version, entity, name, value
), usual AS (
  SELECT *, sum(n) OVER (PARTITION BY version, entity, name) AS deployments,
         row_number() OVER (PARTITION BY version, entity, name ORDER BY n DESC, value DESC NULLS LAST) AS rn
  FROM counts
)
SELECT s.instance_id, s.entity, s.name, s.version, s.value, u.value AS usual_value,
       CAST(u.deployments AS BIGINT) AS deployments, u.n AS agreeing
FROM s JOIN usual u ON s.version = u.version AND s.entity = u.entity AND s.name = u.name AND u.rn = 1
WHERE s.value IS DISTINCT FROM u.value
"""
