"""SQL statements of the file-store jobs, over the stored tables by name."""

CURRENT_FILES_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY instance_id, path ORDER BY modified_at DESC, file_id DESC) AS rn
  FROM file_store
) WHERE rn = 1
"""

LATEST_FILE_VERSIONS_SQL = f"""
SELECT instance_id, path, file_id, octet_length(content)::BIGINT AS length, modified_at FROM ({CURRENT_FILES_SQL})
"""

VERIFY_FILE_CHECKSUMS_SQL = f"""
WITH cur AS (SELECT instance_id, path, sha256(content) AS actual FROM ({CURRENT_FILES_SQL})),
rec AS (
  SELECT instance_id, path, sha256 AS expected FROM (
    SELECT *, row_number() OVER (PARTITION BY instance_id, path
                                 ORDER BY recorded_at DESC, sha256 DESC NULLS LAST) AS rn
    FROM file_digests) WHERE rn = 1
)
SELECT coalesce(cur.instance_id, rec.instance_id) AS instance_id, coalesce(cur.path, rec.path) AS path,
       CASE WHEN cur.actual IS NULL THEN 'missing_file'
            WHEN rec.expected IS NULL THEN 'no_checksum'
            WHEN lower(rec.expected) = cur.actual THEN 'ok' ELSE 'mismatch' END AS status,
       rec.expected, cur.actual
FROM cur FULL OUTER JOIN rec ON cur.instance_id = rec.instance_id AND cur.path = rec.path
"""

FILE_CHANGES_SINCE_BACKUP_SQL = f"""
SELECT instance_id, path,
       CASE status WHEN 'no_checksum' THEN 'added' WHEN 'mismatch' THEN 'changed' ELSE 'removed' END AS change
FROM ({VERIFY_FILE_CHECKSUMS_SQL}) WHERE status <> 'ok'
"""

CHECKSUM_FILE_MANIFEST_SQL = f"""
WITH cur AS (
  SELECT instance_id, path, sha256(content) AS sha256, octet_length(content)::BIGINT AS bytes
  FROM ({CURRENT_FILES_SQL})
),
g AS (
  SELECT instance_id, sha256(string_agg(path || ' ' || sha256 || chr(10), '' ORDER BY path)) AS group_digest
  FROM cur GROUP BY instance_id
)
SELECT cur.instance_id, cur.path, cur.sha256, cur.bytes, g.group_digest FROM cur JOIN g USING (instance_id)
"""

FILE_STORE_USAGE_SQL = f"""
SELECT instance_id, split_part(path, '/', 1) AS folder, count(*) AS files,
       sum(octet_length(content))::BIGINT AS bytes, count(*) FILTER (WHERE octet_length(content) = 0) AS empty_files
FROM ({CURRENT_FILES_SQL}) GROUP BY 1, 2
"""

DUPLICATE_FILE_CONTENTS_SQL = f"""
SELECT sha256(content) AS sha256, count(*) AS files, count(DISTINCT instance_id) AS instances,
       max(octet_length(content))::BIGINT AS bytes,
       ((count(*) - 1) * max(octet_length(content)))::BIGINT AS saved
FROM ({CURRENT_FILES_SQL}) GROUP BY 1 HAVING count(*) >= 2
"""

MODULE_VERSIONS_SQL = rf"""
WITH d AS (
  SELECT instance_id, path, regexp_extract(path, '^custom/[^/]+/core/modules/mod([^/]+)\.class\.php$', 1) AS module,
         NULLIF(regexp_extract(decode(content), '\$this->version\s*=\s*''([0-9.]+)''', 1), '') AS version
  FROM ({CURRENT_FILES_SQL})
  WHERE regexp_full_match(path, 'custom/[^/]+/core/modules/mod[^/]+\.class\.php')
)
SELECT instance_id, path, module, version,
       string_split(version, '.')[1] AS major, string_split(version, '.')[2] AS minor,
       CASE WHEN len(string_split(version, '.')) >= 3
            THEN array_to_string(string_split(version, '.')[3:], '.') END AS rest
FROM d
"""

MODULE_PACKAGE_NAMES_SQL = f"""
WITH m AS (SELECT * FROM ({MODULE_VERSIONS_SQL}) WHERE version IS NOT NULL),
f AS (SELECT instance_id, module, arg_min(version, path) AS version FROM m GROUP BY 1, 2)
SELECT instance_id, module, version, 'module_' || lower(module) || '-' || version || '.zip' AS package FROM f
"""

ENCODE_ARCHIVE_TEXT_SQL = r"""
SELECT file_id, regexp_replace(to_base64(content), '(.{1,64})', '\1' || chr(10), 'g') AS text FROM file_store
"""

SELECT_FILES_BY_RULES_SQL = r"""
WITH r AS (
  SELECT package, line_no, NOT starts_with(rule, '!') AS include,
         CASE WHEN starts_with(rule, '!') THEN substr(rule, 2) ELSE rule END AS pat
  FROM package_rules
  WHERE rule <> '' AND NOT starts_with(rule, '#') AND NOT contains(rule, 'version-')
),
f AS (SELECT DISTINCT instance_id, path FROM file_store),
m AS (
  SELECT r.package, f.instance_id, f.path, r.line_no, r.include
  FROM f JOIN r ON CASE WHEN r.include THEN f.path = r.pat OR starts_with(f.path, r.pat || '/')
                        ELSE regexp_full_match(f.path, '(?s)' || replace(regexp_escape(r.pat), '\*', '[^/]*')
                                                       || '(/.*)?') END
),
last AS (SELECT package, instance_id, path, arg_max(include, line_no) AS include FROM m GROUP BY 1, 2, 3)
SELECT package, instance_id, path FROM last
WHERE include AND NOT regexp_matches(path, '(^|/)(\.DS_Store|[^/]*~)$')
"""
