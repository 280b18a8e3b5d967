"""SQL statements of the backup-listing jobs, over the stored tables by name."""

_CLASSIFIED = r"""
WITH d AS (SELECT DISTINCT * FROM backup_objects),
b AS (
  SELECT *, suffix(name, '.enc') AS encrypted,
         CASE WHEN suffix(name, '.enc') THEN left(name, length(name) - 4) ELSE name END AS base_name
  FROM d
)
SELECT *,
       CASE WHEN regexp_full_match(base_name, 'backup-[0-9]{4}-[0-9]{2}-[0-9]{2}\.tar\.xz') THEN 'archive'
            WHEN regexp_full_match(base_name, 'mysqldump_[^_]+_.+_[0-9]{4}-[0-9]{2}-[0-9]{2}\.sql') THEN 'dump'
            ELSE 'other' END AS kind,
       CASE WHEN regexp_full_match(base_name, 'backup-[0-9]{4}-[0-9]{2}-[0-9]{2}\.tar\.xz')
              OR regexp_full_match(base_name, 'mysqldump_[^_]+_.+_[0-9]{4}-[0-9]{2}-[0-9]{2}\.sql')
            THEN TRY_CAST(regexp_extract(base_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.(tar\.xz|sql)$', 1) AS DATE)
       END AS day,
       CASE WHEN regexp_full_match(base_name, 'mysqldump_[^_]+_.+_[0-9]{4}-[0-9]{2}-[0-9]{2}\.sql')
            THEN regexp_extract(base_name, '^mysqldump_[^_]+_(.+)_[0-9]{4}-[0-9]{2}-[0-9]{2}\.sql$', 1)
       END AS version
FROM b
"""

CATALOG_BACKUP_NAMES_SQL = f"""
SELECT object_id, instance_id, name, encrypted, base_name, kind, day, version FROM ({_CLASSIFIED})
"""

LATEST_BACKUP_PER_INSTANCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM backup_objects),
c AS (
  SELECT d.*, coalesce(d.name = p.pinned_backup, false) AS pinned
  FROM d LEFT JOIN deployments p ON p.instance_id = d.instance_id
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY instance_id
                               ORDER BY pinned DESC, modified_at DESC, name DESC, object_id DESC) AS rn
  FROM c
)
SELECT instance_id, object_id, name, modified_at, pinned FROM r WHERE rn = 1
"""

BACKUP_RETENTION_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM backup_objects)
SELECT instance_id, count(*) AS backups, sum(size)::BIGINT AS total_size,
       min(modified_at) AS oldest, max(modified_at) AS newest,
       floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(max(modified_at))) / 86400000000.0)::BIGINT
         AS days_since_newest
FROM d GROUP BY instance_id
"""

STALE_BACKUP_INSTANCES_SQL = f"""
WITH c AS ({_CLASSIFIED}),
n AS (SELECT instance_id, max(modified_at) AS newest FROM c WHERE kind = 'archive' GROUP BY instance_id)
SELECT d.instance_id, n.newest FROM deployments d LEFT JOIN n USING (instance_id)
WHERE n.newest IS NULL OR n.newest < TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 8 DAY
"""
