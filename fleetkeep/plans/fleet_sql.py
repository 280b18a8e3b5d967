"""SQL statement of the fleet overview, over the stored tables by name."""

from fleetkeep.operators.backups_sql import _CLASSIFIED
from fleetkeep.operators.env_sql import CHECK_REQUIRED_SETTINGS_SQL
from fleetkeep.operators.files_sql import VERIFY_FILE_CHECKSUMS_SQL
from fleetkeep.plans.upgrades_sql import PLAN_UPGRADES_SQL

FLEET_STATUS_REPORT_SQL = f"""
WITH p AS ({PLAN_UPGRADES_SQL}),
n AS (SELECT instance_id, max(modified_at) AS newest_backup FROM ({_CLASSIFIED}) WHERE kind = 'archive'
      GROUP BY instance_id),
v AS (SELECT instance_id, count(*) AS mismatches FROM ({VERIFY_FILE_CHECKSUMS_SQL}) WHERE status = 'mismatch'
      GROUP BY instance_id),
r AS ({CHECK_REQUIRED_SETTINGS_SQL})
SELECT p.instance_id, p.action, p.installed_version, n.newest_backup, coalesce(v.mismatches, 0) AS mismatches,
       r.ok AS settings_ok
FROM p LEFT JOIN n USING (instance_id) LEFT JOIN v USING (instance_id) LEFT JOIN r USING (instance_id)
"""
