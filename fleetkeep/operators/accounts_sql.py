"""SQL statements of the account jobs, over the stored tables by name."""

from fleetkeep.operators.env_sql import RESOLVE_ENV_SETTINGS_SQL
from fleetkeep.plans.upgrades_sql import PLAN_UPGRADES_SQL

LEGACY_ACCOUNT_DIGESTS_SQL = """
WITH c(pos, cand) AS (VALUES (1, 'admin'), (2, 'changeme'), (3, 'password'))
SELECT u.account_id, u.instance_id, u.login, arg_min(c.cand, c.pos) AS matched
FROM user_accounts u JOIN c ON lower(u.pass_crypted) = md5(c.cand)
GROUP BY u.account_id, u.instance_id, u.login
"""

FINGERPRINT_INSTANCES_SQL = """
SELECT instance_id, url, sha1(url || chr(10)) AS fingerprint FROM deployments
"""

ADMIN_ACCOUNTS_SEED_SQL = f"""
WITH p AS ({PLAN_UPGRADES_SQL}), r AS ({RESOLVE_ENV_SETTINGS_SQL})
SELECT account_id, instance_id, entity, login, pass_crypted, lastname, admin, statut, datec FROM user_accounts
UNION ALL
SELECT NULL, p.instance_id, 0,
       coalesce((SELECT value FROM r WHERE r.instance_id = p.instance_id AND r.name = 'ADMIN_LOGIN'
                 AND r.status IN ('direct', 'file', 'default')), 'admin'),
       md5((SELECT value FROM r WHERE r.instance_id = p.instance_id AND r.name = 'ADMIN_PASS'
            AND r.status IN ('direct', 'file', 'default'))),
       'SuperAdmin', 1, 1, NULL
FROM p WHERE p.action = 'initialize'
"""
