"""One entry point per job: ``job(spark, root, **params) -> DataFrame``.

``root`` is a folder holding the fleet's tables as ``<name>.parquet``.  Each job
reads only the tables it needs and returns a DataFrame.  Jobs that store something do so
at once; only small facts, such as names and types of columns, reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeep.functions import crypto
from fleetkeep.functions.digests import content_sha256
from fleetkeep.functions.text import wrap_base64
from fleetkeep.operators import accounts as acc
from fleetkeep.operators import backups as bk
from fleetkeep.operators import changes as ch
from fleetkeep.operators import env
from fleetkeep.operators import files as fs
from fleetkeep.operators import logs as lg
from fleetkeep.operators import settings as st
from fleetkeep.plans import backup as bkp
from fleetkeep.plans import fleet
from fleetkeep.plans import migrate as mig
from fleetkeep.plans import packages, refresh
from fleetkeep.plans import upgrades as up
from fleetkeep.session import fresh_folder
from fleetkeep.sources import archives as arc
from fleetkeep.sources import dumps, scripts
from fleetkeep.sources import snapshots as snaps
from fleetkeep.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- settings and versions -------------------------------------------------

def select_version_settings(spark, root, names=st.VERSION_SETTING_NAMES, entity=0):
    return st.select_settings(_t(spark, root, "const_entries"), names, entity)


def version_keys(spark, root):
    return st.version_keys(_t(spark, root, "const_entries"))


def installed_versions(spark, root):
    return st.installed_versions(_t(spark, root, "const_entries"))


def installed_version_histogram(spark, root):
    return st.installed_version_histogram(installed_versions(spark, root))


def dedupe_settings(spark, root):
    return st.dedupe_settings(_t(spark, root, "const_entries"))


def setting_value_changes(spark, root):
    return st.setting_value_changes(_t(spark, root, "const_entries"))


def setting_name_collisions(spark, root):
    return st.setting_name_collisions(_t(spark, root, "const_entries"))


def settings_drift(spark, root):
    return st.settings_drift(_t(spark, root, "const_entries"), installed_versions(spark, root))


# --- configuration and start-up planning ----------------------------------

def resolve_env_settings(spark, root):
    return env.resolve_settings(_t(spark, root, "env_settings"))


def check_required_settings(spark, root, required=env.REQUIRED_SETTINGS):
    return env.check_required(_t(spark, root, "deployments"), resolve_env_settings(spark, root), required)


def parse_env_flags(spark, root):
    return up.parse_env_flags(_t(spark, root, "deployments"))


def compare_app_versions(spark, root):
    return up.compare_app_versions(_t(spark, root, "deployments"), installed_versions(spark, root))


def plan_upgrades(spark, root):
    return up.plan_upgrades(_t(spark, root, "deployments"), installed_versions(spark, root))


def action_summary(spark, root):
    return up.action_summary(plan_upgrades(spark, root), _t(spark, root, "deployments"))


def dump_file_names(spark, root, day="2026-12-31"):
    return up.dump_file_names(plan_upgrades(spark, root), resolve_env_settings(spark, root), day)


def upgrade_path_iterative(spark, root):
    return up.upgrade_path(plan_upgrades(spark, root))


# --- table changes -----------------------------------------------------------

def delete_settings_by_name(spark, root, names=ch.RESEED_DELETED_NAMES):
    return ch.delete_by_names(_t(spark, root, "const_entries"), names)


def stamp_installed_version(spark, root):
    return ch.stamp_installed_version(_t(spark, root, "const_entries"), _t(spark, root, "deployments"))


def detach_closed_companies(spark, root):
    return ch.detach_closed_companies(_t(spark, root, "adherents"), _t(spark, root, "thirdparties"))


def orphan_member_links(spark, root):
    return ch.orphan_member_links(_t(spark, root, "adherents"), _t(spark, root, "thirdparties"))


# --- accounts and identities -----------------------------------------------------

def legacy_account_digests(spark, root, candidates=acc.WEAK_PASSWORDS):
    return acc.legacy_account_digests(_t(spark, root, "user_accounts"), candidates)


def fingerprint_instances(spark, root):
    return acc.fingerprint_instances(_t(spark, root, "deployments"))


def admin_accounts_seed(spark, root):
    return acc.admin_accounts_seed(_t(spark, root, "user_accounts"), plan_upgrades(spark, root),
                                   resolve_env_settings(spark, root))


# --- backups listing -------------------------------------------------------------

def catalog_backup_names(spark, root):
    return bk.catalog_backup_names(_t(spark, root, "backup_objects"))


def latest_backup_per_instance(spark, root):
    return bk.latest_backup(_t(spark, root, "backup_objects"), _t(spark, root, "deployments"))


def backup_retention_report(spark, root, as_of=bk.DEFAULT_AS_OF):
    return bk.backup_retention_report(_t(spark, root, "backup_objects"), as_of)


def stale_backup_instances(spark, root, as_of=bk.DEFAULT_AS_OF, max_age_days=8):
    return bk.stale_backup_instances(_t(spark, root, "deployments"), _t(spark, root, "backup_objects"),
                                     as_of, max_age_days)


def approx_backup_size_quantiles(spark, root):
    return bk.approx_backup_size_quantiles(_t(spark, root, "backup_objects"))


# --- file stores -------------------------------------------------------------------

def latest_file_versions(spark, root):
    return fs.latest_file_versions(_t(spark, root, "file_store"))


def verify_file_checksums(spark, root):
    return fs.verify_checksums(_t(spark, root, "file_store"), _t(spark, root, "file_digests"))


def file_changes_since_backup(spark, root):
    return fs.file_changes_since_backup(verify_file_checksums(spark, root))


def checksum_file_manifest(spark, root):
    return fs.checksum_manifest(_t(spark, root, "file_store"))


def file_store_usage(spark, root):
    return fs.file_store_usage(_t(spark, root, "file_store"))


def duplicate_file_contents(spark, root):
    return fs.duplicate_file_contents(_t(spark, root, "file_store"))


def approx_distinct_paths(spark, root):
    return fs.approx_distinct_paths(_t(spark, root, "file_store"))


def module_versions(spark, root):
    return fs.module_versions(_t(spark, root, "file_store"))


def module_package_names(spark, root):
    return fs.module_package_names(module_versions(spark, root))


def select_files_by_rules(spark, root):
    return fs.select_by_rules(_t(spark, root, "file_store"), _t(spark, root, "package_rules"))


def build_module_packages(spark, root, out=None):
    """Zip packages of all modules in the source trees, written below ``out``."""
    return packages.build_module_packages(_t(spark, root, "module_sources"), out or fresh_folder(spark, "packages"))


def encode_archive_text(spark, root):
    return _t(spark, root, "file_store").select("file_id", wrap_base64("content").alias("text"))


# --- upgrade logs ------------------------------------------------------------------

def clean_migration_logs(spark, root):
    return lg.clean_migration_logs(_t(spark, root, "migration_logs"))


def migration_log_errors(spark, root):
    return lg.migration_log_errors(_t(spark, root, "migration_logs"))


# --- fleet overview ----------------------------------------------------------------

def fleet_status_report(spark, root):
    return fleet.fleet_status_report(
        plan_upgrades(spark, root),
        bk.newest_archive(_t(spark, root, "backup_objects")),
        verify_file_checksums(spark, root),
        check_required_settings(spark, root))


# --- dumps -----------------------------------------------------------------------------

def load_dump_tables(spark, root, table="llx_item"):
    return dumps.load_dump_tables(_t(spark, root, "dump_lines"), table)


def dump_rejects(spark, root):
    return dumps.dump_rejects(_t(spark, root, "dump_lines"))


def dump_table_row_counts(spark, root):
    return dumps.dump_table_row_counts(_t(spark, root, "dump_lines"))


def strip_dump_comments(spark, root):
    return dumps.strip_dump_comments(_t(spark, root, "dump_lines"))


def load_seed_folder(spark, root, table="llx_item", out=None):
    """Rows of one table from the seed scripts; ``out`` gets what was left out as ``rejects`` and ``skipped``."""
    out = out or fresh_folder(spark, "seeds")
    rows, rejects, skipped = dumps.load_seed_folder(_t(spark, root, "dump_lines"), table)
    rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    skipped.write.mode("errorifexists").parquet(f"{out}/skipped")
    return rows


def refresh_fleet_tables(spark, root, out=None):
    """Fleet-wide typed tables from the newest dump of every database, written below ``out``."""
    return refresh.refresh_fleet_tables(_t(spark, root, "dump_lines"), out or fresh_folder(spark, "refresh"))


def seed_script_statements(spark, root):
    return scripts.seed_script_statements(_t(spark, root, "dump_lines"))


def _multiset_difference(original: DataFrame, copy: DataFrame) -> tuple[int, int]:
    """(rows of ``copy``, distinct rows whose multiplicity differs between the two) in one pass.

    Both sides are tagged +1 / -1, unioned and grouped by every column (NULLs
    group together), so the copy is parsed once and partial sums are combined
    map-side; only the two totals reach the driver.
    """
    cols = original.columns
    tagged = (original.select(*cols, F.lit(1).alias("_side"))
              .unionByName(copy.select(*cols, F.lit(-1).alias("_side"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("_side").alias("_net"),
                                        F.count(F.when(F.col("_side") < 0, 1)).alias("_copies"))
    total = per_row.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"),
                        F.count(F.when(F.col("_net") != 0, 1)).alias("differing")).first()
    return int(total["rows"]), int(total["differing"])


def write_table_dump(spark, root, tables=("const_entries", "user_accounts"), compression="gzip",
                     out=None):
    """Dump tables as SQL text, read the text back and report whether each table survived exactly."""
    out = out or fresh_folder(spark, "dumps")
    results = []
    for name in tables:
        df = _t(spark, root, name)
        dumps.write_dump(df, name, f"{out}/{name}", compression)
        back = dumps.read_dump_folder(spark, f"{out}/{name}", name, df.schema)
        rows, differing = _multiset_difference(df, back)
        results.append((name, rows, differing == 0))
    return spark.createDataFrame(results, "table_name string, rows bigint, equal boolean")


# --- snapshots and migration ----------------------------------------------------------------

SNAPSHOT_TABLES = ("const_entries", "user_accounts", "thirdparties", "adherents")


def snapshot_tables(spark, root, database="erp", version="21.0.4", day="2026-12-31", out=None):
    tables = {name: _t(spark, root, name) for name in SNAPSHOT_TABLES}
    return snaps.snapshot_tables(tables, out or fresh_folder(spark, "snapshots"), database, version, day)


# Per deployment: settings, accounts, companies and members in one snapshot, joined by SQL.
SNAPSHOT_OVERVIEW_SQL = """
SELECT instance_id, count(setting) AS settings, count(account) AS accounts, count(company) AS companies, count(member) AS members
FROM (SELECT instance_id, 1 AS setting, NULL AS account, NULL AS company, NULL AS member FROM const_entries
      UNION ALL SELECT instance_id, NULL, 1, NULL, NULL FROM user_accounts
      UNION ALL SELECT instance_id, NULL, NULL, 1, NULL FROM thirdparties
      UNION ALL SELECT instance_id, NULL, NULL, NULL, 1 FROM adherents)
GROUP BY instance_id
"""


def query_snapshot_sql(spark, root, sql=SNAPSHOT_OVERVIEW_SQL):
    """Snapshot the deployment tables, then run SQL over the stored snapshot."""
    out = fresh_folder(spark, "snapshots")
    manifest = snapshot_tables(spark, root, out=out)
    name = manifest.select("snapshot").first()[0]
    return snaps.query_snapshot(spark, f"{out}/{name}", sql)


def _migration_input(spark, root):
    plan = plan_upgrades(spark, root)
    versions = (plan.where(F.col("action") == "migrate")
                .select("instance_id", F.col("installed_version").alias("from_version"), "target_version"))
    tables = {"const_entries": _t(spark, root, "const_entries"), "user_accounts": _t(spark, root, "user_accounts")}
    return tables, versions


def migrate_tables(spark, root, fail_step=None):
    """Migrate every deployment planned for migration; ``fail_step`` rehearses a rollback."""
    tables, versions = _migration_input(spark, root)
    steps = list(mig.STANDARD_STEPS)
    if fail_step:
        steps[fail_step - 1] = mig.failing_step
    _after, log = mig.migrate_tables(tables, steps, versions, fresh_folder(spark, "migrations"))
    return log


def snapshot_diff(spark, root):
    """What a successful migration changed, table by table."""
    tables, versions = _migration_input(spark, root)
    after, _log = mig.migrate_tables(tables, mig.STANDARD_STEPS, versions, fresh_folder(spark, "migrations"))
    return snaps.snapshot_diff(tables, after)


# --- crypto, archives and backups ---------------------------------------------------------

def encrypt_file_payloads(spark, root, passphrase):
    """Seal every stored file in an OpenSSL-compatible envelope (PBKDF2 keys, one random salt per file)."""
    files = _t(spark, root, "file_store").select("file_id", "content").repartition(bkp.key_tasks(spark), "file_id")
    sealed = crypto.encrypt_column(files, "content", passphrase, "pbkdf2", out="envelope", as_base64=True)
    return sealed.select("file_id", "envelope", content_sha256("content").alias("sha256"))


def decrypt_payloads(envelopes: DataFrame, passphrase: str, kdf: str = "pbkdf2") -> DataFrame:
    """(file_id, content, ok) from (file_id, envelope as base64 text, sha256 of the content).

    A wrong key passes the cipher's own padding check now and then, so a row is ``ok``
    only if its content has the recorded digest; else the content is NULL.
    """
    # Many small files are read by a few tasks; key derivation should use every core.
    spread = envelopes.repartition(bkp.key_tasks(envelopes.sparkSession), "file_id")
    opened = crypto.decrypt_column(spread, "envelope", passphrase, kdf, out="content", from_base64=True)
    ok = F.coalesce(content_sha256("content") == F.col("sha256"), F.lit(False))
    return opened.select("file_id", F.when(ok, F.col("content")).alias("content"), ok.alias("ok"))


def pack_file_archives(spark, root, fmt="tar.xz", shard_bytes=arc.DEFAULT_SHARD_BYTES, out=None):
    """Pack every deployment's current files into archive shards; returns the member listing.

    The archives are stored as (instance_id, archive, shard, content) under ``out``.
    """
    out = out or fresh_folder(spark, "archives")
    members = (fs.current_file_contents(_t(spark, root, "file_store"))
               .select("instance_id", F.col("path").alias("member"), "content",
                       F.octet_length("content").cast("bigint").alias("length"), "modified_at"))
    name = F.format_string(f"files-%d.{fmt}", F.col("instance_id"))
    archives, listing = arc.pack_archives(members, ["instance_id"], name, fmt, shard_bytes)
    shard_name = F.concat(F.regexp_replace("archive", r"\.(tar\.xz|tar\.gz|zip)\z", ""),
                          F.format_string(".part%05d.", F.col("shard")), F.lit(fmt))
    archives.withColumn("archive", shard_name).write.mode("errorifexists").parquet(f"{out}/archives")
    return listing.select("instance_id", shard_name.alias("archive"), "member", "length")


BACKUP_TABLES = ("const_entries", "user_accounts")


def nightly_backup(spark, root, day="2026-12-31", passphrase=None, out=None):
    """Back up every deployment: table dumps and current files, checksummed, optionally sealed."""
    out = out or fresh_folder(spark, "backups")
    tables = {name: _t(spark, root, name) for name in BACKUP_TABLES}
    manifest = bkp.nightly_backup(tables, _t(spark, root, "file_store"), out, day, passphrase)
    return manifest.select("instance_id", "archive", "member", "sha256")
