"""Every job with a SQL statement of its result is compared with DuckDB on two table sets."""

import pytest

from fleetkeep import jobs
from fleetkeep.operators import accounts_sql, backups_sql, changes_sql, env_sql, files_sql, logs_sql, settings_sql
from fleetkeep.plans import fleet_sql, upgrades_sql
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = {
    "settings_drift": settings_sql.SETTINGS_DRIFT_SQL,
    "resolve_env_settings": env_sql.RESOLVE_ENV_SETTINGS_SQL,
    "check_required_settings": env_sql.CHECK_REQUIRED_SETTINGS_SQL,
    "parse_env_flags": upgrades_sql.PARSE_ENV_FLAGS_SQL,
    "compare_app_versions": upgrades_sql.COMPARE_APP_VERSIONS_SQL,
    "plan_upgrades": upgrades_sql.PLAN_UPGRADES_SQL,
    "action_summary": upgrades_sql.ACTION_SUMMARY_SQL,
    "dump_file_names": upgrades_sql.DUMP_FILE_NAMES_SQL,
    "delete_settings_by_name": changes_sql.DELETE_SETTINGS_BY_NAME_SQL,
    "stamp_installed_version": changes_sql.STAMP_INSTALLED_VERSION_SQL,
    "detach_closed_companies": changes_sql.DETACH_CLOSED_COMPANIES_SQL,
    "orphan_member_links": changes_sql.ORPHAN_MEMBER_LINKS_SQL,
    "legacy_account_digests": accounts_sql.LEGACY_ACCOUNT_DIGESTS_SQL,
    "fingerprint_instances": accounts_sql.FINGERPRINT_INSTANCES_SQL,
    "admin_accounts_seed": accounts_sql.ADMIN_ACCOUNTS_SEED_SQL,
    "catalog_backup_names": backups_sql.CATALOG_BACKUP_NAMES_SQL,
    "latest_backup_per_instance": backups_sql.LATEST_BACKUP_PER_INSTANCE_SQL,
    "backup_retention_report": backups_sql.BACKUP_RETENTION_REPORT_SQL,
    "stale_backup_instances": backups_sql.STALE_BACKUP_INSTANCES_SQL,
    "latest_file_versions": files_sql.LATEST_FILE_VERSIONS_SQL,
    "verify_file_checksums": files_sql.VERIFY_FILE_CHECKSUMS_SQL,
    "file_changes_since_backup": files_sql.FILE_CHANGES_SINCE_BACKUP_SQL,
    "checksum_file_manifest": files_sql.CHECKSUM_FILE_MANIFEST_SQL,
    "file_store_usage": files_sql.FILE_STORE_USAGE_SQL,
    "duplicate_file_contents": files_sql.DUPLICATE_FILE_CONTENTS_SQL,
    "module_versions": files_sql.MODULE_VERSIONS_SQL,
    "module_package_names": files_sql.MODULE_PACKAGE_NAMES_SQL,
    "select_files_by_rules": files_sql.SELECT_FILES_BY_RULES_SQL,
    "encode_archive_text": files_sql.ENCODE_ARCHIVE_TEXT_SQL,
    "clean_migration_logs": logs_sql.CLEAN_MIGRATION_LOGS_SQL,
    "migration_log_errors": logs_sql.MIGRATION_LOG_ERRORS_SQL,
    "fleet_status_report": fleet_sql.FLEET_STATUS_REPORT_SQL,
}


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("job", sorted(CASES))
def test_matches_sql(spark, request, root_name, job):
    root = request.getfixturevalue(root_name)
    actual = rows_of_spark(getattr(jobs, job)(spark, root))
    assert_same_rows(actual, rows_of_duck(duck(root), CASES[job]))
