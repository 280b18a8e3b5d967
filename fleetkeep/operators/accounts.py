"""Application accounts and instance fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeep.functions.digests import legacy_password_digest, url_fingerprint
from fleetkeep.operators.env import resolved_value

# Passwords a forced reset looks for by default.
WEAK_PASSWORDS = ("admin", "changeme", "password")


def legacy_account_digests(accounts: DataFrame, candidates=WEAK_PASSWORDS) -> DataFrame:
    """Accounts whose stored legacy digest is the unsalted MD5 of a candidate password.

    The candidates are parameters, so their digests fold to constants and each
    account is checked by one CASE expression, with no join.
    """
    stored = F.lower("pass_crypted")
    matched = None
    for cand in candidates:
        hit = stored == legacy_password_digest(F.lit(cand))
        matched = F.when(hit, F.lit(cand)) if matched is None else matched.when(hit, F.lit(cand))
    if matched is None:
        matched = F.lit(None).cast("string")
    return (accounts.select("account_id", "instance_id", "login", matched.alias("matched"))
            .where(F.col("matched").isNotNull()))


def fingerprint_instances(deployments: DataFrame) -> DataFrame:
    """Each deployment's fingerprint: SHA-1 of its URL followed by a line feed."""
    return deployments.select("instance_id", "url", url_fingerprint("url").alias("fingerprint"))


def admin_accounts_seed(accounts: DataFrame, plan: DataFrame, resolved: DataFrame,
                        default_login: str = "admin") -> DataFrame:
    """All accounts plus the first administrator of every deployment planned for initialisation.

    Its login is the resolved ``ADMIN_LOGIN`` (``admin`` when unset or in
    conflict) and its password digest the MD5 of the resolved ``ADMIN_PASS``.
    """
    new = (plan.where(F.col("action") == "initialize").select("instance_id")
           .join(resolved_value(resolved, "ADMIN_LOGIN", "_login"), "instance_id", "left")
           .join(resolved_value(resolved, "ADMIN_PASS", "_pass"), "instance_id", "left")
           .select(F.lit(None).cast("bigint").alias("account_id"), "instance_id",
                   F.lit(0).alias("entity"),
                   F.coalesce(F.col("_login"), F.lit(default_login)).alias("login"),
                   legacy_password_digest(F.col("_pass")).alias("pass_crypted"),
                   F.lit("SuperAdmin").alias("lastname"), F.lit(1).alias("admin"),
                   F.lit(1).alias("statut"), F.lit(None).cast("timestamp").alias("datec")))
    columns = ["account_id", "instance_id", "entity", "login", "pass_crypted", "lastname",
               "admin", "statut", "datec"]
    return accounts.select(*columns).unionByName(new.select(*columns))
