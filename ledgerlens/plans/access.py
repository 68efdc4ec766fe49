"""User access jobs: what granted roles let users do, and where that breaks a segregation rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import access, hierarchy
from ledgerlens.operators.core import materialize, output_path, write_table
from ledgerlens.operators.ledger import PERIOD_END
from ledgerlens.sources.tables import Extract

# User groups that mark a disabled user, whatever the validity dates say.
DISABLED_GROUPS = ("DISABLED_AD", "HR TERMINATE")


def expand_grants(spark: SparkSession, root: str, as_of: dt.date = PERIOD_END) -> DataFrame:
    """Authorisation values of every user active on ``as_of``, through all roles inside the granted ones."""
    x = Extract(spark, root)
    disabled = F.coalesce(F.trim("user_group").isin(*DISABLED_GROUPS), F.lit(False))
    granted = x.users.where(~disabled).select("user_id", F.explode("roles").alias("role"), "valid_from", "valid_to")
    edges = x.roles.select(F.col("role").alias("parent"), F.explode("children").alias("child"))
    values = x.roles.select("role", F.inline("authorisations"))
    return access.expand_grants(granted.distinct(), edges, values.distinct(), as_of)


def _checks(x: Extract) -> DataFrame:
    """What each transaction checks when it starts; a field without a value is not checked then."""
    return x.transactions.select("tcode", F.inline("checks")).where("value is not null")


def effective_access(spark: SparkSession, root: str, as_of: dt.date = PERIOD_END) -> DataFrame:
    """Transactions that each active user can really run, with the roles that grant them."""
    return access.effective_access(materialize(expand_grants(spark, root, as_of)), _checks(Extract(spark, root)))


def _rules(x: Extract) -> DataFrame:
    return x.transactions.select("tcode", F.inline("rules")).select("rule_id", "risk", "tcode")


def access_conflicts(spark: SparkSession, root: str, as_of: dt.date = PERIOD_END) -> DataFrame:
    """Active users who can run all transactions of a segregation rule."""
    return access.access_conflicts(effective_access(spark, root, as_of), _rules(Extract(spark, root)))


# Opens and closes posting periods.
PERIOD_TCODE = "OB52"


def _companies(x: Extract) -> list[str]:
    """All company codes, a fixed table of the system's settings."""
    return sorted(r.company for r in x.companies.select("company").distinct().collect())


def _scoped(x: Extract, grants: DataFrame, conflicts: DataFrame) -> DataFrame:
    named = x.transactions.select("tcode", F.inline("checks")).where("field = 'BUKRS'").select("tcode", "object")
    codes = _companies(x)
    return access.scoped_access_conflicts(conflicts, access.company_scopes(grants, _checks(x), named, codes), codes)


def scoped_access_conflicts(spark: SparkSession, root: str, as_of: dt.date = PERIOD_END) -> DataFrame:
    """The access conflicts whose transactions, pair by pair, can be run in a common company."""
    x, grants = Extract(spark, root), materialize(expand_grants(spark, root, as_of))
    conflicts = access.access_conflicts(access.effective_access(grants, _checks(x)), _rules(x))
    return _scoped(x, grants, conflicts)


def user_controls(spark: SparkSession, root: str, as_of: dt.date = PERIOD_END) -> DataFrame:
    """Active users with far-reaching authorisations, and the roles that grant them."""
    return access.user_controls(materialize(expand_grants(spark, root, as_of)), _companies(Extract(spark, root)))


def leaver_mover_access(spark: SparkSession, root: str, as_of: dt.date = PERIOD_END) -> DataFrame:
    """Leavers, job changers and expired or disabled users: their later entries and their access to periods."""
    x = Extract(spark, root)
    openers = effective_access(spark, root, as_of).where(F.col("tcode") == PERIOD_TCODE)
    return access.leaver_mover_access(x.users, x.doc_headers, openers, as_of, DISABLED_GROUPS)


def access_audit_run(spark: SparkSession, root: str, as_of: dt.date = PERIOD_END, run: str = "access_audit_run") -> DataFrame:
    """Access audit: grants, transactions, conflicts, those within a company, and leavers; one row per user."""
    x = Extract(spark, root)

    def stage(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, output_path(spark, name, run))

    grants = stage("expand_grants", expand_grants(spark, root, as_of))
    runs = stage("effective_access", access.effective_access(grants, _checks(x)))
    conflicts = stage("access_conflicts", access.access_conflicts(runs, _rules(x)))
    scoped = stage("scoped_access_conflicts", _scoped(x, grants, conflicts))
    leavers = stage("leaver_mover_access", access.leaver_mover_access(
        x.users, x.doc_headers, runs.where(F.col("tcode") == PERIOD_TCODE), as_of, DISABLED_GROUPS))
    return access.access_summary(x.users, runs, conflicts, scoped, leavers)


def flatten_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Paths from every top role to the roles inside it, with the roles on each level."""
    roles = Extract(spark, root).roles
    edges = roles.select(F.col("role").alias("parent"), F.explode("children").alias("child")).distinct()
    closure = materialize(access.role_closure(edges))
    return hierarchy.hierarchy_members(roles.select(F.col("role").alias("node")), edges, closure)
