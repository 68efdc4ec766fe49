"""User access tests: what users can do through their roles, and what they did after they left."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.core import materialize, unique_headers

# Personnel actions that end an employment.
LEAVING = ("10", "22")
MOVED = "02"


def leaver_mover_access(users: DataFrame, headers: DataFrame, period_openers: DataFrame, as_of,
                        disabled_groups: Sequence[str]) -> DataFrame:
    """Per user: when they left or changed job, what they entered afterwards, and whether they can open periods.

    ``users`` carries the personnel ``moves`` (begins, action, job). The last move on or
    before a day tells whether a user was employed then: a leaving action ends the employment
    on the day it begins, and hiring again starts a new one. ``valid_to`` is the last valid
    day. Entries are counted per user and day first, so a batch user's documents don't meet in
    one task. ``period_openers`` (user_id) can open and close periods. A user needs review who
    made entries after leaving or expiry, who is disabled with entries but no date that says
    since when, or who left, expired, was disabled or changed job and can still open periods.
    """
    entries = (unique_headers(headers).groupBy(F.upper(F.trim("user_id")).alias("_user"), "entry_date")
               .agg(F.count(F.lit(1)).alias("_n")))
    openers = period_openers.select("user_id").distinct().withColumn("_opens", F.lit(True))
    u = users.withColumn("moves", F.sort_array("moves"))

    def last_move(day, moves="moves"):
        return F.try_element_at(F.filter(moves, lambda m: m["begins"] <= day), F.lit(-1))

    gone = F.coalesce(last_move(F.col("entry_date"))["action"].isin(*LEAVING), F.lit(False))
    expired = F.coalesce(F.col("entry_date") > F.col("valid_to"), F.lit(False))
    counts = (entries.join(u.select("user_id", F.upper(F.trim("user_id")).alias("_user"), "moves", "valid_to"), "_user")
              .groupBy("user_id")
              .agg(F.sum("_n").alias("entries"), F.max("entry_date").alias("last_entry"),
                   F.sum(F.when(gone, F.col("_n"))).alias("entries_after_leaving"),
                   F.sum(F.when(expired, F.col("_n"))).alias("entries_after_expiry")))
    day = F.lit(as_of)
    now = last_move(day)
    changes = F.filter("moves", lambda m: (m["action"] == MOVED) & (m["begins"] <= day))
    out = (u.join(counts, "user_id", "left").join(openers, "user_id", "left")
           .select("user_id", "user_type",
                   F.coalesce(F.trim("user_group").isin(*disabled_groups), F.lit(False)).alias("disabled"), "valid_to",
                   F.when(now["action"].isin(*LEAVING), now["begins"]).alias("left_on"),
                   F.try_element_at(changes, F.lit(-1))["begins"].alias("job_changed_on"),
                   *[F.coalesce(c, F.lit(0)).alias(c) for c in ("entries", "entries_after_leaving", "entries_after_expiry")],
                   "last_entry", F.coalesce("_opens", F.lit(False)).alias("opens_periods")))
    gone_now = F.col("left_on").isNotNull() | F.coalesce(F.col("valid_to") < day, F.lit(False))
    acts = ((F.col("entries_after_leaving") > 0) | (F.col("entries_after_expiry") > 0)
            | (F.col("disabled") & ~gone_now & (F.col("entries") > 0)))
    return out.withColumn("needs_review", acts | (F.col("opens_periods") & (
        gone_now | F.col("disabled") | F.col("job_changed_on").isNotNull())))


# --------------------------------------------------------------------------- authorisations
#
# The operators below take the user, role and authorisation extracts of an ERP system:
#   user_roles(user_id, role, valid_from, valid_to)     role or profile assigned to a user
#   role_edges(parent, child)                            composite role/profile -> member
#   role_values(role, auth_id, object, field, low, high) authorisation values of a role
#   requirements(tcode, object, field, value)            what a transaction checks

def role_closure(edges: DataFrame) -> DataFrame:
    """Transitive closure of composite roles: (ancestor, member, depth) for every member
    reachable from a role, the role itself included at depth 0.

    A frontier join runs to a fixpoint: each round joins only the pairs found in the
    previous round with the edges and keeps the pairs not seen before (``left_anti``), and
    the closure is checkpointed between rounds so the lineage stays one round deep.
    Cycles stop because a pair is never added twice.
    """
    e = edges.select(F.col("parent").alias("ancestor"), F.col("child").alias("member")).distinct()
    nodes = e.select(F.col("ancestor").alias("n")).union(e.select(F.col("member").alias("n"))).distinct()
    closure = nodes.select(F.col("n").alias("ancestor"), F.col("n").alias("member"), F.lit(0).alias("depth"))
    frontier = e.withColumn("depth", F.lit(1))
    closure = closure.unionByName(frontier).dropDuplicates(["ancestor", "member"])
    for depth in count(2):
        step = (frontier.select("ancestor", F.col("member").alias("via"))
                .join(e.withColumnRenamed("ancestor", "via"), "via")
                .select("ancestor", "member").distinct()
                .join(closure.select("ancestor", "member"), ["ancestor", "member"], "left_anti")
                .withColumn("depth", F.lit(depth)))
        step = materialize(step)
        if step.isEmpty():
            break
        closure = closure.unionByName(step)
        frontier = step
    return closure


def expand_grants(user_roles: DataFrame, edges: DataFrame, role_values: DataFrame, as_of) -> DataFrame:
    """Each active user's authorisation values, through every composite role they hold.

    Active: ``valid_from <= as_of <= valid_to`` (open ends allowed). Returns
    (user_id, granting_role, role, auth_id, object, field, low, high).
    """
    day = F.lit(as_of)
    active = user_roles.filter((F.coalesce(F.col("valid_from") <= day, F.lit(True)))
                               & (F.coalesce(F.col("valid_to") >= day, F.lit(True))))
    closure = role_closure(edges)
    held = (active.select("user_id", F.col("role").alias("granting_role"))
            .join(closure.withColumnRenamed("ancestor", "granting_role"), "granting_role", "left")
            .select("user_id", "granting_role", F.coalesce("member", "granting_role").alias("role")))
    return held.join(role_values, "role", "inner").select(
        "user_id", "granting_role", "role", "auth_id", "object", "field", "low", "high")


def value_matches(value, low, high):
    """A required value against a granted value: ``*`` and trailing-``*`` patterns, a
    low-high range, or equality. Required values starting with ``$`` are not checked."""
    like = F.regexp_replace(F.regexp_replace(F.regexp_replace(low, r"([%_\\])", r"\\$1"), r"\*", "%"), r"\?", "_")
    has_range = F.coalesce(F.trim(high), F.lit("")) != ""
    return (value.startswith("$")
            | (low == "*")
            | (F.coalesce(low.contains("*"), F.lit(False)) & F.like(value, like))
            | (has_range & (value >= low) & (value <= high))
            | (~has_range & (value == low)))


def met_objects(grants: DataFrame, requirements: DataFrame) -> DataFrame:
    """(tcode, object, auth_id) of every authorisation that alone meets all that a
    transaction checks on an object; two values checked for one field must both be granted.

    Requirements are matched against each distinct authorisation once, not per user.
    """
    auths = grants.select("auth_id", "object", "field", "low", "high").distinct()
    need = requirements.select("tcode", "object", "field", "value").distinct()
    per_object = need.groupBy("tcode", "object").agg(F.count(F.lit(1)).alias("_checks"))
    return (need.join(auths, ["object", "field"], "inner")
            .filter(value_matches(F.col("value"), F.col("low"), F.col("high")))
            .groupBy("tcode", "object", "auth_id").agg(F.count_distinct("field", "value").alias("_met"))
            .join(per_object, ["tcode", "object"])
            .filter(F.col("_met") == F.col("_checks"))
            .select("tcode", "object", "auth_id"))


def effective_access(grants: DataFrame, requirements: DataFrame) -> DataFrame:
    """Transactions each user can run: every required object met, each by one authorisation.

    Returns (user_id, tcode, granting_roles).
    """
    objects = requirements.groupBy("tcode").agg(F.count_distinct("object").alias("_objects"))
    holders = grants.select("user_id", "granting_role", "auth_id").distinct()
    return (met_objects(grants, requirements).join(holders, "auth_id")
            .groupBy("user_id", "tcode")
            .agg(F.count_distinct("object").alias("_objects_met"),
                 F.array_sort(F.collect_set("granting_role")).alias("granting_roles"))
            .join(objects, "tcode")
            .filter(F.col("_objects_met") == F.col("_objects"))
            .select("user_id", "tcode", "granting_roles"))


def open_companies(grants: DataFrame, companies: Sequence[str], company_field: str = "BUKRS") -> DataFrame:
    """(auth_id, object, companies): the company codes that each authorisation is open for.

    Ranges and patterns are resolved against the existing codes; placeholders (``$...``) were
    never filled in and open nothing.
    """
    codes = F.array(*[F.lit(c) for c in companies]).cast("array<string>")
    values = grants.where((F.col("field") == company_field) & ~F.col("low").startswith("$")).select(
        "auth_id", "object", "low", "high").distinct()
    fitting = F.filter(codes, lambda c: value_matches(c, F.col("low"), F.col("high")))
    return (values.withColumn("_fit", fitting).groupBy("auth_id", "object")
            .agg(F.array_distinct(F.flatten(F.collect_list("_fit"))).alias("companies")))


def company_scopes(grants: DataFrame, requirements: DataFrame, company_objects: DataFrame,
                   companies: Sequence[str]) -> DataFrame:
    """(user_id, tcode, companies): where a user can run a transaction that checks the company.

    ``company_objects(tcode, object)`` are the objects of a transaction that name a company. A
    company counts if every one of them is open there, each through an authorisation that also
    meets the transaction's other checks on it. Transactions without such an object are absent:
    they are open everywhere.
    """
    met = met_objects(grants, requirements).join(company_objects.distinct(), ["tcode", "object"])
    holders = grants.select("user_id", "auth_id").distinct()
    per_object = (met.join(open_companies(grants, companies), ["auth_id", "object"], "left").join(holders, "auth_id")
                  .groupBy("user_id", "tcode", "object")
                  .agg(F.array_distinct(F.flatten(F.collect_list("companies"))).alias("_open")))
    everywhere = F.array(*[F.lit(c) for c in companies]).cast("array<string>")
    return (per_object.groupBy("user_id", "tcode").agg(F.collect_list("_open").alias("_objects"))
            .select("user_id", "tcode", F.aggregate("_objects", everywhere, F.array_intersect).alias("companies")))


def access_conflicts(access: DataFrame, rulebook: DataFrame) -> DataFrame:
    """Users holding every transaction of a segregation rule (2-4 transactions each).

    ``rulebook(rule_id, risk, tcode)``; ``access(user_id, tcode, granting_roles)``.
    """
    size = rulebook.groupBy("rule_id").agg(F.count_distinct("tcode").alias("_size"), F.min("risk").alias("risk"))
    held = access.join(rulebook.select("rule_id", "tcode").distinct(), "tcode")
    return (held.groupBy("user_id", "rule_id")
            .agg(F.count_distinct("tcode").alias("_held"), F.array_sort(F.collect_set("tcode")).alias("tcodes"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("granting_roles")))).alias("granting_roles"))
            .join(size, "rule_id").filter(F.col("_held") == F.col("_size"))
            .select("user_id", "rule_id", "risk", "tcodes", "granting_roles"))


def scoped_access_conflicts(conflicts: DataFrame, scopes: DataFrame, companies: Sequence[str]) -> DataFrame:
    """Conflicts in which every two transactions can be run in a common company.

    ``scopes(user_id, tcode, companies)``; a transaction without scope is open everywhere.
    ``companies`` in the result are those in which all transactions of the rule can be run;
    none is left if three transactions only overlap two by two.
    """
    everywhere = F.array(*[F.lit(c) for c in companies]).cast("array<string>")
    held = (conflicts.select("user_id", "rule_id", F.explode("tcodes").alias("tcode"))
            .join(scopes, ["user_id", "tcode"], "left")
            .groupBy("user_id", "rule_id")
            .agg(F.collect_list(F.coalesce("companies", everywhere)).alias("_open")))  # two to four transactions
    overlap = F.forall("_open", lambda a: F.forall("_open", lambda b: F.arrays_overlap(a, b)))
    common = F.array_sort(F.aggregate("_open", everywhere, F.array_intersect))
    return conflicts.join(held.where(overlap).select("user_id", "rule_id", common.alias("companies")), ["user_id", "rule_id"])


# Authorisations that let a user get round other controls: (control, object, field, value).
POWERFUL = (
    ("debug with changes", "S_DEVELOP", "ACTVT", "02"),
    ("direct table edits", "S_TABU_DIS", "ACTVT", "02"),
    ("role maintenance", "S_USER_AGR", "ACTVT", "01"),
    ("user maintenance", "S_USER_GRP", "ACTVT", "01"),
)
# Users that an ERP system is delivered with.
DEFAULT_USERS = ("SAP*", "DDIC", "EARLYWATCH", "SAPCPIC", "TMSADM")


def user_controls(grants: DataFrame, companies: Sequence[str]) -> DataFrame:
    """Users with far-reaching access: (user_id, control, object, roles), ``roles`` being those that grant it.

    Beside the ``POWERFUL`` authorisations: every transaction, delivered default users, and every
    company of an object, which users often hold through several grants that each cover a part.
    """
    wide = F.when((F.col("object") == "S_TCODE") & (F.col("low") == "*"), F.lit("every transaction"))
    found = [wide] + [F.when((F.col("object") == o) & (F.col("field") == f) & value_matches(F.lit(v), F.col("low"), F.col("high")),
                             F.lit(name)) for name, o, f, v in POWERFUL]
    found.append(F.when(F.upper(F.trim("user_id")).isin(*DEFAULT_USERS), F.lit("default user")))
    direct = grants.select("user_id", F.explode(F.array_compact(F.array(*found))).alias("control"), "object", "granting_role")
    direct = direct.withColumn("object", F.when(F.col("control") != "default user", F.col("object")))
    whole = (grants.select("user_id", "granting_role", "auth_id").distinct().join(open_companies(grants, companies), "auth_id")
             .groupBy("user_id", "object")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("companies")))).alias("_n"),
                  F.array_sort(F.collect_set("granting_role")).alias("roles"))
             .where(F.col("_n") == len(companies)))
    return (direct.groupBy("user_id", "control", "object").agg(F.array_sort(F.collect_set("granting_role")).alias("roles"))
            .unionByName(whole.select("user_id", F.lit("every company").alias("control"), "object", "roles")))


def access_summary(users: DataFrame, runs: DataFrame, conflicts: DataFrame, scoped: DataFrame, leavers: DataFrame) -> DataFrame:
    """Per user, the transactions they can run, the rules they break, and whether that calls for a review."""
    def per_user(df: DataFrame, **counts) -> DataFrame:
        return df.groupBy("user_id").agg(*[c.alias(name) for name, c in counts.items()])

    high = F.count(F.when(F.col("risk") == "High", 1))
    out = (users.select("user_id")
           .join(per_user(runs, tcodes=F.count(F.lit(1))), "user_id", "left")
           .join(per_user(conflicts, conflicts=F.count(F.lit(1)), high_conflicts=high), "user_id", "left")
           .join(per_user(scoped, scoped_conflicts=F.count_distinct("rule_id")), "user_id", "left")
           .join(leavers.select("user_id", "needs_review"), "user_id", "left")
           .na.fill(0, ["tcodes", "conflicts", "high_conflicts", "scoped_conflicts"]))
    risky = (F.col("high_conflicts") > 0) & (F.col("scoped_conflicts") > 0)
    return out.withColumn("needs_review", F.coalesce("needs_review", F.lit(False)) | risky)
