"""Row-level access: which districts each user may see.

Access rows are (user or employee, district). Facts are filtered with a
left-semi join, so a fact row is returned at most once whatever the number
of matching grants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.text import blank_to_null, norm_label
from quotaflow.operators.territory import DISTRICT_ID_LENGTH, LEAF_LEVEL, known_nodes


def leaf_districts(coverage: DataFrame, export: DataFrame, who: str = "employee_id") -> DataFrame:
    """Distinct (who, district_id) from coverage rows on known Territory-level nodes."""
    leaves = known_nodes(export).filter(F.col("level_name") == LEAF_LEVEL).select(
        F.col("territory_id").alias("_leaf")
    ).distinct()
    c = coverage.join(leaves, coverage["territory_id"] == leaves["_leaf"], "left_semi")
    return c.select(who, F.substring("territory_id", 1, DISTRICT_ID_LENGTH).alias("district_id")).distinct()


def district_access(plan_active: DataFrame, expanded: DataFrame, export: DataFrame) -> DataFrame:
    """Distinct (user_id, district_id) from employees' leaf-level coverage.

    The CRM user id is trimmed; employees without one get no rows.
    """
    users = plan_active.select("employee_id", blank_to_null("user_id").alias("user_id")).filter(
        F.col("user_id").isNotNull()
    )
    cov = expanded.select("employee_id", "territory_id").join(users, "employee_id")
    return leaf_districts(cov, export, who="user_id")


def manager_grants(plan: DataFrame, grantee_group: str = "SE Management") -> DataFrame:
    """Default delegation: a grantee in ``grantee_group`` receives the rows of every
    user whose plan manager is the grantee. Returns (grantee_id, source_id) user ids."""
    p = plan.select(
        F.trim("employee_id").alias("eid"), blank_to_null("user_id").alias("uid"),
        F.trim("manager_id").alias("mid"), norm_label("sales_group").alias("grp"),
    )
    grantees = p.filter((F.col("grp") == grantee_group.lower()) & F.col("uid").isNotNull()).select(
        F.col("eid").alias("_geid"), F.col("uid").alias("grantee_id")
    )
    sources = p.filter(F.col("uid").isNotNull()).select(
        F.col("mid").alias("_mid"), F.col("uid").alias("source_id")
    )
    return grantees.join(sources, grantees["_geid"] == sources["_mid"]).select(
        "grantee_id", "source_id"
    ).distinct()


def delegate_access(base: DataFrame, grants: DataFrame) -> DataFrame:
    """Copy source users' district rows to grantees, marked level 99.

    ``base`` is (user_id, district_id) at level 1; ``grants`` is
    (grantee_id, source_id). A copy is skipped when the grantee already holds
    the district, so base rows win. One row per (user_id, district_id).
    """
    own = base.select("user_id", "district_id").distinct()
    copies = grants.join(own.withColumnRenamed("user_id", "source_id"), "source_id").select(F.col("grantee_id").alias("user_id"), "district_id")
    rows = own.withColumn("level", F.lit(1)).unionByName(copies.withColumn("level", F.lit(99)))
    return rows.groupBy("user_id", "district_id").agg(F.min("level").alias("level"))


def access_districts(
    own: DataFrame, subordinates: DataFrame, grantees: DataFrame
) -> DataFrame:
    """Each grantee's own districts plus those of everyone beneath them.

    ``own`` is (employee_key, district_id); ``subordinates`` is
    (manager_key, employee_key) without self pairs; ``grantees`` lists the
    ``employee_key`` values that receive rows. ``via`` is 'own' or
    'subordinate'; own wins.
    """
    own = own.select("employee_key", "district_id").distinct()
    inherited = (
        subordinates.join(own, "employee_key")
        .select(F.col("manager_key").alias("employee_key"), "district_id")
        .distinct()
        .join(own, ["employee_key", "district_id"], "left_anti")
    )
    rows = own.withColumn("via", F.lit("own")).unionByName(inherited.withColumn("via", F.lit("subordinate")))
    return rows.join(grantees.select("employee_key").distinct(), "employee_key", "left_semi")


def apply_access(facts: DataFrame, access: DataFrame, user_id, district_col: str = "access_district") -> DataFrame:
    """Facts whose ``district_col`` is among the districts granted to ``user_id``.

    ``user_id`` is a literal or a one-value column (such as a scalar
    subquery). A left-semi join returns each fact at most once.
    """
    mine = access.filter(F.col("user_id") == (user_id if not isinstance(user_id, str) else F.lit(user_id)))
    mine = mine.select(F.col("district_id").alias("_d")).distinct()
    return facts.join(mine, facts[district_col] == mine["_d"], "left_semi")


def subdivision_access(
    deals: DataFrame, plan_active: DataFrame, subordinates: DataFrame
) -> DataFrame:
    """District access granted by CRM sub-division and passed up the management chain.

    An active employee holds the sub-divisions of deals they own or support
    as SE; a manager also holds those of everyone beneath them
    (``subordinates`` is (manager_key, employee_key) by numeric employee id).
    Each held sub-division grants the districts its deals are booked in.
    ``via`` is 'own' or 'subordinate'; own wins.
    """
    users = plan_active.select(
        F.col("employee_id"), F.col("employee_id").try_cast("bigint").alias("employee_key"),
        blank_to_null("user_id").alias("_uid"),
    ).filter(F.col("_uid").isNotNull() & F.col("employee_key").isNotNull())
    d = deals.select("owner_id", "se_owner_id", blank_to_null("sub_division").alias("sub_division"), "territory_id")
    people = d.filter(F.col("sub_division").isNotNull()).select(
        F.explode(F.array(F.col("owner_id"), F.trim("se_owner_id"))).alias("_uid"), "sub_division"
    ).distinct()
    own = people.join(users, "_uid").select("employee_key", F.col("sub_division").alias("district_id")).distinct()
    held = access_districts(own, subordinates, users.select("employee_key"))
    districts = d.filter(F.col("territory_id").isNotNull() & F.col("sub_division").isNotNull()).select(
        F.col("sub_division").alias("_sd"), F.substring("territory_id", 1, DISTRICT_ID_LENGTH).alias("district_id")
    ).distinct()
    out = held.withColumnRenamed("district_id", "sub_division").join(
        districts, F.col("sub_division") == F.col("_sd")
    )
    named = out.join(users.select("employee_key", "employee_id").distinct(), "employee_key")
    return named.select("employee_id", "sub_division", "district_id", "via")
