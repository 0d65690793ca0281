"""Territory, quota, coverage, organisation and access datasets over a data folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.operators import access, coverage as cov, org, quota, territory as terr
from quotaflow.operators.deals import split_facts
from quotaflow.operators.territory import DISTRICT_ID_LENGTH
from quotaflow.plans.common import STANDARD_AS_OF, STANDARD_QUOTA_YEAR, tables


def territory_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid node per fiscal year with its ancestors' names at all six levels."""
    return terr.territory_flatten(tables(spark, data_dir).territory_export)


def territory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All yearly exports stacked, one surviving row per node and time label."""
    return terr.territory_history(tables(spark, data_dir).territory_export)


def territory_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest year's tree copied to the next year with zero quota."""
    return terr.territory_carry_forward(tables(spark, data_dir).territory_export)


def quota_quarter_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter quota with its half-year and annual quota, per node and measure."""
    return quota.quota_quarter_context(tables(spark, data_dir).territory_export)


def quota_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node quarters with each ancestor's stated M1 quota."""
    return quota.quota_ancestors(tables(spark, data_dir).territory_export)


def _active_plan(t, drop_placeholders: bool = False) -> DataFrame:
    return cov.active_plan(t.ordered("employee_plan"), drop_placeholders=drop_placeholders)


def employee_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active employees' M1 and M2 quota in seven periods."""
    return quota.employee_quota(_active_plan(tables(spark, data_dir)))


def employee_home_quota(spark: SparkSession, data_dir: str, fiscal_year: int = STANDARD_QUOTA_YEAR) -> DataFrame:
    """Home district and its M1 quarter quotas for each active employee."""
    t = tables(spark, data_dir)
    plan = cov.with_home_district(_active_plan(t))
    return quota.employee_home_quota(plan, t.territory_export, fiscal_year)


def overlay_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """M2 coverage items with overlay nodes replaced by their core nodes."""
    t = tables(spark, data_dir)
    items = cov.plan_items(_active_plan(t), cov.PLAN_MEASURE_LISTS["M2"])
    return cov.overlay_resolve(items, t.overlay_map)


def coverage_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """M1 coverage assignments expanded to every leaf beneath them."""
    t = tables(spark, data_dir)
    return cov.coverage_expand(_active_plan(t), t.territory_export)


def coverage_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leaf territory, the covering AEs and SEs as aligned lists."""
    t = tables(spark, data_dir)
    plan = _active_plan(t)
    expanded = cov.coverage_expand(plan, t.territory_export)
    return cov.coverage_by_territory(plan, expanded, t.territory_export)


def role_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard role of each active plan employee."""
    t = tables(spark, data_dir)
    return cov.role_classify(_active_plan(t, drop_placeholders=True), t.org_roster)


def org_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root-to-self management path of every roster employee."""
    return org.org_paths(tables(spark, data_dir).org_roster)


def org_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top six management levels of every roster employee, wide."""
    roster = tables(spark, data_dir).org_roster
    return org.org_levels(roster, org.org_paths(roster))


def org_tenure(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """Days in position, days since hire and years of service at as_of."""
    return org.org_tenure(tables(spark, data_dir).org_roster, as_of)


def subordinate_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manager with every person beneath them, self included."""
    roster = tables(spark, data_dir).org_roster
    closure = org.org_closure(roster)
    return org.subordinate_access(roster, closure, org.org_paths(roster, closure))


def _district_access(t) -> DataFrame:
    plan = _active_plan(t)
    return access.district_access(plan, cov.coverage_expand(plan, t.territory_export), t.territory_export)


def district_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, district) pairs from leaf-level M1 coverage."""
    return _district_access(tables(spark, data_dir))


def delegate_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """District access with SE managers' copies of their direct reports' rows."""
    t = tables(spark, data_dir)
    base = _district_access(t)
    grants = access.manager_grants(cov.latest_plan_rows(t.ordered("employee_plan")))
    return access.delegate_access(base, grants)


def split_access_districts(t) -> DataFrame:
    """Deal-split facts with the district that governs who may see them.

    The split's territory cut to district length, or for splits without
    territory the home district of the active employee who owns the split.
    """
    facts = split_facts(t.deals, t.splits)
    homes = cov.one_per_user(cov.with_home_district(_active_plan(t)), "home_district_id").withColumnRenamed("user_id", "_uid")
    j = facts.join(homes, facts["owner_id"] == homes["_uid"], "left")
    district = F.when(
        F.col("territory_id").isNotNull(), F.substring("territory_id", 1, DISTRICT_ID_LENGTH)
    ).otherwise(F.col("home_district_id"))
    return j.select("split_id", "deal_id", district.alias("access_district"))


def apply_access(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """Deal-split rows one user may see under district access.

    Without ``user_id`` the smallest user id holding access rows is shown, so
    the standard run always exercises a real user.
    """
    t = tables(spark, data_dir)
    acc = _district_access(t)
    who = F.lit(user_id) if user_id is not None else acc.select(F.min("user_id")).scalar()
    return access.apply_access(split_access_districts(t), acc, who)
