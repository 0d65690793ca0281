"""Refresh and ingest jobs that replace stored tables.

Each job reads the source tables of a data folder, rebuilds its tables and
replaces them in that folder's store (under ``spark.quotaflow.store.dir``, else
beside the session's checkpoint folder), then returns its main table read back
from storage. Rerunning a job, also after a stop half way, replaces its tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.text import blank_to_null
from quotaflow.operators import access, coverage as cov, deals as dl, fiscal, org, quota, territory as terr, usage
from quotaflow.plans.common import STANDARD_AS_OF, tables
from quotaflow.session import store_dir
from quotaflow.sources import files
from quotaflow.sources.sinks import csv_export, overwrite_bucketed, overwrite_table, overwrite_tables, table_location


def _store(spark: SparkSession, store: str | None, data_dir: str) -> str:
    return store if store is not None else store_dir(spark, data_dir)


def territory_quota_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Rebuild the territory master and the long quota table from the raw export.

    Writes ``territory_master`` (one row per valid node and year with its
    ancestors' names) and ``territory_quota`` (node, year, measure, period),
    the latter partitioned by fiscal year so reports prune to the years they
    read.
    """
    t = tables(spark, data_dir)
    out = _store(spark, store, data_dir)
    export = t.territory_export
    overwrite_table(terr.territory_flatten(export), table_location(out, "territory_master"))
    quota_path = overwrite_table(
        quota.quota_periods(export), table_location(out, "territory_quota"), partition_by=["fiscal_year"]
    )
    return spark.read.parquet(quota_path).select(
        "territory_id", "level", "fiscal_year", "measure", "period", "quota"
    )


def coverage_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Turn employee plans into resolved, expanded coverage and replace ``coverage``."""
    t = tables(spark, data_dir)
    rows = cov.coverage_rows(t.ordered("employee_plan"), t.overlay_map, t.territory_export)
    path = overwrite_table(rows, table_location(_store(spark, store, data_dir), "coverage"))
    return spark.read.parquet(path)


def plan_roster_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Clean the sales plan export into the stored roster of active employees and replace ``plan_roster``.

    The plan code stands in parentheses in the plan name. A role set by hand on
    the employee's CRM user takes the place of the standard one.
    """
    t = tables(spark, data_dir)
    rows = t.ordered("employee_plan")
    plan = cov.active_plan(rows, drop_placeholders=True)
    users = cov.identity_backfill(cov.latest_plan_rows(rows), t.crm_users).select("employee_id", "user_id")
    overrides = t.crm_users.select("user_id", blank_to_null("role_override").alias("_override")).filter("_override is not null")
    roster = (
        plan.select(
            F.trim("employee_id").alias("employee_id"), F.trim("name").alias("name"),
            blank_to_null(F.regexp_extract("plan_name", r"\(([^)]*)\)", 1)).alias("plan_code"),
        )
        .join(cov.role_classify(plan, t.org_roster), "employee_id", "left")
        .join(users, "employee_id", "left")
        .join(overrides, "user_id", "left")
        .select("employee_id", "name", "plan_code", F.coalesce("_override", "role").alias("role"), "user_id")
    )
    return spark.read.parquet(overwrite_table(roster, table_location(_store(spark, store, data_dir), "plan_roster")))


def access_rows(t) -> tuple[DataFrame, DataFrame]:
    """(user-district access, manager-subordinate pairs) for active employees.

    Own districts come from leaf-level M1 coverage; a manager also receives
    the districts of everyone beneath them in the roster, at any depth.
    Employee ids are matched to the roster as numbers.
    """
    coverage = cov.coverage_rows(t.ordered("employee_plan"), t.overlay_map, t.territory_export)
    m1 = coverage.filter(F.col("measure") == "M1")
    own = access.leaf_districts(m1, t.territory_export).select(
        F.col("employee_id").try_cast("bigint").alias("employee_key"), "district_id"
    ).filter(F.col("employee_key").isNotNull())
    roster = t.org_roster
    closure = org.org_closure(roster)
    subs = closure.select(F.col("ancestor_id").alias("manager_key"), F.col("employee_id").alias("employee_key"))
    grantees = cov.active_plan(t.ordered("employee_plan"), drop_placeholders=True).select(
        "employee_id", F.col("employee_id").try_cast("bigint").alias("employee_key")
    ).filter(F.col("employee_key").isNotNull())
    rows = access.access_districts(own, subs, grantees)
    named = rows.join(grantees, "employee_key").select("employee_id", "district_id", "via")
    pairs = closure.select(
        F.col("ancestor_id").alias("manager_id"), "employee_id", F.col("distance").alias("depth")
    )
    return named, pairs


def access_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Rebuild the row-level access tables; fails on a management cycle.

    Writes ``user_district_access`` (employee, district, own or subordinate)
    and ``manager_subordinate`` (manager, person beneath, depth).
    """
    t = tables(spark, data_dir)
    out = _store(spark, store, data_dir)
    rows, pairs = access_rows(t)
    overwrite_table(pairs, table_location(out, "manager_subordinate"))
    path = overwrite_table(rows, table_location(out, "user_district_access"))
    return spark.read.parquet(path)


def deal_extract(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Daily dashboard extracts: revenue splits, approved temp-coverage splits, deals with owners.

    Returns the revenue split extract.
    """
    t = tables(spark, data_dir)
    out = _store(spark, store, data_dir)
    attrs = ("name", "account_id", "stage", "forecast_category", "close_date")
    facts = dl.split_facts(t.deals, t.splits, deal_cols=attrs)
    revenue = facts.select(
        "split_id", "deal_id", "owner_id", "territory_id", "percent", "amount_usd",
        *[F.col(f"deal_{c}").alias(c) for c in attrs],
    )
    temp = dl.live_splits(t.splits, "Temp Coverage").filter(F.coalesce(F.col("approved"), F.lit(False)))
    owners = cov.latest_plan_rows(t.ordered("employee_plan")).select(
        blank_to_null("user_id").alias("_uid"), F.struct("employee_id", "name", "email").alias("owner"),
    ).filter(F.col("_uid").isNotNull()).groupBy("_uid").agg(F.max("owner").alias("owner")).select(
        "_uid", F.col("owner.name").alias("owner_name"), F.lower(F.trim("owner.email")).alias("owner_email")
    )
    d = dl.in_scope_deals(t.deals)
    with_owner = d.join(owners, d["owner_id"] == owners["_uid"], "left").drop("_uid")
    overwrite_table(temp, table_location(out, "temp_coverage_splits"))
    overwrite_table(with_owner, table_location(out, "deals_with_owner"))
    # Dashboards read the split extract by close period, so it is stored by
    # close month and period filters prune files.
    by_month = revenue.withColumn("close_month", F.trunc("close_date", "month"))
    path = overwrite_table(by_month, table_location(out, "revenue_splits"), partition_by=["close_month"])
    return spark.read.parquet(path).select(*revenue.columns)


def usage_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the raw usage log into a clean event table and a quarantine table, reading it once.

    Re-delivered copies are dropped by event id, times in four formats are
    parsed, and rows whose creation time does not parse go to the table
    ``quarantine`` of ``usage_log`` with their raw text. Its table ``events`` is
    partitioned by event month, so time-bounded reads prune files.
    """
    log = usage.parse_usage(usage.one_per_event(tables(spark, data_dir).tool_usage))
    rows = usage.sorted_log(log, "events", "quarantine").withColumn("event_month", F.trunc(F.to_date("created_at"), "month"))
    path = table_location(_store(spark, store, data_dir), "usage_log")
    events, _ = overwrite_tables(rows, path, ["events", "quarantine"], partition_by=["event_month"])
    return events.select(*usage.USAGE_COLUMNS)


# Columns of the territory export with the types they are loaded as.
TERRITORY_SPEC = (
    (True, "ordinal", "ordinal", "bigint"),
    *((True, name, name, "string") for name in ("territory_id", "time_label", "level", "description", "segment", "role_type")),
    *((True, name, name, "decimal(20,2)") for name in ("m1_quota", "overlay_quota", "partner_quota")),
)


def export_reload(
    spark: SparkSession, data_dir: str, report_date: _dt.date = STANDARD_AS_OF, store: str | None = None
) -> DataFrame:
    """Write the territory export as delimited files and load them back as typed rows of their report date.

    Rows with a quota that isn't a plain amount, and lines that can't be read,
    go to the table ``rejected`` of ``territory_load`` with the raw text of every column.
    """
    out = _store(spark, store, data_dir)
    export = tables(spark, data_dir).territory_export
    files_path = csv_export(export, table_location(out, f"territory_export_{report_date}"))
    raw = files.read_delimited(spark, files_path, export.columns, sep="|", malformed="malformed", line_breaks=True)
    raw = files.stamp_report_date(raw, r"territory_export_([0-9-]+)/", "yyyy-MM-dd", whole_path=True)
    spec = (*TERRITORY_SPEC, (True, "report_date", "report_date", "date"))
    rows = files.sort_by_spec(raw, spec, malformed="malformed")
    rows = rows.withColumn("table", F.when(F.col("misfit").isNull(), "loaded").otherwise("rejected"))
    loaded, _ = overwrite_tables(rows, table_location(out, "territory_load"), ["loaded", "rejected"])
    return loaded.drop("misfit")


# Buckets of the stored deal tables; a bucket is one file, and one task of a join.
DEAL_BUCKETS = 16


def deal_store_refresh(
    spark: SparkSession, data_dir: str, store: str | None = None, buckets: int = DEAL_BUCKETS
) -> DataFrame:
    """Store deals and their splits as catalogue tables in buckets of the deal id, and return the split shares.

    Reports join both tables many times a day; in buckets they join without a
    shuffle. Set ``buckets`` so that one holds some hundred megabytes.
    """
    t = tables(spark, data_dir)
    out = _store(spark, store, data_dir)
    deals, splits = (
        overwrite_bucketed(getattr(t, name), table_location(out, f"{name}_by_deal"), f"{name}_by_deal", ["deal_id"], buckets)
        for name in ("deals", "splits")
    )
    return dl.deal_splits(deals, splits)


def territory_quota_report(
    spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF, store: str | None = None
) -> DataFrame:
    """Node by quarter with level names, ancestor M1 quotas and relative quarter; stored."""
    t = tables(spark, data_dir)
    export = t.territory_export
    anc = quota.quota_ancestors(export)
    names = terr.territory_flatten(export)
    now = fiscal.as_of_fiscal(t.fiscal_calendar, as_of)
    j = anc.join(names, ["territory_id", "fiscal_year"], "left")
    offset = ((F.col("fiscal_year") * 4 + F.col("fiscal_quarter")) - (now["year"] * 4 + now["quarter"])).cast("int")
    report = j.select(
        "territory_id", "fiscal_year", "fiscal_quarter", "level",
        "theater_name", "area_name", "region_name", "district_name", "territory_name",
        "own_quota", "district_quota", "region_quota",
        offset.alias("quarter_offset"),
    ).withColumn("relative_quarter", fiscal.offset_label(F.col("quarter_offset"), "quarter"))
    path = overwrite_table(report, table_location(_store(spark, store, data_dir), "territory_quota_report"))
    return spark.read.parquet(path)


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known coverage rows with the employee's role and the node's names.

    Role is the roster role of the employee (numeric id match), else the
    plan's sales group; level and name come from the latest year in which the
    node is valid.
    """
    t = tables(spark, data_dir)
    rows = cov.coverage_rows(t.ordered("employee_plan"), t.overlay_map, t.territory_export).filter("is_known")
    plan = cov.active_plan(t.ordered("employee_plan"), drop_placeholders=True).select(
        "employee_id", F.trim("sales_group").alias("_group")
    )
    roster = t.org_roster.select(F.col("employee_id").alias("_rid"), F.col("role").alias("_role"))
    names = terr.territory_flatten(t.territory_export)
    latest = names.groupBy("territory_id").agg(
        F.max_by(F.struct("level", "territory_name"), F.col("fiscal_year")).alias("n")
    )
    j = (
        rows.join(plan, "employee_id", "left")
        .join(roster, F.col("employee_id").try_cast("bigint") == F.col("_rid"), "left")
        .join(latest, "territory_id", "left")
    )
    return j.select(
        "employee_id", "measure", "position", "territory_id",
        F.coalesce(F.col("_role"), F.col("_group")).alias("role"),
        F.col("n.level").alias("level"), F.col("n.territory_name").alias("territory_name"),
    )

