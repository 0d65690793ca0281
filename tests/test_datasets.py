"""Datasets against their reference SQL, jobs on rerun, and runs over odd rows."""

import inspect
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from quotaflow.plans import activity, attainment, calendar, extracts, jobs, organization, oracles, pipeline, reports, scorecards
from quotaflow.sources.sinks import overwrite_table, read_stored
from quotaflow.sources.tables import TABLE_COLUMNS
from quotaflow.streaming import usage_rollup
from quotaflow.testing import compare, register_tables

MODULES = (activity, attainment, calendar, extracts, jobs, organization, pipeline, reports, scorecards, usage_rollup)


def dataset(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None and inspect.isfunction(fn) and fn.__module__ == m.__name__:
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    register_tables(con, sf001, list(TABLE_COLUMNS))
    return con


@pytest.mark.parametrize("name", sorted(oracles.oracle_queries()))
def test_matches_reference_sql(spark, sf001, duck, name):
    ok, msg = compare(dataset(name)(spark, sf001), duck, oracles.oracle_queries()[name])
    assert ok, msg


def test_refresh_jobs_replace_on_rerun(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    for job in (jobs.territory_quota_refresh, jobs.coverage_refresh, jobs.usage_ingest, jobs.deal_extract):
        first = job(spark, sf0001, store=store).count()
        again = job(spark, sf0001, store=store).count()
        assert first == again > 0


def test_stream_rollup_counts_each_event_once(spark, sf0001, tmp_path):
    store = str(tmp_path / "stream")
    once = usage_rollup.usage_stream_rollup(spark, sf0001, store=store)
    twice = usage_rollup.usage_stream_rollup(spark, sf0001, store=store)
    total = once.agg(F.sum("events")).first()[0]
    assert total == twice.agg(F.sum("events")).first()[0]
    assert total == activity.usage_events(activity.tables(spark, sf0001)).count()


def test_flagship_has_splits_and_quota_rows(spark, sf0001):
    df = reports.manager_weekly_extract(spark, sf0001)
    kinds = {r.row_type for r in df.select("row_type").distinct().collect()}
    assert kinds == {"Split", "Quota only"}
    splits = df.filter("row_type = 'Split'")
    assert splits.count() == pipeline.deal_splits(spark, sf0001).count()
    assert splits.select("split_id").distinct().count() == splits.count()


def _keyed(name):
    return {
        "deal_splits": ["split_id"], "stage_classify": ["deal_id"], "snapshot_as_of": ["deal_id"],
        "coverage_expand": ["employee_id", "position", "territory_id"], "org_paths": ["employee_id"],
        "territory_flatten": ["territory_id", "fiscal_year"], "quota_ancestors": ["territory_id", "fiscal_year", "fiscal_quarter"],
        "first_use": ["login", "tool"], "cert_sequence": ["event_id"], "district_access": ["user_id", "district_id"],
        "employee_quota": ["employee_id", "measure", "period"], "portfolio_breakdown": ["deal_id", "family"],
        "performance_long": ["employee_id", "measure", "fiscal_year", "period"],
        "blended_attainment": ["employee_id", "fiscal_year", "period"],
        "attainment_report": ["employee_id", "period"], "territory_remap": ["deal_id"],
        "identity_backfill": ["employee_id"], "channel_executive_extract": ["district_id", "fiscal_year", "fiscal_quarter"],
        "team_activity_report": ["employee_id"], "open_deals_attainment_extract": ["owner_id"],
    }.get(name)


ODD_DATASETS = sorted(set(oracles.oracle_queries()) | {
    "coverage_expand", "org_paths", "district_access", "employee_quota", "portfolio_breakdown",
    "coverage_by_territory", "delegate_access", "employee_home_quota", "overlay_resolve", "role_classify",
    "org_levels", "subordinate_access", "column_lengths", "coverage_alignment", "manager_weekly_extract",
    "pooled_credit", "participation_extract", "geo_deal_extract", "inside_sales_extract", "territory_remap",
    "territory_crosswalk", "identity_backfill", "subdivision_access", "open_deals_attainment_extract",
    "territory_analysis_extract", "channel_executive_extract", "team_activity_report", "account_planning_report",
    "performance_long", "blended_attainment", "attainment_history", "attainment_report", "training_log",
    "partner_enablement_report", "partner_deals_extract", "quota_resolve",
    "comp_classify", "forecast_vs_quota", "coverage_collapse", "monthly_achievement", "training_status", "poc_status",
})


@pytest.mark.parametrize("name", ODD_DATASETS)
def test_runs_on_odd_rows(spark, odd_dir, name):
    df = dataset(name)(spark, odd_dir)
    n = df.count()
    assert n > 0
    key = _keyed(name)
    if key:
        assert df.select(*key).distinct().count() == n


def test_refreshes_of_two_folders_stay_readable(spark, sf0001, sf001):
    first = jobs.coverage_refresh(spark, sf0001)
    rows = first.count()
    second = jobs.coverage_refresh(spark, sf001)
    assert first.count() == rows < second.count()
    jobs.coverage_refresh(spark, sf0001)
    assert first.count() == rows


def test_plan_roster_has_one_row_per_active_employee(spark, sf0001):
    roster = jobs.plan_roster_refresh(spark, sf0001)
    plan = spark.read.parquet(f"{sf0001}/employee_plan.parquet").collect()
    active = {r.employee_id.strip(): r for r in plan if not r.termination_date.strip() and r.name[:1].isalpha() and not r.name.startswith("SR-")}
    override = {r.user_id: r.role_override.strip() for r in spark.read.parquet(f"{sf0001}/crm_users.parquet").collect() if (r.role_override or "").strip()}
    rows = roster.collect()
    assert sorted(r.employee_id for r in rows) == sorted(active)
    for row in rows:
        name = active[row.employee_id].plan_name or ""
        code = name.split("(", 1)[1].split(")", 1)[0].strip() if "(" in name and ")" in name.split("(", 1)[1] else ""
        assert row.plan_code == (code or None)
        assert row.role == override.get(row.user_id, row.role)
    assert any(row.user_id in override for row in rows)


def test_performance_keeps_every_supplied_figure(spark, sf0001):
    wide = spark.read.parquet(f"{sf0001}/performance.parquet").collect()
    long = {(r.employee_id, r.measure, r.fiscal_year, r.period): r for r in attainment.performance_long(spark, sf0001).collect()}
    assert len(long) == 14 * len(wide)
    for row in wide:
        assert long[row.employee_id, "M1", 2023, "FY"].actual == row.m1_fy23_actual
        assert long[row.employee_id, "M2", 2024, "Q3"].quota == row.m2_fy24_q3_quota
        ratio = row.m1_fy22_ratio
        assert long[row.employee_id, "M1", 2022, "FY"].ratio == (None if not ratio else round(Decimal(ratio), 4)) or abs(
            long[row.employee_id, "M1", 2022, "FY"].ratio - Decimal(ratio)
        ) <= Decimal("0.00005")
    history = attainment.attainment_history(spark, sf0001)
    assert history.count() == 3 * len(wide)
    assert history.filter("(passed = 1) != (ratio >= 1)").count() == 0


def test_stopped_refresh_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    overwrite_table(spark.range(3), path)
    with pytest.raises(Exception, match="stopped half way"):
        overwrite_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped half way"))).alias("id")), path)
    assert read_stored(spark, path).count() == 3
    overwrite_table(spark.range(5), path)
    assert read_stored(spark, path).count() == 5


def test_stream_counts_a_replaced_log_anew(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/tool_usage.parquet").toPandas()
    (tmp_path / "data").mkdir()
    target, store = tmp_path / "data" / "tool_usage.parquet", str(tmp_path / "store")
    counted = lambda: usage_rollup.usage_stream_rollup(spark, str(tmp_path / "data"), store=store).agg(F.sum("events")).first()[0]
    log.head(200).to_parquet(target, coerce_timestamps="us")
    few = counted()
    log.to_parquet(target, coerce_timestamps="us")
    all_of_it = counted()
    assert all_of_it > few and counted() == all_of_it
