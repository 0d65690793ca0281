"""Attainment datasets: quota against booked credit per employee and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.numbers import MONEY, share_of
from quotaflow.functions.stages import stage_outcome
from quotaflow.functions.text import blank_to_null, not_true
from quotaflow.operators import attainment as att, coverage as cov, deals as dl, fiscal, org, quota
from quotaflow.operators.quota import PERIODS
from quotaflow.plans.common import STANDARD_QUOTA_YEAR, tables


def booked_credit(t) -> DataFrame:
    """Won credit rows: (user_id, measure, fiscal_year, fiscal_quarter, amount_usd).

    M1 is the revenue split's amount for its owner and for the deal's SE (once
    per user and split); M2 is the full deal amount for each overlay seller.
    Revenue and overlay splits meet the won in-scope deals in one join; each
    split row fans out to its credited users with an explode.
    """
    won = dl.in_scope_deals(t.deals).filter(stage_outcome("stage") == "Won").select(
        F.col("deal_id").alias("_did"), F.col("amount_usd").alias("_usd"),
        F.col("close_date").alias("deal_close_date"), blank_to_null("se_owner_id").alias("_se"),
    )
    is_rev = dl.split_type_is("Revenue")
    s = t.splits.filter((is_rev | dl.split_type_is("Overlay")) & not_true("deleted"))
    j = s.join(won, s["deal_id"] == won["_did"], "inner")
    users = F.when(is_rev, F.array_distinct(F.array(F.col("owner_id"), F.col("_se")))).otherwise(F.array(F.col("owner_id")))
    amount = F.when(is_rev, share_of("_usd", "percent")).otherwise(F.col("_usd").cast(MONEY))
    rows = j.select(
        F.explode(users).alias("user_id"), amount.alias("amount_usd"), "deal_close_date",
        F.when(is_rev, F.lit("M1")).otherwise(F.lit("M2")).alias("measure"),
    ).filter(F.col("user_id").isNotNull())
    rows = fiscal.with_fiscal(rows, "deal_close_date", t.fiscal_calendar, prefix="b_")
    return rows.filter(F.col("b_year").isNotNull()).select(
        "user_id", "measure", F.col("b_year").alias("fiscal_year"), F.col("b_quarter").alias("fiscal_quarter"), "amount_usd"
    )


def _employee_actuals(t, plan: DataFrame) -> DataFrame:
    periods = att.period_actuals(att.quarter_actuals(booked_credit(t)))
    users = plan.select("employee_id", blank_to_null("user_id").alias("user_id")).filter(F.col("user_id").isNotNull())
    return periods.join(users, "user_id").select("employee_id", "measure", "fiscal_year", "period", "actual")


def _performance(t, plan_year: int) -> DataFrame:
    plan = cov.latest_plan_rows(t.ordered("employee_plan"))
    actuals = _employee_actuals(t, plan).filter(F.col("fiscal_year") == plan_year).drop("fiscal_year")
    perf = att.performance_long(quota.employee_quota(plan), actuals)
    return perf.withColumn("fiscal_year", F.lit(plan_year))


# Measures and periods of the wide performance export, as (column part, fiscal year, period).
MEASURES = ("m1", "m2")
EXPORT_PERIODS = (
    ("fy22", 2022, "FY"), ("fy23", 2023, "FY"), ("fy24_q1", 2024, "Q1"), ("fy24_q2", 2024, "Q2"),
    ("fy24_q3", 2024, "Q3"), ("fy24_q4", 2024, "Q4"), ("fy24", 2024, "FY"),
)


def performance_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied quota, actual and ratio per employee, measure, fiscal year and period, in long form.

    Cells without any figure stay as rows. The ratio is the supplied one.
    """
    cells = [
        F.struct(
            F.lit(measure.upper()).alias("measure"), F.lit(year).alias("fiscal_year"), F.lit(period).alias("period"),
            F.col(f"{measure}_{part}_quota").alias("quota"), F.col(f"{measure}_{part}_actual").alias("actual"),
            F.round(F.col(f"{measure}_{part}_ratio").try_cast("decimal(38,18)"), 4).cast(att.RATIO).alias("ratio"),
        )
        for measure in MEASURES for part, year, period in EXPORT_PERIODS
    ]
    rows = tables(spark, data_dir).performance.select("employee_id", F.inline(F.array(*cells)))
    return rows.withColumn("plan_status", att.plan_status(F.col("quota"), F.col("actual")))


def blended_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """M1 and M2 quota and actual combined into one ratio per employee, fiscal year and period."""
    return att.blended_attainment(performance_long(spark, data_dir), keys=("employee_id", "fiscal_year", "period"))


def attainment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and fiscal year: the supplied M1 full-year ratio and a pass flag."""
    return att.attainment_history(performance_long(spark, data_dir).filter((F.col("measure") == "M1") & (F.col("period") == "FY")))


def attainment_report(spark: SparkSession, data_dir: str, plan_year: int = STANDARD_QUOTA_YEAR) -> DataFrame:
    """Every roster employee by every period: M1 quota, actual and ratio, the
    blended ratio, and the names of their top six management levels.

    The period scaffold is an explode of the seven period labels per employee,
    not a join.
    """
    t = tables(spark, data_dir)
    roster = t.org_roster
    perf = _performance(t, plan_year)
    # M1 figures and the blended ratio come from one aggregation of the
    # performance rows, so the bookings behind them are computed once.
    both = att.blended_attainment(perf, keep_measures=True).select(
        F.col("employee_id").try_cast("bigint").alias("_eid"), F.col("period").alias("_p"),
        F.col("m1_quota").alias("quota"), F.col("m1_actual").alias("actual"),
        att.ratio(F.col("m1_actual"), F.col("m1_quota")).alias("ratio"),
        att.plan_status(F.col("m1_quota"), F.col("m1_actual")).alias("plan_status"),
        "blended_ratio",
    )
    levels = org.org_levels(roster, org.org_paths(roster)).select(
        F.col("employee_id").alias("_lid"), *[f"level{i}_name" for i in range(1, 7)]
    )
    grid = roster.select("employee_id", "name", F.explode(F.array(*[F.lit(p) for p in PERIODS])).alias("period"))
    j = (
        grid.join(both, (grid["employee_id"] == both["_eid"]) & (grid["period"] == both["_p"]), "left")
        .join(levels, grid["employee_id"] == levels["_lid"], "left")
    )
    return j.select(
        "employee_id", "name", grid["period"], F.lit(plan_year).alias("fiscal_year"),
        "quota", "actual", "ratio", F.coalesce("plan_status", F.lit("No plan")).alias("plan_status"),
        "blended_ratio", *[f"level{i}_name" for i in range(1, 7)],
    )
