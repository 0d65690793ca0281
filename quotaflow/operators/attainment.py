"""Attainment: quota against actual bookings per employee, measure and period.

Actuals are booked (won) credit in a fiscal year: M1 from revenue splits the
employee owns or supports as the deal's SE, M2 from overlay credit. Quota is
the employee plan's. Periods are the four quarters, both halves and the year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.numbers import MONEY
from quotaflow.operators.quota import PERIODS

RATIO = "decimal(12,4)"


def quarter_actuals(credit: DataFrame) -> DataFrame:
    """Sum booked credit per (user_id, measure, fiscal_year, fiscal_quarter).

    ``credit`` rows carry user_id, measure, fiscal_year, fiscal_quarter and
    amount_usd; aggregation is map-side, so a prolific seller is no hot spot.
    """
    return credit.groupBy("user_id", "measure", "fiscal_year", "fiscal_quarter").agg(
        F.sum("amount_usd").cast(MONEY).alias("actual")
    )


def period_actuals(quarters: DataFrame) -> DataFrame:
    """Quarter actuals widened to the seven periods (missing quarters count 0)."""
    q = {i: F.coalesce(F.max(F.when(F.col("fiscal_quarter") == i, F.col("actual"))), F.lit(0)) for i in (1, 2, 3, 4)}
    g = quarters.groupBy("user_id", "measure", "fiscal_year").agg(*[q[i].alias(f"a{i}") for i in (1, 2, 3, 4)])
    values = {
        "Q1": F.col("a1"), "Q2": F.col("a2"), "Q3": F.col("a3"), "Q4": F.col("a4"),
        "1H": F.col("a1") + F.col("a2"), "2H": F.col("a3") + F.col("a4"),
        "FY": F.col("a1") + F.col("a2") + F.col("a3") + F.col("a4"),
    }
    entries = F.array(*[F.struct(F.lit(p).alias("period"), values[p].cast(MONEY).alias("actual")) for p in PERIODS])
    return g.select("user_id", "measure", "fiscal_year", F.inline(entries))


def ratio(actual: Column, quota: Column) -> Column:
    """actual / quota to four places; NULL when quota is NULL or 0."""
    return F.round(F.try_divide(actual, F.nullif(quota, F.lit(0))), 4).cast(RATIO)


def plan_status(quota: Column, actual: Column) -> Column:
    """'No plan' without quota and actual, 'Zero quota', else 'Quota'."""
    return (
        F.when(quota.isNull() & actual.isNull(), F.lit("No plan"))
        .when(F.coalesce(quota, F.lit(0)) == 0, F.lit("Zero quota"))
        .otherwise(F.lit("Quota"))
    )


def performance_long(quota_long: DataFrame, actuals: DataFrame) -> DataFrame:
    """Quota, actual and ratio per employee, measure and period in long form.

    ``quota_long`` is (employee_id, measure, period, quota); ``actuals`` is
    (employee_id, measure, period, actual). Employees with a plan and no
    bookings get actual 0.
    """
    j = quota_long.join(actuals, ["employee_id", "measure", "period"], "full")
    actual = F.coalesce(F.col("actual"), F.when(F.col("quota").isNotNull(), F.lit(0)).cast(MONEY)).cast(MONEY)
    return j.select(
        "employee_id", "measure", "period", F.col("quota").cast(MONEY).alias("quota"), actual.alias("actual"),
        ratio(actual, F.col("quota")).alias("ratio"),
        plan_status(F.col("quota"), F.col("actual")).alias("plan_status"),
    )


def blended_attainment(perf: DataFrame, keep_measures: bool = False, keys=("employee_id", "period")) -> DataFrame:
    """M1 and M2 combined for each value of the keys.

    Quota and actual add, ignoring a NULL side. The ratio needs every
    non-NULL quota to be above 0, so an M2 quota of 0 gives NULL. With
    ``keep_measures`` the per-measure quota and actual columns
    (``m1_quota`` .. ``m2_actual``) stay in the output.
    """
    g = perf.groupBy(*keys).agg(
        F.max(F.when(F.col("measure") == "M1", F.col("quota"))).alias("m1_quota"),
        F.max(F.when(F.col("measure") == "M2", F.col("quota"))).alias("m2_quota"),
        F.max(F.when(F.col("measure") == "M1", F.col("actual"))).alias("m1_actual"),
        F.max(F.when(F.col("measure") == "M2", F.col("actual"))).alias("m2_actual"),
    )

    def add(a: str, b: str) -> Column:
        return F.when(F.col(a).isNull() & F.col(b).isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))
        ).cast(MONEY)

    q, a = add("m1_quota", "m2_quota"), add("m1_actual", "m2_actual")
    all_positive = F.coalesce(F.col("m1_quota") > 0, F.lit(True)) & F.coalesce(F.col("m2_quota") > 0, F.lit(True))
    kept = ["m1_quota", "m2_quota", "m1_actual", "m2_actual"] if keep_measures else []
    return g.select(
        *keys, q.alias("blended_quota"), a.alias("blended_actual"),
        F.when(all_positive & q.isNotNull(), ratio(a, q)).alias("blended_ratio"),
        *kept,
    )


def attainment_history(yearly: DataFrame) -> DataFrame:
    """Per employee and year: the FY ratio rounded to two places and a pass flag.

    The ratio is rounded before the test, so 0.996 passes; a ratio of 0 or
    NULL gives a NULL flag.
    """
    r = F.round(F.col("ratio"), 2).cast("decimal(8,2)")
    return yearly.select(
        "employee_id", "fiscal_year", r.alias("ratio"),
        F.when(r > 0, (r >= 1).cast("int")).alias("passed"),
    )
