"""Report datasets composed from the operators.

The flagship is ``manager_weekly_extract``: the split-level pipeline with
territory and personal quotas, SE alignment, temp coverage and movement since
last week. Deal-level frames are joined to the split facts on ``deal_id``;
once the facts are partitioned by deal id, the following sort-merge joins
only shuffle the smaller deal-level side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.numbers import MONEY, zero_money
from quotaflow.functions.stages import stage_band, stage_outcome
from quotaflow.functions.text import blank_to_null, norm_label
from quotaflow.operators import changes, coverage as cov, deals as dl, fiscal, quota
from quotaflow.operators.territory import DISTRICT_ID_LENGTH
from quotaflow.plans.common import STANDARD_AS_OF, STANDARD_QUOTA_YEAR, tables

# Sales group whose members carry personal SE quota.
SE_GROUP = "systems engineering"
# Fiscal month standing for a quarter on quota-only rows (the middle month).
MIDDLE_MONTH = {1: 2, 2: 5, 3: 8, 4: 11}


def se_quarter_quota(plan_active: DataFrame, plan_year: int) -> DataFrame:
    """(se_user_id, fiscal_year, fiscal_quarter, se_quarter_quota) of SE plan employees.

    Plans carry one fiscal year's quota, so quarters are stamped with
    ``plan_year``.
    """
    se = cov.one_per_user(
        plan_active.filter(norm_label("sales_group") == SE_GROUP), "employee_id", "m1_q1", "m1_q2", "m1_q3", "m1_q4"
    ).withColumnRenamed("user_id", "se_user_id")
    q = F.array(*[
        F.struct(F.lit(i).alias("fiscal_quarter"), F.col(f"m1_q{i}").cast(MONEY).alias("se_quarter_quota"))
        for i in (1, 2, 3, 4)
    ])
    return se.select("employee_id", "se_user_id", F.lit(plan_year).alias("fiscal_year"), F.inline(q))


def with_home_quota(se_quota: DataFrame, plan: DataFrame, territory_quota: DataFrame) -> DataFrame:
    """Add the district and region quarter quota of each SE's home district to :func:`se_quarter_quota`."""
    home = cov.with_home_district(plan).select("employee_id", F.col("home_district_id").alias("territory_id"))
    quotas = territory_quota.select(
        "territory_id", "fiscal_year", "fiscal_quarter",
        F.col("own_quota").alias("home_district_quota"), F.col("region_quota").alias("home_region_quota"),
    )
    return se_quota.join(home, "employee_id", "left").join(quotas, ["territory_id", "fiscal_year", "fiscal_quarter"], "left").drop("territory_id")


def resolve_quotas(
    facts: DataFrame, territory_quota: DataFrame, se_quota: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Choose geography and personal quota for split facts; add quota-only SE rows.

    ``facts`` carry ``territory_id``, ``deal_close_date`` and
    ``deal_se_owner_id``; ``se_quota`` comes from :func:`with_home_quota`.
    District and region quota are those above the split's territory, or those
    of the SE's home district when that territory has none. Personal quota is
    the SE owner's, or the territory's own when the owner has none. An SE
    quarter without any split keeps one quota-only row dated in the quarter's
    middle month.

    One full join finds both the SE's quota and the SE quarters without splits.
    Splits without an SE get a key of their own there, so that they spread over
    all tasks.
    """
    f = fiscal.with_fiscal(facts, "deal_close_date", calendar, prefix="fq_")
    tq = territory_quota.select(
        "territory_id", F.col("fiscal_year").alias("fq_year"), F.col("fiscal_quarter").alias("fq_quarter"),
        F.col("own_quota").alias("territory_quota"),
        F.when(F.length("territory_id") == DISTRICT_ID_LENGTH, F.col("own_quota")).otherwise(F.col("district_quota")).alias("district_quota"),
        "region_quota",
    )
    f = f.join(tq, ["territory_id", "fq_year", "fq_quarter"], "left").withColumn(
        "_key", F.coalesce(blank_to_null("deal_se_owner_id"), F.concat(F.lit("no SE "), F.col("split_id")))
    )
    q = se_quota.drop("employee_id")
    same = (f["_key"] == q["se_user_id"]) & (f["fq_year"] == q["fiscal_year"]) & (f["fq_quarter"] == q["fiscal_quarter"])
    month = F.create_map(*[F.lit(x) for kv in MIDDLE_MONTH.items() for x in kv])
    on_split = F.col("split_id").isNotNull()
    return f.join(q, same, "full").withColumns({
        "row_type": F.when(on_split, "Split").otherwise("Quota only"),
        "deal_se_owner_id": F.when(on_split, F.col("deal_se_owner_id")).otherwise(F.col("se_user_id")),
        "fq_year": F.when(on_split, F.col("fq_year")).otherwise(F.col("fiscal_year")),
        "fq_month": F.when(on_split, F.col("fq_month")).otherwise(F.element_at(month, F.col("fiscal_quarter"))),
        "fq_quarter": F.when(on_split, F.col("fq_quarter")).otherwise(F.col("fiscal_quarter")),
        "district_quota": F.coalesce("district_quota", "home_district_quota"),
        "region_quota": F.coalesce("region_quota", "home_region_quota"),
        "se_quarter_quota": F.coalesce("se_quarter_quota", "territory_quota"),
    }).drop("_key", "se_user_id", "fiscal_year", "fiscal_quarter", "home_district_quota", "home_region_quota")


def weekly_deal_status(
    scoped_deals: DataFrame, history: DataFrame, splits: DataFrame, rosters: DataFrame, as_of: _dt.date | str
) -> DataFrame:
    """Per in-scope deal: SE alignment with the temp-coverage check, the
    temp-coverage owners, and movement and change status since last week.

    One pass over the deals: the snapshot and the temp-coverage owner lists
    join on ``deal_id`` (both sides keyed by deal, so no key is hot), the
    roster lookup is a two-key equi-join, and whether the SE has a temp
    record is read from the deal's owner list instead of a second join.
    """
    snap = changes.snapshot_as_of(history, as_of)
    owners = dl.temp_owner_lists(splits)
    d = scoped_deals.select(
        "deal_id", "territory_id", "se_owner_id", "stage", "forecast_category", "close_date", "amount", "amount_usd"
    )
    j = changes.with_snapshot(d, snap).join(owners, "deal_id", "left")
    r = rosters.select(F.col("territory_id").alias("_rt"), F.col("user_id").alias("_ru"))
    se = blank_to_null("se_owner_id")
    j = j.join(r, (j["territory_id"] == r["_rt"]) & (se == r["_ru"]), "left")
    has_temp = F.coalesce(F.array_contains("temp_owners", se), F.lit(False))
    alignment, temp_record = dl.alignment_status(se, F.col("_ru").isNotNull(), has_temp)
    movement = changes.movement_columns(as_of)[0]
    status = changes.diff_columns()[-1]
    return j.select(
        F.col("deal_id").alias("_d_id"),
        alignment.alias("alignment"), temp_record.alias("temp_record"),
        F.array_join("temp_owners", ";").alias("temp_owner_ids"),
        movement, status,
    )


def manager_weekly_extract(
    spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF, plan_year: int = STANDARD_QUOTA_YEAR
) -> DataFrame:
    """Weekly split-level pipeline for managers.

    One row per kept revenue split (row_type 'Split') plus one row per SE
    quarter with quota but no split (row_type 'Quota only'). Each split row
    carries deal attributes, fiscal period, stage outcome and band, pipeline
    and bookings amounts, deal size band, territory / district / region quota
    of the split territory, the SE's quarter quota, SE alignment with the
    temp-coverage check, the deal's temp-coverage owners and its movement and
    change status since last week.

    Grain warning: quota columns repeat on every split of a quarter and must
    not be summed across rows; amounts may be summed.
    """
    t = tables(spark, data_dir)
    deal_cols = ("name", "account_id", "stage", "forecast_category", "close_date", "se_owner_id",
                 "partner_sourced", "amount_usd")
    scoped = dl.in_scope_deals(t.deals)
    facts = dl.split_facts(scoped, t.splits, deal_cols=deal_cols)
    plan = cov.active_plan(t.ordered("employee_plan"))
    expanded = cov.coverage_expand(plan, t.territory_export)
    rosters = dl.territory_rosters(plan, expanded)

    tq = quota.quota_ancestors(t.territory_export)
    sq = with_home_quota(se_quarter_quota(plan, plan_year), plan, tq)
    resolved = resolve_quotas(facts, tq, sq, t.fiscal_calendar)
    per_deal = weekly_deal_status(scoped, t.deal_history, t.splits, rosters, as_of)
    j = resolved.join(per_deal, resolved["deal_id"] == per_deal["_d_id"], "left")
    outcome = stage_outcome("deal_stage")
    amt = F.coalesce(F.col("amount_usd"), zero_money())
    is_split = F.col("row_type") == "Split"

    def amount_if(cond) -> F.Column:
        return F.when(is_split, F.when(F.coalesce(cond, F.lit(False)), amt).otherwise(zero_money())).cast(MONEY)

    return j.select(
        "row_type", "split_id", "deal_id",
        F.col("deal_name").alias("deal_name"),
        F.col("deal_account_id").alias("account_id"),
        "owner_id",
        F.col("deal_se_owner_id").alias("se_owner_id"),
        "territory_id",
        F.substring("territory_id", 1, DISTRICT_ID_LENGTH).alias("district_id"),
        F.col("deal_stage").alias("stage"),
        outcome.alias("outcome"),
        stage_band("deal_stage").alias("band"),
        F.trim("deal_forecast_category").alias("forecast_category"),
        F.col("deal_close_date").alias("close_date"),
        F.col("fq_year").alias("fiscal_year"),
        F.col("fq_quarter").alias("fiscal_quarter"),
        F.col("fq_month").alias("fiscal_month"),
        F.when(F.col("fq_year").isNotNull(), fiscal.quarter_label(F.col("fq_year"), F.col("fq_quarter"))).alias("quarter_label"),
        "percent", "amount_usd",
        amount_if(outcome == "Open").alias("open_usd"),
        amount_if(outcome == "Won").alias("booked_usd"),
        amount_if(outcome == "Lost").alias("lost_usd"),
        dl.size_band(F.col("deal_amount_usd")).alias("size_band"),
        "territory_quota", "district_quota", "region_quota", "se_quarter_quota",
        "alignment", "temp_record", "temp_owner_ids", "movement", "change_status",
    )


def quota_resolve(
    spark: SparkSession, data_dir: str, plan_year: int = STANDARD_QUOTA_YEAR
) -> DataFrame:
    """Geography and personal quota chosen for each split, plus quota-only SE quarters."""
    t = tables(spark, data_dir)
    facts = dl.split_facts(t.deals, t.splits, deal_cols=("close_date", "se_owner_id"))
    plan = cov.active_plan(t.ordered("employee_plan"))
    territory_quota = quota.quota_ancestors(t.territory_export)
    se_quota = with_home_quota(se_quarter_quota(plan, plan_year), plan, territory_quota)
    resolved = resolve_quotas(facts, territory_quota, se_quota, t.fiscal_calendar)
    return resolved.select(
        "row_type", "split_id", "deal_id", F.col("deal_se_owner_id").alias("se_owner_id"), "territory_id",
        F.col("fq_year").alias("fiscal_year"), F.col("fq_quarter").alias("fiscal_quarter"),
        F.col("fq_month").alias("fiscal_month"), "amount_usd",
        "territory_quota", "district_quota", "region_quota", "se_quarter_quota",
    )
