"""Dashboard extracts composed from the operators: SE participation, geography,
inside sales, attainment, channel, territory analysis, team activity and
account planning. Each takes a Spark session and a data folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow.functions.numbers import MONEY, share_of, sum_money, zero_money
from quotaflow.functions.stages import stage_outcome
from quotaflow.functions.text import blank_to_null, norm_email, norm_label, not_true, text_is_true
from quotaflow.operators import access, coverage as cov, deals as dl, fiscal, org, partners, quota, territory as terr, usage
from quotaflow.operators.territory import DISTRICT_ID_LENGTH, LEAF_LEVEL
from quotaflow.plans.activity import enrolments
from quotaflow.plans.common import STANDARD_AS_OF, STANDARD_QUOTA_YEAR, tables
from quotaflow.plans.reports import SE_GROUP, se_quarter_quota


def _plan(t) -> DataFrame:
    return cov.active_plan(t.ordered("employee_plan"))


def se_rosters(plan_active: DataFrame, export: DataFrame) -> DataFrame:
    """(territory_id, se_user_id): SEs covering each territory after expansion."""
    ses = plan_active.filter(norm_label("sales_group") == SE_GROUP)
    rosters = dl.territory_rosters(ses, cov.coverage_expand(ses, export))
    return rosters.select("territory_id", F.col("user_id").alias("se_user_id"))


def seller_territories(users: DataFrame) -> DataFrame:
    """(owner_id, seller_territory_id): each CRM user's profile territory."""
    return users.select(F.col("user_id").alias("owner_id"), F.col("territory_id").alias("seller_territory_id"))


def _pooled(t, plan_year: int, deal_cols: tuple[str, ...] = ()) -> DataFrame:
    plan = _plan(t)
    facts = dl.split_facts(t.deals, t.splits, deal_cols=("close_date", "se_owner_id", *deal_cols))
    facts = facts.join(seller_territories(t.crm_users), "owner_id", "left")
    return dl.pooled_credit(facts, se_rosters(plan, t.territory_export), se_quarter_quota(plan, plan_year), t.fiscal_calendar)


def pooled_credit(spark: SparkSession, data_dir: str, plan_year: int = STANDARD_QUOTA_YEAR) -> DataFrame:
    """Covering SEs credited with every non-temp split of their territories.

    Temp splits (the deal's SE does not cover the seller's profile territory)
    go to their SE uncredited; SE quarters with quota and no splits keep a 'No
    deals' row. One split appears once per credited SE, so amounts do not add
    up across SEs.
    """
    return _pooled(tables(spark, data_dir), plan_year).select(
        "row_type", "se_user_id", "split_id", "deal_id", "territory_id",
        F.col("fq_year").alias("fiscal_year"), F.col("fq_quarter").alias("fiscal_quarter"),
        "amount_usd", "is_temp", "credited", "se_quarter_quota",
    )


def participation_extract(spark: SparkSession, data_dir: str, plan_year: int = STANDARD_QUOTA_YEAR) -> DataFrame:
    """SE by split with pooled credit, quarter quota, stage amounts and detail compliance."""
    detail = ("stage", "amount_usd", "stage_before_close", "technical_win_state", "partner_engagement", "next_steps_at")
    rows = _pooled(tables(spark, data_dir), plan_year, detail)
    outcome = stage_outcome("deal_stage")
    amt = F.coalesce(F.col("amount_usd"), zero_money())
    required, complete = dl.detail_columns("deal_")
    on_split = F.col("split_id").isNotNull()
    return rows.select(
        "row_type", "se_user_id", "split_id", "deal_id", "territory_id",
        F.col("fq_year").alias("fiscal_year"), F.col("fq_quarter").alias("fiscal_quarter"),
        "is_temp", "credited", F.col("deal_stage").alias("stage"), outcome.alias("outcome"),
        F.when(outcome == "Open", amt).otherwise(zero_money()).cast(MONEY).alias("open_usd"),
        F.when(outcome == "Won", amt).otherwise(zero_money()).cast(MONEY).alias("booked_usd"),
        "se_quarter_quota", F.when(on_split, required).alias("detail_required"), complete.alias("detail_complete"),
    )


def geo_deal_extract(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """Split-level pipeline by the seller's profile territory, with period state and competitor.

    The profile territory is the first listed M1 territory of the split
    owner's plan; its district and region quarter quota are attached. There
    are no quota-only rows.
    """
    t = tables(spark, data_dir)
    facts = dl.split_facts(t.deals, t.splits, deal_cols=("stage", "close_date", "competitor"))
    latest = cov.latest_plan_rows(t.ordered("employee_plan"))
    profile = cov.one_per_user(latest, cov.first_listed().alias("profile_territory_id")).withColumnRenamed("user_id", "_uid")
    j = facts.join(profile, facts["owner_id"] == profile["_uid"], "left").drop("_uid")
    states = fiscal.period_state(j, "deal_close_date", t.fiscal_calendar, as_of)
    states = fiscal.with_fiscal(states, "deal_close_date", t.fiscal_calendar, prefix="g_")
    tq = quota.quota_ancestors(t.territory_export).select(
        F.col("territory_id").alias("profile_territory_id"), F.col("fiscal_year").alias("g_year"),
        F.col("fiscal_quarter").alias("g_quarter"), "district_quota", "region_quota",
    )
    out = states.join(tq, ["profile_territory_id", "g_year", "g_quarter"], "left")
    return out.select(
        "split_id", "deal_id", "owner_id", "territory_id", "profile_territory_id",
        F.substring("profile_territory_id", 1, DISTRICT_ID_LENGTH).alias("profile_district_id"),
        F.col("g_year").alias("fiscal_year"), F.col("g_quarter").alias("fiscal_quarter"),
        F.col("deal_stage").alias("stage"), stage_outcome("deal_stage").alias("outcome"),
        F.coalesce(blank_to_null("deal_competitor"), F.lit("Unknown")).alias("competitor"),
        "amount_usd", "quarter_state", "half_state", "year_state", "district_quota", "region_quota",
    )


def territory_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals tagged as inside sales when their territory's role type is Inside,
    with the territory moved under the alternate tree."""
    t = tables(spark, data_dir)
    d = t.deals.select("deal_id", "territory_id")
    return terr.territory_remap(d, "territory_id", terr.inside_sales_nodes(t.territory_export))


def inside_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base and overlay credit of deals in inside-sales territories, under the alternate tree."""
    t = tables(spark, data_dir)
    credit = dl.overlay_credit(t.deals, t.splits, deal_cols=("territory_id",))
    remapped = terr.territory_remap(credit, "deal_territory_id", terr.inside_sales_nodes(t.territory_export))
    return remapped.filter("is_inside_sales").select(
        "split_id", "deal_id", "owner_id", "credit_type", "percent", "amount_usd",
        "deal_territory_id", "remapped_territory_id", "remapped_district_id",
    )


def territory_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory nodes of the latest year with the CRM theater, division and
    sub-division most often booked on their deals."""
    t = tables(spark, data_dir)
    nodes = terr.territory_flatten(t.territory_export)
    latest = nodes.groupBy("territory_id").agg(F.max("fiscal_year").alias("fiscal_year"))
    current = nodes.join(latest, ["territory_id", "fiscal_year"]).select("territory_id", "fiscal_year", "level")
    return terr.territory_crosswalk(current, terr.derive_crosswalk(t.deals))


def identity_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan employees with a missing CRM user id filled from the CRM user of the same name."""
    t = tables(spark, data_dir)
    return cov.identity_backfill(t.employee_plan, t.crm_users)


def subdivision_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts granted by the CRM sub-divisions of one's deals, passed up the management chain."""
    t = tables(spark, data_dir)
    closure = org.org_closure(t.org_roster)
    subs = closure.select(F.col("ancestor_id").alias("manager_key"), F.col("employee_id").alias("employee_key"))
    return access.subdivision_access(t.deals, _plan(t), subs)


def open_deals_attainment_extract(
    spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF, plan_year: int = STANDARD_QUOTA_YEAR
) -> DataFrame:
    """Per seller: open pipeline beside quarter-to-date and year-to-date bookings against quota.

    Bookings are won split amounts closed in as_of's fiscal quarter (year)
    up to as_of; quota comes from the seller's plan for ``plan_year``.
    Attainment is NULL when quota is NULL or 0.
    """
    t = tables(spark, data_dir)
    now = fiscal.as_of_fiscal(t.fiscal_calendar, as_of)
    facts = dl.split_facts(t.deals, t.splits, deal_cols=("stage", "close_date"))
    f = fiscal.with_fiscal(facts, "deal_close_date", t.fiscal_calendar, prefix="o_")
    outcome = stage_outcome("deal_stage")
    amt = F.coalesce(F.col("amount_usd"), zero_money())
    upto = F.col("deal_close_date") <= fiscal.as_of_date(as_of)
    this_year = F.col("o_year") == now["year"]
    this_q = this_year & (F.col("o_quarter") == now["quarter"])
    g = f.filter(F.col("owner_id").isNotNull()).groupBy("owner_id").agg(
        sum_money(F.when(outcome == "Open", amt)).alias("open_usd"),
        sum_money(F.when((outcome == "Won") & this_q & upto, amt)).alias("booked_qtd_usd"),
        sum_money(F.when((outcome == "Won") & this_year & upto, amt)).alias("booked_ytd_usd"),
    )
    plan = cov.one_per_user(_plan(t), "employee_id", "name", "m1_q1", "m1_q2", "m1_q3", "m1_q4").withColumnRenamed("user_id", "_uid")
    j = g.join(plan, g["owner_id"] == plan["_uid"], "left")
    qcol = F.when(now["quarter"] == 1, F.col("m1_q1")).when(now["quarter"] == 2, F.col("m1_q2")).when(
        now["quarter"] == 3, F.col("m1_q3")).when(now["quarter"] == 4, F.col("m1_q4"))
    in_plan_year = now["year"] == plan_year
    quarter_quota = F.when(in_plan_year, qcol).cast(MONEY)
    annual_quota = F.when(in_plan_year, F.col("m1_q1") + F.col("m1_q2") + F.col("m1_q3") + F.col("m1_q4")).cast(MONEY)
    return j.select(
        "owner_id", "employee_id", "name", "open_usd", "booked_qtd_usd", "booked_ytd_usd",
        quarter_quota.alias("quarter_quota"), annual_quota.alias("annual_quota"),
        F.round(F.try_divide(F.col("booked_qtd_usd"), F.nullif(quarter_quota, F.lit(0))), 4).alias("qtd_attainment"),
        F.round(F.try_divide(F.col("booked_ytd_usd"), F.nullif(annual_quota, F.lit(0))), 4).alias("ytd_attainment"),
    )


def territory_analysis_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits with sales-cycle time, product family shares and the account's ultimate parent.

    Each split takes its percent of every family amount of its deal's
    portfolio breakdown. Parents are found by the short id, compared with case.
    """
    t = tables(spark, data_dir)
    facts = dl.split_facts(t.deals, t.splits, deal_cols=("account_id", "created_at", "close_date"))
    port = dl.portfolio_breakdown(t.deals, t.deal_lines, t.products)
    days, band = dl.cycle_columns("deal_")
    parents = t.accounts.select(F.col("account_id").alias("deal_account_id"), partners.family_key().alias("family_key")).join(
        partners.family_heads(t.accounts), "family_key", "left"
    )
    return facts.join(port, "deal_id", "left").join(parents, "deal_account_id", "left").select(
        "split_id", "deal_id", "owner_id", "territory_id", "family",
        share_of("family_usd", "percent").alias("family_split_usd"), days.alias("cycle_days"), band.alias("cycle_band"),
        F.col("family_key").alias("parent_account_key"), "parent_account_id", "parent_account_name",
    )


def _channel_facts(t) -> DataFrame:
    """Partner deals with the number of their evaluations, quotes and partner-made quotes.

    Deals, evaluations and quotes differ in grain, so they are stacked by deal
    id and meet in one aggregation instead of multiplying each other in joins.
    """
    deal = F.struct("partner_id", "account_id", "territory_id", "close_date", "stage", "amount_usd")
    none = F.lit(0)
    facts = t.deals.filter("partner_id is not null").select(
        "deal_id", deal.alias("deal"), none.alias("evaluations"), none.alias("quotes"), none.alias("partner_quotes")
    )
    loans = t.accounts.select(F.inline("evaluations")).select("deal_id", F.lit(1).alias("evaluations"))
    quotes = partners.account_quotes(t.accounts).select(
        "deal_id", F.lit(1).alias("quotes"), F.coalesce(F.col("partner_created").cast("int"), none).alias("partner_quotes")
    )
    stacked = facts.unionByName(loans, allowMissingColumns=True).unionByName(quotes, allowMissingColumns=True)
    counts = [F.sum(name).alias(name) for name in ("evaluations", "quotes", "partner_quotes")]
    return stacked.groupBy("deal_id").agg(F.max("deal").alias("deal"), *counts).filter("deal is not null").select("deal.*", *CHANNEL_COUNTS)


CHANNEL_COUNTS = ("evaluations", "quotes", "partner_quotes")


def channel_executive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """District by fiscal quarter with partner deals, their evaluations and quotes, and repeat business.

    The spine is every district quarter with an M1 quota row, kept even when
    no partner deal closed there.
    """
    t = tables(spark, data_dir)
    quarter = ["district_id", "fiscal_year", "fiscal_quarter"]
    spine = quota.quarter_rows(t.territory_export).filter(F.col("level_name") == "District").select(
        F.col("territory_id").alias("district_id"), "fiscal_year", "fiscal_quarter", F.col("quota").alias("district_quota")
    )
    repeat = partners.repeat_business(t.deals).select("partner_id", "account_id", "is_repeat")
    d = fiscal.with_fiscal(_channel_facts(t).join(repeat, ["partner_id", "account_id"], "left"), "close_date", t.fiscal_calendar, prefix="c_")
    outcome = stage_outcome("stage")
    counts = {
        "partner_deals": F.count(F.lit(1)),
        "partners": F.count_distinct("partner_id"),
        "partner_won_deals": F.count(F.when(outcome == "Won", F.lit(1))),
        "repeat_deals": F.count(F.when(F.col("is_repeat"), F.lit(1))),
        **{name: F.sum(name) for name in CHANNEL_COUNTS},
    }
    amounts = {
        "partner_won_usd": sum_money(F.when(outcome == "Won", F.col("amount_usd"))),
        "partner_open_usd": sum_money(F.when(outcome == "Open", F.col("amount_usd"))),
    }
    per = d.filter(F.col("c_year").isNotNull()).groupBy(
        F.substring("territory_id", 1, DISTRICT_ID_LENGTH).alias("district_id"),
        F.col("c_year").alias("fiscal_year"), F.col("c_quarter").alias("fiscal_quarter"),
    ).agg(*[value.alias(name) for name, value in (counts | amounts).items()])
    return spine.join(per, quarter, "left").select(
        *quarter, "district_quota",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.coalesce(F.col(c), zero_money()).alias(c) for c in amounts],
    )


def team_activity_report(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF, days: int = 90) -> DataFrame:
    """Roster with trailing tool use and learning-programme progress per employee.

    Usage is aggregated per login before the roster join, so a hot login is
    one partial aggregate.
    """
    t = tables(spark, data_dir)
    d = fiscal.as_of_date(as_of)
    recent = F.to_date("created_at").between(F.date_sub(d, days), d) & F.col("login").isNotNull()
    ev = usage.one_per_event(usage.clean_events(usage.parse_usage(t.tool_usage)).filter(recent))
    per = ev.groupBy("login").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("tool").alias("tools_used"),
        F.count_distinct(F.to_date("created_at")).alias("active_days"),
        F.max("created_at").alias("last_used"),
    )
    r = t.org_roster.select("employee_id", "name", "manager_id", "role", norm_email("email").alias("_email"))
    programmes = enrolments(t).groupBy(F.col("employee_id").try_cast("bigint").alias("employee_id")).agg(
        F.count("program").alias("assigned_programs"), F.count("completed_on").alias("completed_programs")
    )
    j = r.join(per, r["_email"] == per["login"], "left").join(programmes, "employee_id", "left")
    return j.select(
        "employee_id", "name", "manager_id", "role",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("tools_used", F.lit(0)).cast("bigint").alias("tools_used"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        "last_used",
        F.coalesce("assigned_programs", F.lit(0)).cast("bigint").alias("assigned_programs"),
        F.coalesce("completed_programs", F.lit(0)).cast("bigint").alias("completed_programs"),
    )


def account_planning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf territories of the latest year with their accounts and master account plans.

    Territories without accounts and accounts without plans are kept.
    ``running_plans`` counts an account's master plans up to each one's
    creation; plans created at the same time share a value.
    """
    t = tables(spark, data_dir)
    nodes = terr.territory_flatten(t.territory_export).filter(F.col("level") == LEAF_LEVEL)
    latest = nodes.groupBy("territory_id").agg(F.max_by("territory_name", "fiscal_year").alias("territory_name"))
    live = t.accounts.filter(not_true("deleted"))
    master = F.filter("plans", lambda plan: text_is_true(plan["is_master"]))
    plans = live.select("account_id", F.inline(master)).select(
        "account_id", "plan_id", "booking_goal", F.col("created_at").alias("planned_at"),
        F.count("*").over(Window.partitionBy("account_id").orderBy("created_at")).alias("running_plans"),
    )
    accounts = live.select("territory_id", "account_id", F.col("name").alias("account_name"), "account_type").join(plans, "account_id", "left")
    return latest.join(accounts, "territory_id", "left").select(
        "territory_id", "territory_name", "account_id", "account_name", "account_type",
        "plan_id", "booking_goal", "planned_at", F.coalesce("running_plans", F.lit(0)).cast("bigint").alias("running_plans"),
    )


def partner_deals_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner contacts and deals, with the deals' product lines and quote lines, to see who sells what with whom.

    Deals are those with a partner or distributor. ``row_type`` tells what a row
    is: 'Deal' (a deal and a contact who works on it, either of which may be
    missing), 'Line' or 'Quote line'. Every amount stands in one row only, so
    columns can be summed: the deal's in the row of its first contact. The
    partner is the deal's, else the contact's employer.
    """
    t = tables(spark, data_dir)
    d = t.deals.filter(F.col("partner_id").isNotNull() | F.col("distributor_id").isNotNull())
    header = d.select(
        "deal_id", F.col("partner_id").alias("deal_partner_id"), "distributor_id", F.col("account_id").alias("customer_id"),
        "stage", stage_outcome("stage").alias("outcome"), "close_date", "amount_usd",
    )
    contacts = t.contacts.filter(not_true("deleted")).select(
        "contact_id", F.initcap(F.concat_ws(" ", F.trim("first_name"), F.trim("last_name"))).alias("contact_name"),
        norm_email("email").alias("contact_email"), "role_type", F.col("account_id").alias("employer_id"), "deal_ids",
    )
    people = partners.contact_deals(contacts, header).withColumn("amount_usd", F.when(F.col("counts_deal"), F.col("amount_usd")))
    header = header.drop("amount_usd")
    products = t.products.select("product_id", "family")
    lines = dl.line_to_usd(d, t.deal_lines, keep=("product_id",)).join(header, "deal_id")
    quoted = partners.quote_lines(t.accounts).join(header, "deal_id")
    items = lines.withColumn("row_type", F.lit("Line")).unionByName(quoted.withColumn("row_type", F.lit("Quote line")), allowMissingColumns=True)
    rows = people.withColumn("row_type", F.lit("Deal")).unionByName(items.join(products, "product_id", "left"), allowMissingColumns=True)
    employers = t.accounts.select(F.col("account_id").alias("partner_id"), F.col("name").alias("partner_name"), "partner_tier")
    return rows.withColumn("partner_id", partners.partner_attribution("deal_partner_id", "employer_id")).join(employers, "partner_id", "left").select(
        "row_type", "deal_id", "partner_id", "partner_name", "partner_tier", "distributor_id", F.col("customer_id").alias("account_id"),
        "stage", "outcome", "close_date", "amount_usd", "contact_id", "contact_name", "contact_email", "role_type",
        "line_id", "product_id", "family", "line_usd", "quote_id", "quantity", "partner_created", "quote_line_usd",
    )
