"""Scorecards: deals, bookings and training set against quota, rules and requirements."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.numbers import MONEY, mean_money, sum_money, zero_money
from quotaflow.functions.stages import stage_number, stage_outcome
from quotaflow.functions.text import blank_to_null, norm_label, rule_label, text_is_true
from quotaflow.operators import coverage as cov, deals as dl, quota, training
from quotaflow.operators.territory import DISTRICT_ID_LENGTH, LEAF_LEVEL, known_nodes
from quotaflow.plans.common import STANDARD_AS_OF, STANDARD_QUOTA_YEAR, tables
from quotaflow.plans.extracts import seller_territories, se_rosters
from quotaflow.plans.reports import SE_GROUP

# Competitor labels by the start of what sellers typed.
COMPETITOR_RULES = (
    ("prefix", "Rival", "Rival Data"),
    ("prefix", "Blocky", "Blocky Systems"),
    ("prefix", "Nimble", "NimbleStack"),
    ("prefix", "Legacy", "Legacy"),
)
TOP_DEALS = 10

# Courses with the role that needs them, grace days, valid years (None: for ever) and the exams that meet them.
COURSES = (
    ("ACE-100", "systems engineer", 90, 2, ("ACE-100",)),
    ("ARP-300", "systems engineer", 180, 3, ("ARP-300",)),
    ("ACE-200", "systems engineer", 90, None, ("ACE-200", "ACE-200A")),
)


def _win_rate(won, lost):
    """100 x won / (won + lost) to two places, NULL when nothing closed."""
    return mean_money(won * 100, won + lost).cast("decimal(5,2)")


def _with_period(df: DataFrame, date: str, calendar: DataFrame) -> DataFrame:
    """Rows whose date is in the calendar, with its fiscal year, quarter and month."""
    return df.join(calendar.withColumnRenamed("date", date), date)


def comp_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each split's SE retires quota or covers for somebody, and whether the temp-coverage entry fits.

    An SE owner retires quota on shared splits and on those whose seller's
    profile territory they cover. Temporary cover needs an entry among the
    deal's splits ('YES': it is missing); for the others one is 'Question?'.
    """
    t = tables(spark, data_dir)
    facts = dl.split_facts(t.deals, t.splits, deal_cols=("se_owner_id",)).where(F.col("percent") > 0)
    facts = facts.join(seller_territories(t.crm_users), "owner_id", "left").withColumnRenamed("deal_se_owner_id", "se_owner_id")
    covers = se_rosters(cov.active_plan(t.ordered("employee_plan")), t.territory_export).select(
        F.col("territory_id").alias("seller_territory_id"), F.col("se_user_id").alias("se_owner_id"), F.lit(True).alias("covers")
    ).distinct()
    entries = dl.live_splits(t.splits, "Temp Coverage").select(
        "deal_id", F.col("owner_id").alias("se_owner_id"), F.lit(True).alias("entry")
    ).distinct()
    j = facts.join(covers, ["seller_territory_id", "se_owner_id"], "left").join(entries, ["deal_id", "se_owner_id"], "left")
    comp = (
        F.when(blank_to_null("se_owner_id").isNull(), "Need SE Oppt Owner")
        .when((F.col("percent") < 100) | F.col("covers"), "Retire Quota")
        .otherwise("Temp Coverage")
    )
    unfit = (
        F.when((comp == "Temp Coverage") & F.col("entry").isNull(), "YES")
        .when((comp == "Retire Quota") & F.col("entry"), "Question?")
        .when(comp != "Need SE Oppt Owner", "")
    )
    return j.select("split_id", "deal_id", "se_owner_id", comp.alias("comp"), unfit.alias("temp_entry"))


def _by_user(plan: DataFrame) -> DataFrame:
    """One plan row per CRM user id: the greatest employee id."""
    return cov.one_per_user(plan, "employee_id", F.array("m1_q1", "m1_q2", "m1_q3", "m1_q4").alias("quotas"))


def forecast_vs_quota(spark: SparkSession, data_dir: str, plan_year: int = STANDARD_QUOTA_YEAR) -> DataFrame:
    """Split amounts per SE, quarter and forecast category, with the SE's quota as the category 'Quota'."""
    t = tables(spark, data_dir)
    ses = _by_user(cov.active_plan(t.ordered("employee_plan")).where(norm_label("sales_group") == SE_GROUP))
    facts = dl.split_facts(t.deals, t.splits, deal_cols=("se_owner_id", "close_date", "forecast_category")).where(F.col("percent") > 0)
    booked = _with_period(facts, "deal_close_date", t.fiscal_calendar).join(ses, F.col("deal_se_owner_id") == ses["user_id"])
    forecast = booked.groupBy("employee_id", "fiscal_year", "fiscal_quarter", F.trim("deal_forecast_category").alias("category")).agg(
        sum_money("amount_usd").alias("amount_usd")
    )
    quotas = ses.select("employee_id", F.posexplode("quotas").alias("place", "amount_usd")).where("amount_usd is not null")
    return forecast.unionByName(
        quotas.select(
            "employee_id", F.lit(plan_year).alias("fiscal_year"), (F.col("place") + 1).alias("fiscal_quarter"),
            F.lit("Quota").alias("category"), F.col("amount_usd").cast(MONEY).alias("amount_usd"),
        )
    )


def top_deals(spark: SparkSession, data_dir: str, k: int = TOP_DEALS) -> DataFrame:
    """The ``k`` largest advanced deals of each SE owner and fiscal close quarter, ties kept."""
    t = tables(spark, data_dir)
    outcome = stage_outcome("stage")
    advanced = ((outcome == "Open") & stage_number("stage").between(3, 7)) | (
        outcome.isin("Won", "Lost") & (stage_number("stage_before_close") >= 3)
    )
    deals = t.deals.where(
        F.trim("record_type").isin(*dl.DEFAULT_SCOPE.record_types)
        & blank_to_null("se_owner_id").isNotNull() & F.col("amount_usd").isNotNull() & advanced
    )
    dated = _with_period(deals, "close_date", t.fiscal_calendar)
    keys = ["se_owner_id", "fiscal_year", "fiscal_quarter"]
    return dl.top_k_per_group(dated.select("deal_id", *keys, "amount_usd"), keys, "amount_usd", k, "deal_id").select(
        "deal_id", *keys, "amount_usd", F.col("rank").alias("size_rank")
    )


def competitor_outcomes(spark: SparkSession, data_dir: str, rules=COMPETITOR_RULES) -> DataFrame:
    """Won and lost deals per competitor; names that no rule knows stay as typed."""
    named = blank_to_null("competitor")
    outcome = stage_outcome("stage")
    counted = tables(spark, data_dir).deals.groupBy(F.coalesce(rule_label(named, rules), named).alias("competitor")).agg(
        F.count(F.when(outcome == "Won", 1)).alias("won_count"),
        F.count(F.when(outcome == "Lost", 1)).alias("lost_count"),
        sum_money(F.when(outcome == "Won", F.col("amount_usd"))).alias("won_usd"),
        sum_money(F.when(outcome == "Lost", F.col("amount_usd"))).alias("lost_usd"),
    )
    return counted.withColumn("win_rate", _win_rate(F.col("won_count"), F.col("lost_count")))


def coverage_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's leaf territories folded up to districts, and whether a district is covered whole."""
    t = tables(spark, data_dir)
    leaves = known_nodes(t.territory_export).where(F.col("level_name") == LEAF_LEVEL).select("territory_id").distinct()
    leaves = leaves.withColumn("district_id", F.substring("territory_id", 1, DISTRICT_ID_LENGTH))
    whole = leaves.groupBy("district_id").agg(F.count("*").alias("district_leaves"))
    covered = cov.coverage_expand(cov.active_plan(t.ordered("employee_plan")), t.territory_export).select("employee_id", "territory_id")
    folded = covered.distinct().join(leaves, "territory_id").groupBy("employee_id", "district_id").agg(F.count("*").alias("covered_leaves"))
    return folded.join(whole, "district_id").select(
        "employee_id", "district_id", "covered_leaves", "district_leaves",
        (F.col("covered_leaves") == F.col("district_leaves")).alias("is_whole"),
    )


def attainment_to_date(spark: SparkSession, data_dir: str, year: int = STANDARD_QUOTA_YEAR, quarter: int = 4) -> DataFrame:
    """Year-to-date and current-quarter M1 attainment per employee, from the supplied performance figures.

    At a quarter quota of 0, attainment is 0 without an actual and 1 with a positive one.
    """
    at = f"m1_fy{year % 100}"
    year_actual = sum((F.col(f"{at}_q{i}_actual") for i in (2, 3, 4)), F.col(f"{at}_q1_actual"))
    goal, actual = F.col(f"{at}_q{quarter}_quota"), F.col(f"{at}_q{quarter}_actual")
    share = lambda part, whole: part.cast("double") / F.nullif(whole, F.lit(0)).cast("double")
    at_zero = F.when((goal == 0) & (actual == 0), 0.0).when((goal == 0) & (actual > 0), 1.0)
    return tables(spark, data_dir).performance.select(
        "employee_id",
        year_actual.cast(MONEY).alias("year_actual"),
        share(year_actual, F.col(f"{at}_quota")).alias("year_attainment"),
        goal.alias("quarter_quota"),
        actual.alias("quarter_actual"),
        F.coalesce(at_zero, share(actual, goal)).alias("quarter_attainment"),
    )


def monthly_achievement(spark: SparkSession, data_dir: str, plan_year: int = STANDARD_QUOTA_YEAR) -> DataFrame:
    """Booked amount per seller and fiscal month beside the seller's quota of that quarter."""
    t = tables(spark, data_dir)
    sellers = _by_user(cov.active_plan(t.ordered("employee_plan"), drop_placeholders=True))
    won = dl.split_facts(t.deals, t.splits, deal_cols=("stage", "close_date")).where(stage_outcome("deal_stage") == "Won")
    booked = _with_period(won, "deal_close_date", t.fiscal_calendar).groupBy("owner_id", "fiscal_year", "fiscal_month").agg(
        sum_money("amount_usd").alias("booked_usd")
    )
    quarter = F.ceil(F.col("fiscal_month") / 3).cast("int")
    return booked.join(sellers, booked["owner_id"] == sellers["user_id"]).select(
        "employee_id", "fiscal_year", "fiscal_month", quarter.alias("fiscal_quarter"), "booked_usd",
        F.when(F.col("fiscal_year") == plan_year, F.get("quotas", quarter - 1)).cast(MONEY).alias("quarter_quota"),
    )


def training_status(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF, courses=COURSES) -> DataFrame:
    """Status of every employee for every course; 'Optional' where the role doesn't need it."""
    t = tables(spark, data_dir)
    needs = training.requirements_frame(spark, [(role, course, grace, valid) for course, role, grace, valid, _ in courses])
    meets = spark.createDataFrame([(exam, course) for course, _, _, _, exams in courses for exam in exams], "exam_code string, course string")
    # An exam that meets a course counts as that course's own.
    as_course = t.exams.join(meets, "exam_code").drop("exam_code").withColumnRenamed("course", "exam_code")
    required = training.training_status(t.org_roster, as_course, needs, as_of).select("employee_id", "course", "status")
    passed = training.latest_pass(as_course, as_of).select("person", F.col("exam_code").alias("course"), "last_passed")
    grid = t.org_roster.select("employee_id", norm_label("email").alias("person")).crossJoin(meets.select("course").distinct())
    return grid.join(passed, ["person", "course"], "left").join(required, ["employee_id", "course"], "left").select(
        "employee_id", "course", "last_passed", F.coalesce("status", F.lit("Optional")).alias("status")
    )


def partner_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners and partner contacts that the channel reports cover, and whether a deal in scope names them."""
    t = tables(spark, data_dir)
    deals = dl.in_scope_deals(t.deals)
    named = deals.select(F.col("partner_id").alias("account_id"), F.lit(True).alias("named")).distinct()
    channel = norm_label("account_type").isin("reseller", "distributor")
    accounts = t.accounts.select("account_id", F.coalesce(channel, F.lit(False)).alias("channel")).distinct()
    partners = accounts.join(named, "account_id", "left").where("channel or named")
    contacts = t.contacts.select("contact_id", "account_id", "role_type", "in_program")
    on_deals = t.contacts.select("contact_id", F.explode("deal_ids").alias("deal_id")).join(deals.select("deal_id"), "deal_id", "left_semi")
    engineers = (norm_label("role_type") == "partner se") & F.col("channel")
    people = contacts.join(accounts, "account_id", "left").join(
        on_deals.select("contact_id", F.lit(True).alias("named")).distinct(), "contact_id", "left"
    ).where(engineers | text_is_true("in_program") | F.col("named"))
    row = lambda kind, name: (F.lit(kind).alias("kind"), F.col(name).alias("id"), F.coalesce("named", F.lit(False)).alias("on_deal"))
    return partners.select(*row("Partner", "account_id")).union(people.select(*row("Contact", "contact_id"))).distinct()


def district_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, open and lost amounts per district and fiscal quarter against the district's own quota."""
    t = tables(spark, data_dir)
    facts = dl.split_facts(t.deals, t.splits, deal_cols=("stage", "close_date", "partner_sourced"))
    outcome = stage_outcome("deal_stage")
    usd = lambda kind: sum_money(F.when(outcome == kind, F.col("amount_usd")))
    keys = ["district_id", "fiscal_year", "fiscal_quarter"]
    results = _with_period(facts, "deal_close_date", t.fiscal_calendar).groupBy(
        F.substring(blank_to_null("territory_id"), 1, DISTRICT_ID_LENGTH).alias("district_id"), "fiscal_year", "fiscal_quarter"
    ).agg(
        usd("Won").alias("booked_usd"), usd("Open").alias("open_usd"), usd("Lost").alias("lost_usd"),
        F.count_distinct(F.when(outcome == "Won", F.col("deal_id"))).alias("won_deals"),
    )
    quotas = quota.quarter_rows(t.territory_export, "M1").where(F.col("level_name") == "District").select(
        F.col("territory_id").alias("district_id"), "fiscal_year", "fiscal_quarter", F.col("quota").cast(MONEY).alias("quota")
    )
    return results.join(quotas, keys, "full").select(
        *keys,
        *[F.coalesce(name, zero_money()).alias(name) for name in ("booked_usd", "open_usd", "lost_usd")],
        F.coalesce("won_deals", F.lit(0)).cast("long").alias("won_deals"),
        "quota",
        (F.coalesce("booked_usd", zero_money()).cast("double") / F.nullif("quota", F.lit(0)).cast("double")).alias("attainment"),
    )
