"""Tool usage, certification and data-quality datasets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.text import blank_to_null
from quotaflow.operators import inventory, partners, quality, training, usage
from quotaflow.operators.coverage import latest_plan_rows
from quotaflow.plans.common import STANDARD_AS_OF, tables


def usage_events(t) -> DataFrame:
    """Clean usage events: one per event id, parseable times, normalised login."""
    return usage.clean_events(usage.parse_usage(usage.one_per_event(t.tool_usage)))


def first_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """First use, fiscal cohort and event count per user and tool."""
    t = tables(spark, data_dir)
    return usage.first_use(usage_events(t), t.fiscal_calendar)


def usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last use and count per user and action, with session minutes per user."""
    return usage.usage_summary(usage_events(tables(spark, data_dir)))


def usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each login's working sessions with their length, events and tools, to see how long and how broadly tools are used."""
    return usage.usage_sessions(usage_events(tables(spark, data_dir)))


def trailing_activity(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """Per roster employee, tool events and exam attempts in the 90 days to as_of."""
    t = tables(spark, data_dir)
    return usage.trailing_activity(t.org_roster, usage.clean_events(usage.parse_usage(t.tool_usage)), t.exams, as_of)


def cert_latest(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """Newest passed credential per person and credential."""
    t = tables(spark, data_dir)
    return training.cert_latest(t.exams, t.org_roster, as_of)


def cert_sequence(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """Attempt numbering, first and latest dates and expiry per exam attempt."""
    return training.cert_sequence(tables(spark, data_dir).exams, as_of)


def cert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct passed exam codes per roster employee and issuer."""
    t = tables(spark, data_dir)
    return training.cert_counts(t.exams, t.org_roster)


def accreditation_matrix(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """Every roster employee by every exam code with completion and reminder."""
    t = tables(spark, data_dir)
    return training.accreditation_matrix(t.org_roster, t.exams, as_of)


def accreditation_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest pass date per person for each listed course, wide."""
    return training.accreditation_wide(tables(spark, data_dir).exams)


def _training_status(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    t = tables(spark, data_dir)
    req = training.requirements_frame(spark)
    return training.training_status(t.org_roster, t.exams, req, as_of)


def training_compliance_report(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """Certification status per employee and required course at as_of."""
    return _training_status(spark, data_dir, as_of).drop("has_pass")


def training_required(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """Required and completed counts per required course."""
    return training.training_required(_training_status(spark, data_dir, as_of))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys occurring more than once in the raw feeds."""
    t = tables(spark, data_dir)
    checks = [
        (t.splits, "splits", F.col("split_id")),
        (t.deal_history, "deal_history", F.col("version_id")),
        (t.tool_usage, "tool_usage", F.col("event_id")),
        (t.exams, "exams", F.col("event_id")),
        (t.territory_export, "territory_export", F.concat(F.col("territory_id"), F.lit("|"), F.col("time_label"))),
    ]
    return quality.union_all([quality.duplicate_keys(df, name, key) for df, name, key in checks])


# Raw tables whose text columns are sized.
LENGTH_CHECKED_TABLES = (
    "deals", "splits", "deal_history", "deal_lines", "employee_plan", "org_roster",
    "territory_export", "exams", "tool_usage",
)


def column_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest value and NULL count per text column of each raw table."""
    t = tables(spark, data_dir)
    return quality.union_all([quality.column_lengths(getattr(t, n), n) for n in LENGTH_CHECKED_TABLES])


def poc_status(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """Status and age of every hardware evaluation of the accounts' deals."""
    loans = tables(spark, data_dir).accounts.select("account_id", F.inline("evaluations")).select(
        "deal_id", "account_id", F.col("stage").alias("eval_stage"), "shipped_on", "completed_on"
    )
    return inventory.poc_status(loans, as_of)


def loans_per_day(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """Hardware evaluations on loan per day, to plan the pool."""
    return inventory.loans_per_day(tables(spark, data_dir).accounts.select(F.inline("evaluations")), as_of)


def contact_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usage event with the newest live partner contact of its login and that contact's employer."""
    t = tables(spark, data_dir)
    contacts = t.contacts.withColumn("name", F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")))
    return partners.contact_resolve(usage_events(t), contacts, "login").select(
        "event_id", "tool", "login", "company_type", "action", "created_at",
        "contact_id", "contact_name", "contact_email", "partner_id",
    )


def enrolments(t) -> DataFrame:
    """Learning-programme enrolments of plan employees, found by their CRM user id."""
    employees = latest_plan_rows(t.ordered("employee_plan")).select(blank_to_null("user_id").alias("user_id"), "employee_id")
    employees = employees.filter("user_id is not null").groupBy("user_id").agg(F.max("employee_id").alias("employee_id"))
    return t.crm_users.select("user_id", F.inline("enrolments")).join(employees, "user_id").select(
        "employee_id", "program", F.when(F.col("completed_on").isNotNull(), "Completed").otherwise("In progress").alias("status"),
        "percent_complete", "start_date", "completed_on",
    )


def program_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enrolment with its employee's assigned and completed programmes, mean percent and 'n of m' label."""
    return training.program_progress(enrolments(tables(spark, data_dir)))


def training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training log of staff and partners: exams, training campaigns, learning paths and courses."""
    t = tables(spark, data_dir)
    return training.training_log(t.exams).unionByName(training.contact_trainings(t.contacts))


def partner_enablement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner contacts with skill flags, courses and certificates, to see whom partners can send to customers."""
    t = tables(spark, data_dir)
    return training.partner_enablement(t.contacts, t.accounts, t.exams)
