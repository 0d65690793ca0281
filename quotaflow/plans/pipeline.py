"""Deal, crediting, change-tracking and partner datasets over a data folder.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame; ``as_of`` defaults to the standard reporting date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from quotaflow.operators import changes, deals as dl, partners
from quotaflow.operators.coverage import active_plan, coverage_expand
from quotaflow.plans.common import STANDARD_AS_OF, tables


def deal_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per live revenue split of an in-scope deal, with territory and USD share."""
    t = tables(spark, data_dir)
    return dl.deal_splits(t.deals, t.splits)


def split_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """No split / Origin / Split for each kept revenue split."""
    t = tables(spark, data_dir)
    return dl.split_kind(dl.split_facts(t.deals, t.splits, deal_cols=("owner_id",)))


def stage_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage number, outcome and open band of every deal."""
    return dl.stage_classify(tables(spark, data_dir).deals)


def stage_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipeline and bookings amounts per kept revenue split."""
    t = tables(spark, data_dir)
    facts = dl.split_facts(t.deals, t.splits, deal_cols=("stage", "partner_sourced"))
    return dl.stage_amounts(facts)


def deal_count_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal-id-or-NULL markers per kept split for distinct counting."""
    t = tables(spark, data_dir)
    facts = dl.split_facts(t.deals, t.splits, deal_cols=("stage", "partner_id"))
    return dl.deal_count_markers(facts)


def fractional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won and lost counts per seller weighted by split share."""
    t = tables(spark, data_dir)
    return dl.fractional_counts(dl.split_facts(t.deals, t.splits, deal_cols=("stage",)))


def deal_size_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size band of every deal by whole-deal USD amount."""
    return dl.deal_size_band(tables(spark, data_dir).deals)


def sales_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation-to-close days and band for every deal."""
    return dl.sales_cycle(tables(spark, data_dir).deals)


def use_case_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals' use cases rolled up to sorted, distinct groups."""
    return dl.use_case_rollup(tables(spark, data_dir).deals)


def temp_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temp-coverage owners per deal in order of appearance."""
    return dl.temp_coverage_rollup(tables(spark, data_dir).splits)


def portfolio_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope deal amounts prorated over product families."""
    t = tables(spark, data_dir)
    return dl.portfolio_breakdown(t.deals, t.deal_lines, t.products)


def line_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal lines converted to USD at the header's rate."""
    t = tables(spark, data_dir)
    return dl.line_to_usd(t.deals, t.deal_lines)


def overlay_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base revenue credit plus full-amount overlay credit rows."""
    t = tables(spark, data_dir)
    return dl.overlay_credit(t.deals, t.splits)


def coverage_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each in-scope deal's SE owner covers its territory."""
    t = tables(spark, data_dir)
    plan = active_plan(t.ordered("employee_plan"))
    rosters = dl.territory_rosters(plan, coverage_expand(plan, t.territory_export))
    return dl.coverage_alignment(t.deals, t.splits, rosters)


def detail_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technical-detail requirement and completeness per deal."""
    return dl.detail_compliance(tables(spark, data_dir).deals)


def deal_event_log(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """Create and close events per deal up to as_of."""
    return dl.deal_event_log(tables(spark, data_dir).deals, as_of)


def forecast_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal count and amount per fiscal month and forecast category."""
    t = tables(spark, data_dir)
    return dl.forecast_matrix(dl.in_scope_deals(t.deals), t.fiscal_calendar)


def repeat_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat business per partner and customer account."""
    return partners.repeat_business(tables(spark, data_dir).deals)


def partner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal and win statistics per partner."""
    return partners.partner_scorecard(tables(spark, data_dir).deals)


def snapshot_as_of(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """Each deal's latest history version a week before as_of."""
    return changes.snapshot_as_of(tables(spark, data_dir).deal_history, as_of)


def snapshot_diff(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """What changed on each deal since last week's snapshot."""
    t = tables(spark, data_dir)
    return changes.snapshot_diff(t.deals, changes.snapshot_as_of(t.deal_history, as_of))


def stage_movement(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """Weekly stage movement of each deal."""
    t = tables(spark, data_dir)
    snap = changes.snapshot_as_of(t.deal_history, as_of)
    return changes.stage_movement(t.deals, snap, as_of)


def open_deals_trend(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """Open deals per forecast category at the end of each of the last 52 weeks, to see how the forecast built up."""
    t = tables(spark, data_dir)
    return changes.open_deals_trend(t.deal_history, t.deals, as_of)


def account_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals rolled up to ultimate parent accounts, to see which customer groups buy most."""
    t = tables(spark, data_dir)
    return partners.account_families(t.accounts, t.deals)
