"""Engagement reports: marketing campaigns, coaching assessments, partner
loyalty points, feature requests and the evaluation monitor.

Each is a short composition of joins. Where the source uses an OR of two
memberships or a many-to-many left join, these operators use an exploded
equi-join or pre-aggregate the child side per key, so no nested-loop join
and no row multiplication reaches the output.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.dates import as_date
from quotaflow.functions.numbers import MONEY
from quotaflow.functions.text import norm_email, norm_label
from quotaflow.operators.inventory import eval_status

# Loyalty activity statuses that count towards a member's report.
LOYALTY_STATUSES = ("approved", "pending")
# Look-back of the coaching report, in days.
COACHING_DAYS = 90


def campaigns_report(campaigns: DataFrame, team: DataFrame) -> DataFrame:
    """Campaigns where either owner is on the team list.

    ``campaigns``: campaign_id, owner_email, second_owner_email, ...;
    ``team``: email. Both owner columns explode into one key column, so the
    OR of two memberships is one equi semi join.
    """
    owners = campaigns.select(
        "campaign_id", F.explode(F.array(norm_email("owner_email"), norm_email("second_owner_email"))).alias("_email")
    ).filter(F.col("_email").isNotNull())
    members = team.select(norm_email("email").alias("_email")).distinct()
    ids = owners.join(members, "_email", "left_semi").select("campaign_id").distinct()
    return campaigns.join(ids, "campaign_id", "left_semi")


def coaching_report(
    assessments: DataFrame, behaviours: DataFrame, as_of: _dt.date | str, days: int = COACHING_DAYS
) -> DataFrame:
    """Assessments of the last ``days`` days up to ``as_of`` with their
    behaviour scores, matched on assessment date, assessor and assessee.

    ``assessments``: assessment_id, assessed_on, assessor_id, assessee_id, ...;
    ``behaviours``: assessed_on, assessor_id, assessee_id, behaviour, score.
    Assessments without scores are kept.
    """
    d = as_date(as_of)
    recent = assessments.filter(F.col("assessed_on").between(F.date_sub(d, days), d))
    keys = ["assessed_on", "assessor_id", "assessee_id"]
    b = behaviours.filter(F.col("assessed_on").between(F.date_sub(d, days), d))
    return recent.join(b, keys, "left")


def loyalty_report(members: DataFrame, activities: DataFrame) -> DataFrame:
    """Member points with their approved or pending activities.

    ``members``: member_id, member_name, partner_id, points, report_date;
    ``activities``: member_id, activity, status, points_awarded, report_date.
    Only each member's latest export (by report date) counts; activities of
    other statuses are left out, members without activities are kept.
    """
    latest_member = members.groupBy("member_id").agg(
        F.max_by(F.struct("member_name", "partner_id", "points", "report_date"), "report_date").alias("m")
    ).select("member_id", "m.*")
    act = activities.filter(norm_label("status").isin(*LOYALTY_STATUSES)).select(
        "member_id", "activity", F.initcap(F.trim("status")).alias("activity_status"), "points_awarded",
        F.col("report_date").alias("activity_report_date"),
    ).distinct()
    return latest_member.join(act, "member_id", "left")


def feature_requests_report(account_requests: DataFrame, deal_requests: DataFrame, deals: DataFrame) -> DataFrame:
    """Account-level and deal-level feature requests in one table.

    Account-level requests carry amount 0; deal-level requests carry their
    deal's USD amount (0 when unknown) and the deal's account. Identical rows
    are kept once.
    """
    acc = account_requests.select(
        "request_id", "feature", "account_id", F.lit(None).cast("string").alias("deal_id"),
        F.lit("Account").alias("level"), F.lit(0).cast(MONEY).alias("amount_usd"), "requested_on",
    )
    d = deals.select(F.col("deal_id").alias("_did"), F.col("account_id").alias("_acc"), F.col("amount_usd").alias("_usd"))
    dr = deal_requests.join(d, deal_requests["deal_id"] == d["_did"], "left").select(
        "request_id", "feature", F.col("_acc").alias("account_id"), "deal_id",
        F.lit("Deal").alias("level"), F.coalesce(F.col("_usd"), F.lit(0).cast(MONEY)).cast(MONEY).alias("amount_usd"),
        "requested_on",
    )
    return acc.unionByName(dr).distinct()


def poc_monitor_report(
    deals: DataFrame, pocs: DataFrame, requests: DataFrame, pickups: DataFrame, journal: DataFrame
) -> DataFrame:
    """Per deal with an evaluation: its loan header, request and pickup
    counts with first and last dates, and shipped, returned and sold units.

    ``pocs``: deal_id, eval_stage, shipped_on, completed_on; ``requests`` and
    ``pickups``: deal_id, requested_on; ``journal``: the output of
    :func:`inventory.asset_journal`. Each child is aggregated per deal before
    its join, so a deal with many requests and units adds one row.
    """
    def per_deal(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("deal_id").agg(
            F.count(F.lit(1)).alias(f"{prefix}_count"),
            F.min("requested_on").alias(f"first_{prefix}"),
            F.max("requested_on").alias(f"last_{prefix}"),
        )

    units = journal.groupBy("deal_id").agg(
        F.count_distinct(F.when(F.col("shipped_qty") > 0, F.col("serial"))).alias("units_shipped"),
        F.count_distinct(F.when(F.col("returned_qty") > 0, F.col("serial"))).alias("units_returned"),
        F.count_distinct(F.when(F.col("sold_qty") > 0, F.col("serial"))).alias("units_sold"),
    )
    d = deals.select("deal_id", "name", "account_id", "owner_id", "se_owner_id", "stage", "amount_usd")
    header = pocs.select("deal_id", "eval_stage", eval_status(F.col("eval_stage")).alias("eval_status"), "shipped_on", "completed_on")
    return (
        d.join(header, "deal_id")
        .join(per_deal(requests, "request"), "deal_id", "left")
        .join(per_deal(pickups, "pickup"), "deal_id", "left")
        .join(units, "deal_id", "left")
    )
