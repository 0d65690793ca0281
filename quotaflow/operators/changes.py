"""Week-over-week change tracking of deals against their history.

The snapshot is each deal's latest version dated on or before a cutoff. It is
computed with an aggregate (max of a struct ordered by time, then version)
rather than a window, so partial aggregation keeps a deal with many versions
from becoming one large sorted partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import as_date
from quotaflow.functions.numbers import MONEY, prorate, sum_money, zero_money
from quotaflow.functions.stages import stage_number, stage_outcome

SNAPSHOT_LAG_DAYS = 7


def cutoff_date(as_of: _dt.date | str, lag_days: int = SNAPSHOT_LAG_DAYS) -> Column:
    return F.date_sub(as_date(as_of), lag_days)


def snapshot_as_of(history: DataFrame, as_of: _dt.date | str, lag_days: int = SNAPSHOT_LAG_DAYS) -> DataFrame:
    """Each deal's latest version dated on or before ``as_of`` minus ``lag_days``.

    Ties on ``created_at`` go to the highest ``version_id``; values are untouched.
    """
    cut = cutoff_date(as_of, lag_days)
    keep = ["created_at", "version_id", "stage", "forecast_category", "amount", "close_date"]
    v = history.filter(F.col("created_at").isNotNull() & (F.to_date("created_at") <= cut))
    return v.groupBy("deal_id").agg(F.max(F.struct(*keep)).alias("v")).select(
        "deal_id",
        F.col("v.version_id").alias("version_id"),
        F.col("v.created_at").alias("created_at"),
        F.col("v.stage").alias("stage"),
        F.col("v.forecast_category").alias("forecast_category"),
        F.col("v.amount").cast(MONEY).alias("amount"),
        F.col("v.close_date").alias("close_date"),
    )


def _changed(current: Column, previous: Column, has_snapshot: Column) -> Column:
    """Changed when the values differ, either is NULL, or there is no snapshot."""
    return F.coalesce(~has_snapshot | (current != previous), F.lit(True))


def with_snapshot(deals: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Deals left-joined with last week's snapshot values (``_sid``,
    ``_s_stage``, ``_s_fc``, ``_s_close``, ``_s_amount``), so several change
    measures come from one join."""
    s = snapshot.select(
        F.col("deal_id").alias("_sid"), F.col("stage").alias("_s_stage"),
        F.col("forecast_category").alias("_s_fc"), F.col("close_date").alias("_s_close"),
        F.col("amount").alias("_s_amount"),
    )
    return deals.join(s, deals["deal_id"] == s["_sid"], "left")


def diff_columns() -> list[Column]:
    """Changed flags and status over a :func:`with_snapshot` frame.

    Amounts compare NULL-safely. Status is 'New' without snapshot, 'Updated'
    when stage, close date or amount changed, else 'No Change' (forecast alone
    never makes an update).
    """
    has = F.col("_sid").isNotNull()
    stage_c = _changed(F.trim("stage"), F.trim("_s_stage"), has)
    fc_c = _changed(F.trim("forecast_category"), F.trim("_s_fc"), has)
    close_c = _changed(F.col("close_date"), F.col("_s_close"), has)
    amount_c = ~has | ~F.col("amount").eqNullSafe(F.col("_s_amount"))
    status = (
        F.when(~has, F.lit("New"))
        .when(stage_c | close_c | amount_c, F.lit("Updated"))
        .otherwise(F.lit("No Change"))
    )
    return [
        stage_c.alias("stage_changed"), fc_c.alias("forecast_changed"),
        close_c.alias("close_changed"), amount_c.alias("amount_changed"),
        status.alias("change_status"),
    ]


def snapshot_diff(deals: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Changed flags against last week's snapshot and an overall status (see
    :func:`diff_columns`)."""
    return with_snapshot(deals, snapshot).select("deal_id", *diff_columns())


def movement_columns(as_of: _dt.date | str, lag_days: int = SNAPSHOT_LAG_DAYS) -> list[Column]:
    """Weekly movement over a :func:`with_snapshot` frame: Won, Loss, New,
    Advanced, Setback, No change (first match).

    Won and Loss need a close date on or after the cutoff. ``new_open`` marks
    new deals still open; ``won_usd`` is the amount of 'Won' rows.
    """
    cut = cutoff_date(as_of, lag_days)
    outcome = stage_outcome("stage")
    now_n, was_n = stage_number("stage"), stage_number("_s_stage")
    closed_recently = F.col("close_date") >= cut
    movement = (
        F.when((outcome == "Won") & closed_recently, F.lit("Won"))
        .when((outcome == "Lost") & closed_recently, F.lit("Loss"))
        .when(F.col("_sid").isNull(), F.lit("New"))
        .when(now_n > was_n, F.lit("Advanced"))
        .when(now_n < was_n, F.lit("Setback"))
        .when(now_n == was_n, F.lit("No change"))
    )
    return [
        movement.alias("movement"),
        F.coalesce((movement == "New") & (outcome == "Open"), F.lit(False)).cast("int").alias("new_open"),
        F.when(movement == "Won", F.coalesce(F.col("amount_usd"), zero_money())).otherwise(zero_money())
        .cast(MONEY).alias("won_usd"),
    ]


def stage_movement(deals: DataFrame, snapshot: DataFrame, as_of: _dt.date | str, lag_days: int = SNAPSHOT_LAG_DAYS) -> DataFrame:
    """Weekly movement of each deal against last week's snapshot (see
    :func:`movement_columns`)."""
    return with_snapshot(deals, snapshot).select("deal_id", *movement_columns(as_of, lag_days))


def open_deals_trend(history: DataFrame, deals: DataFrame, as_of: _dt.date | str, weeks: int = 52) -> DataFrame:
    """Open deals and their USD value per forecast category at the end of each of the last ``weeks`` weeks.

    A deal counts from the week in which a version of it was open to the week
    of its next version. Only the changes of each week are summed, and then
    added up over the weeks, so a deal that stays open for a year is two rows and not 52.
    """
    first = F.date_sub(as_date(as_of), 7 * (weeks - 1))
    week = F.greatest(F.lit(0), F.ceil(F.datediff(F.to_date("created_at"), first) / 7)).cast("int")
    category = F.nullif(F.trim("forecast_category"), F.lit(""))
    state = F.struct("created_at", "version_id", (stage_outcome("stage") == "Open").alias("is_open"), category.alias("category"), "amount")
    latest = history.filter(F.to_date("created_at") <= as_date(as_of)).groupBy("deal_id", week.alias("week")).agg(F.max(state).alias("v"))
    following = F.lead("week").over(Window.partitionBy("deal_id").orderBy("week"))
    rates = deals.select("deal_id", F.col("amount").alias("_local"), F.col("amount_usd").alias("_usd"))
    open_spans = latest.withColumn("until", following).filter("v.is_open").join(rates, "deal_id", "left").select(
        F.col("v.category").alias("forecast_category"), "week", "until",
        F.coalesce(prorate("v.amount", "_usd", "_local"), zero_money()).alias("usd"),
    )
    steps = open_spans.select("forecast_category", F.inline(F.array(
        F.struct(F.col("week"), F.lit(1).alias("deals"), F.col("usd")),
        F.struct(F.col("until").alias("week"), F.lit(-1).alias("deals"), (-F.col("usd")).alias("usd")),
    ))).filter("week is not null").groupBy("forecast_category", "week").agg(F.sum("deals").alias("deals"), sum_money("usd").alias("usd"))
    # A few rows for each category and week from here on.
    every_week = steps.select("forecast_category").distinct().select(
        "forecast_category", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week"), F.lit(0).cast("bigint").alias("deals"), zero_money().alias("usd")
    )
    upto = Window.partitionBy("forecast_category").orderBy("week")
    per_week = steps.union(every_week.select(*steps.columns)).groupBy("forecast_category", "week").agg(
        F.sum("deals").alias("deals"), F.sum("usd").alias("usd")
    )
    return per_week.select(
        F.date_add(first, F.col("week") * 7).alias("week_end"), "forecast_category",
        F.sum("deals").over(upto).alias("deal_count"), F.sum("usd").over(upto).cast(MONEY).alias("amount_usd"),
    ).filter("deal_count > 0")
