"""Fiscal calendar datasets over a data folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.numbers import sum_money
from quotaflow.functions.stages import stage_outcome
from quotaflow.operators import fiscal
from quotaflow.plans.common import STANDARD_AS_OF, tables


def fiscal_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal labels of every deal's close date."""
    t = tables(spark, data_dir)
    return fiscal.fiscal_attach(t.deals.select("deal_id", "close_date"), "close_date", t.fiscal_calendar).drop("close_date")


def fiscal_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month approximation of every deal's fiscal close month."""
    d = tables(spark, data_dir).deals
    return d.select("deal_id", fiscal.fiscal_shift(F.col("close_date")).alias("shifted_month"))


def period_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind, year text and half of each distinct territory time label."""
    return fiscal.period_parse(tables(spark, data_dir).territory_export)


def relative_period(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """Fiscal offsets of each deal's close from as_of."""
    t = tables(spark, data_dir)
    out = fiscal.relative_period(t.deals.select("deal_id", "close_date"), "close_date", t.fiscal_calendar, as_of)
    return out.drop("close_date")


def period_state(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF) -> DataFrame:
    """Closed / Current / Open state of each deal's close periods."""
    t = tables(spark, data_dir)
    out = fiscal.period_state(t.deals.select("deal_id", "close_date"), "close_date", t.fiscal_calendar, as_of)
    return out.drop("close_date")


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day of every fiscal quarter."""
    return fiscal.period_bounds(tables(spark, data_dir).fiscal_calendar)


def calendar_spine(spark: SparkSession, data_dir: str, as_of: _dt.date = STANDARD_AS_OF, months: int = 24) -> DataFrame:
    """Won deals per fiscal month over the trailing months, empty months kept.

    Won deals are counted per month first; the small month spine is then
    joined to those counts, so no month is dropped.
    """
    t = tables(spark, data_dir)
    spine = fiscal.month_window(t.fiscal_calendar, as_of, months)
    won = t.deals.filter(stage_outcome("stage") == "Won").select("close_date", "amount_usd")
    cal = t.fiscal_calendar.select(F.col("date").alias("_d"), "fiscal_year", "fiscal_month")
    per_month = won.join(cal, won["close_date"] == cal["_d"]).groupBy("fiscal_year", "fiscal_month").agg(
        F.count(F.lit(1)).alias("won_count"), sum_money("amount_usd").alias("won_usd")
    )
    j = spine.join(per_month, ["fiscal_year", "fiscal_month"], "left")
    return j.select(
        "fiscal_year", "fiscal_month",
        F.coalesce(F.col("won_count"), F.lit(0)).cast("bigint").alias("won_count"),
        F.coalesce(F.col("won_usd"), F.lit(0)).cast("decimal(20,2)").alias("won_usd"),
    )
