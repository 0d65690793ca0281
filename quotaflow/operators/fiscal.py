"""Fiscal calendar operators.

The calendar is a table with one row per day (``date``, ``fiscal_year``,
``fiscal_quarter``, ``fiscal_month``): 4-4-5 week months, with the odd 53rd
week in month 12. It is bounded by the number of days covered, so joins to
it are left to Spark's size-checked broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.dates import as_date


def fy_label(year: Column) -> Column:
    """``FY`` plus the last two digits of the fiscal year (FY24)."""
    return F.concat(F.lit("FY"), F.lpad((year % 100).cast("string"), 2, "0"))


def quarter_label(year: Column, quarter: Column) -> Column:
    """``FY24 Q3``."""
    return F.concat(fy_label(year), F.lit(" Q"), quarter.cast("string"))


def half_of_month(month: Column) -> Column:
    """``1H`` for fiscal months 1-6, ``2H`` after."""
    return F.when(month <= 6, F.lit("1H")).when(month.isNotNull(), F.lit("2H"))


def _cal(calendar: DataFrame, prefix: str) -> DataFrame:
    return calendar.select(
        F.col("date").alias(f"{prefix}date"),
        F.col("fiscal_year").alias(f"{prefix}year"),
        F.col("fiscal_quarter").alias(f"{prefix}quarter"),
        F.col("fiscal_month").alias(f"{prefix}month"),
    )


def with_fiscal(df: DataFrame, date_col: str, calendar: DataFrame, prefix: str = "f_") -> DataFrame:
    """Left-join the fiscal year, quarter and month of ``date_col``.

    Adds ``{prefix}year``, ``{prefix}quarter`` and ``{prefix}month``; NULL when the
    date is NULL or outside the calendar.
    """
    cal = _cal(calendar, prefix)
    out = df.join(cal, df[date_col] == cal[f"{prefix}date"], "left")
    return out.drop(f"{prefix}date")


def as_of_fiscal(calendar: DataFrame, as_of: _dt.date | str) -> dict[str, Column]:
    """Fiscal year, quarter and month of ``as_of`` from one scalar subquery.

    Spark evaluates the subquery once and inlines its value, so no join is
    needed; values are NULL when ``as_of`` lies outside the calendar.
    """
    now = (
        calendar.filter(F.col("date") == as_of_date(as_of))
        .select(F.max(F.struct(
            F.col("fiscal_year").alias("year"),
            F.col("fiscal_quarter").alias("quarter"),
            F.col("fiscal_month").alias("month"),
        )))
        .scalar()
    )
    return {"year": now.getField("year"), "quarter": now.getField("quarter"), "month": now.getField("month")}


def as_of_date(as_of: _dt.date | str | Column) -> Column:
    return as_date(as_of)


def fiscal_attach(df: DataFrame, date_col: str, calendar: DataFrame) -> DataFrame:
    """Label ``date_col`` with fiscal year, quarter, half, month start and month label.

    ``fiscal_year`` is ``FY24``, ``fiscal_quarter`` ``FY24 Q3``, ``half`` ``1H``
    for months 1-6. ``month_start`` is the pseudo-date (year, fiscal month, 1)
    and ``month_label`` that date plus one month as ``Jan 2024``.
    """
    j = with_fiscal(df, date_col, calendar, prefix="_fc_")
    y, q, m = F.col("_fc_year"), F.col("_fc_quarter"), F.col("_fc_month")
    month_start = F.make_date(y, m, F.lit(1))
    return j.select(
        *[F.col(c) for c in df.columns],
        F.when(y.isNotNull(), fy_label(y)).alias("fiscal_year"),
        F.when(y.isNotNull(), quarter_label(y, q)).alias("fiscal_quarter"),
        half_of_month(m).alias("half"),
        month_start.alias("month_start"),
        F.date_format(F.add_months(month_start, 1), "MMM yyyy").alias("month_label"),
    )


def fiscal_shift(d: Column, months: int = 11) -> Column:
    """Calendar-month approximation of the fiscal month.

    The first day of the calendar month of ``d`` plus ``months``; February
    becomes month 1 of the next year. Not the 4-4-5 calendar.
    """
    return F.add_months(F.trunc(d, "month"), months)


def period_parse(labels: DataFrame, label_col: str = "time_label") -> DataFrame:
    """Parse distinct time labels into period kind, year text and half.

    ``Q1 FY22`` gives Q1, ``FY22`` gives FY, anything else FM; the year text is
    the label's last four characters; Q1-Q2 are 1H and Q3-Q4 2H.
    """
    distinct = (
        labels.select(F.col(label_col).alias("time_label"))
        .filter(F.col("time_label").isNotNull())
        .distinct()
    )
    t = F.trim(F.col("time_label"))
    period = (
        F.when(t.rlike(r"^Q[1-4] FY[0-9]{2}$"), F.concat(F.lit("Q"), F.substring(t, 2, 1)))
        .when(t.rlike(r"^FY[0-9]{2}$"), F.lit("FY"))
        .otherwise(F.lit("FM"))
    )
    return distinct.select(
        "time_label",
        period.alias("period"),
        F.right(t, F.lit(4)).alias("year_text"),
    ).withColumn(
        "half",
        F.when(F.col("period").isin("Q1", "Q2"), F.lit("1H")).when(
            F.col("period").isin("Q3", "Q4"), F.lit("2H")
        ),
    )


def offset_label(offset: Column, unit: str) -> Column:
    """'This quarter', 'Last 2 quarter', 'Next 1 quarter' (unit: quarter or year)."""
    return (
        F.when(offset == 0, F.lit(f"This {unit}"))
        .when(offset < 0, F.concat(F.lit("Last "), (-offset).cast("string"), F.lit(f" {unit}")))
        .when(offset > 0, F.concat(F.lit("Next "), offset.cast("string"), F.lit(f" {unit}")))
    )


def relative_period(
    df: DataFrame, date_col: str, calendar: DataFrame, as_of: _dt.date | str
) -> DataFrame:
    """Signed fiscal year, quarter and month offsets of ``date_col`` from ``as_of``.

    Rows whose date is outside the calendar are dropped. Both dates are read
    through the same calendar, so offsets count fiscal periods.
    """
    now = as_of_fiscal(calendar, as_of)
    j = with_fiscal(df, date_col, calendar, prefix="_rp_").filter(F.col("_rp_year").isNotNull())
    y, q, m = F.col("_rp_year"), F.col("_rp_quarter"), F.col("_rp_month")
    year_offset = y - now["year"]
    quarter_offset = (y * 4 + q) - (now["year"] * 4 + now["quarter"])
    month_offset = (y * 12 + m) - (now["year"] * 12 + now["month"])
    out = j.select(
        *[F.col(c) for c in df.columns],
        year_offset.cast("int").alias("year_offset"),
        quarter_offset.cast("int").alias("quarter_offset"),
        month_offset.cast("int").alias("month_offset"),
    )
    return out.withColumn("quarter_label", offset_label(F.col("quarter_offset"), "quarter")).withColumn(
        "year_label", offset_label(F.col("year_offset"), "year")
    )


def period_state(
    df: DataFrame, date_col: str, calendar: DataFrame, as_of: _dt.date | str
) -> DataFrame:
    """Closed / Current / Open state of the quarter, half and year of ``date_col``.

    Within the as_of year a half is Closed only when it is 1H and as_of lies in
    2H; otherwise it is Current. Rows outside the calendar are dropped.
    """
    now = as_of_fiscal(calendar, as_of)
    j = with_fiscal(df, date_col, calendar, prefix="_ps_").filter(F.col("_ps_year").isNotNull())
    y, q, m = F.col("_ps_year"), F.col("_ps_quarter"), F.col("_ps_month")
    qd = (y * 4 + q) - (now["year"] * 4 + now["quarter"])

    def state(diff: Column) -> Column:
        return (
            F.when(diff < 0, F.lit("Closed"))
            .when(diff == 0, F.lit("Current"))
            .when(diff > 0, F.lit("Open"))
        )

    half_state = (
        F.when(y < now["year"], F.lit("Closed"))
        .when(y > now["year"], F.lit("Open"))
        .when((m <= 6) & (now["month"] > 6), F.lit("Closed"))
        .when(y == now["year"], F.lit("Current"))
    )
    return j.select(
        *[F.col(c) for c in df.columns],
        state(qd).alias("quarter_state"),
        half_state.alias("half_state"),
        state(y - now["year"]).alias("year_state"),
    )


def period_bounds(calendar: DataFrame) -> DataFrame:
    """First and last day, first fiscal month and day count of each fiscal quarter."""
    return calendar.groupBy("fiscal_year", "fiscal_quarter").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.min("fiscal_month").alias("first_month"),
        F.count(F.lit(1)).alias("day_count"),
    )


def month_window(calendar: DataFrame, as_of: _dt.date | str, months: int = 24) -> DataFrame:
    """The fiscal month of ``as_of`` and the ``months - 1`` fiscal months before it."""
    now = as_of_fiscal(calendar, as_of)
    ordinal = F.col("fiscal_year") * 12 + F.col("fiscal_month")
    current = now["year"] * 12 + now["month"]
    return (
        calendar.select("fiscal_year", "fiscal_month")
        .filter((ordinal <= current) & (ordinal > current - months))
        .distinct()
    )


def period_to_days(periods: DataFrame, start_col: str = "start_date", end_col: str = "end_date") -> DataFrame:
    """One row per day of each inclusive start-end range, as column ``date``.

    Ranges with a missing end or an end before the start give no rows. Each
    range expands inside its own task (no shuffle).
    """
    ok = F.col(start_col).isNotNull() & F.col(end_col).isNotNull() & (F.col(end_col) >= F.col(start_col))
    return periods.filter(ok).select(
        "*", F.explode(F.sequence(F.col(start_col), F.col(end_col), F.expr("interval 1 day"))).alias("date")
    )
