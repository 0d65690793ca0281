"""Quota operators: territory quota by period and measure, and employee quota.

Quota is held long (node, year, measure, period); wide shapes are built only
for output. A half-year is the sum of its two quarters and is NULL when either
quarter is NULL. An ancestor's quota is looked up, never summed from children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.numbers import MONEY, parse_money_text
from quotaflow.operators.territory import (
    LEVEL_ID_LENGTH, LEVELS, label_period, valid_rows,
)

# Quota measures of the territory export and the column each is read from.
TERRITORY_MEASURES = {"M1": "m1_quota", "OVERLAY": "overlay_quota", "PARTNER": "partner_quota"}
PERIODS = ("Q1", "Q2", "Q3", "Q4", "1H", "2H", "FY")
QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def surviving_label_rows(export: DataFrame) -> DataFrame:
    """One valid row per (territory_id, time_label): the highest ordinal.

    Adds ``period`` (Q1..Q4, FY, FM), the canonical ``level_name``/``level_no``,
    ``fiscal_year`` and one parsed decimal per measure (``M1``, ``OVERLAY``,
    ``PARTNER``); quota text that is not a number after removing '$' and ','
    is NULL.
    """
    v = valid_rows(export)
    keep = ["ordinal", "level_name", "level_no", "fiscal_year",
            *TERRITORY_MEASURES.values()]
    best = F.max_by(F.struct(*keep), F.col("ordinal"))
    return (
        v.groupBy("territory_id", "time_label")
        .agg(best.alias("b"))
        .select(
            "territory_id", "time_label",
            label_period("time_label").alias("period"),
            *[F.col(f"b.{c}").alias(c) for c in ("ordinal", "level_name", "level_no", "fiscal_year")],
            *[parse_money_text(F.col(f"b.{src}")).alias(m) for m, src in TERRITORY_MEASURES.items()],
        )
    )


def quota_wide(export: DataFrame) -> DataFrame:
    """One row per valid node and fiscal year with each measure's Q1..Q4 and FY.

    Columns ``{measure}_{period}`` (e.g. ``M1_Q3``, ``OVERLAY_FY``) plus the
    level of the node's highest-ordinal row that year.
    """
    rows = surviving_label_rows(export).filter(F.col("fiscal_year").isNotNull())
    aggs = [F.max_by(F.col("level_name"), F.col("ordinal")).alias("level")]
    aggs.append(F.max_by(F.col("level_no"), F.col("ordinal")).alias("level_no"))
    for m in TERRITORY_MEASURES:
        for p in (*QUARTERS, "FY"):
            latest = F.when(F.col("period") == p, F.col("ordinal"))
            aggs.append(F.max_by(F.col(m), latest).alias(f"{m}_{p}"))
    return rows.groupBy("territory_id", "fiscal_year").agg(*aggs)


def _half(a: str, b: str):
    return (F.col(a) + F.col(b)).cast(MONEY)


def quota_periods(export: DataFrame) -> DataFrame:
    """Long quota: one row per valid node, year, measure and period (Q1-Q4, 1H, 2H, FY).

    Quarter and FY values come from their labels (NULL when a label is
    missing); 1H = Q1 + Q2 and 2H = Q3 + Q4, NULL if either is NULL.
    """
    w = quota_wide(export)
    entries = []
    for m in TERRITORY_MEASURES:
        values = {
            "Q1": F.col(f"{m}_Q1"), "Q2": F.col(f"{m}_Q2"), "Q3": F.col(f"{m}_Q3"),
            "Q4": F.col(f"{m}_Q4"), "1H": _half(f"{m}_Q1", f"{m}_Q2"),
            "2H": _half(f"{m}_Q3", f"{m}_Q4"), "FY": F.col(f"{m}_FY"),
        }
        for p in PERIODS:
            entries.append(F.struct(
                F.lit(m).alias("measure"), F.lit(p).alias("period"),
                values[p].cast(MONEY).alias("quota"),
            ))
    return w.select(
        "territory_id", "level", "fiscal_year", F.inline(F.array(*entries))
    )


def quota_quarter_context(export: DataFrame) -> DataFrame:
    """One row per node, year, quarter and measure with a non-NULL quarter quota,
    carrying that quarter's half-year and annual (FY label) quota."""
    w = quota_wide(export)
    entries = []
    for m in TERRITORY_MEASURES:
        h1 = _half(f"{m}_Q1", f"{m}_Q2")
        h2 = _half(f"{m}_Q3", f"{m}_Q4")
        for i, q in enumerate(QUARTERS, start=1):
            entries.append(F.struct(
                F.lit(i).alias("fiscal_quarter"), F.lit(m).alias("measure"),
                F.col(f"{m}_{q}").cast(MONEY).alias("quarter_quota"),
                (h1 if i <= 2 else h2).alias("half_quota"),
                F.col(f"{m}_FY").cast(MONEY).alias("annual_quota"),
            ))
    return (
        w.select("territory_id", "fiscal_year", F.inline(F.array(*entries)))
        .filter(F.col("quarter_quota").isNotNull())
        .select("territory_id", "fiscal_year", "fiscal_quarter", "measure",
                "quarter_quota", "half_quota", "annual_quota")
    )


def quarter_rows(export: DataFrame, measure: str = "M1") -> DataFrame:
    """Surviving quarter-label rows of one measure: node, year, quarter, level, quota.

    Labels that differ only in surrounding blanks name the same quarter; the
    highest ordinal wins.
    """
    rows = (
        surviving_label_rows(export)
        .filter(F.col("period").isin(*QUARTERS) & F.col("fiscal_year").isNotNull())
        .select(
            "territory_id", "fiscal_year",
            F.substring("period", 2, 1).cast("int").alias("fiscal_quarter"),
            "ordinal", "level_name", "level_no", F.col(measure).alias("quota"),
        )
    )
    best = F.max_by(F.struct("level_name", "level_no", "quota"), F.col("ordinal"))
    return rows.groupBy("territory_id", "fiscal_year", "fiscal_quarter").agg(best.alias("b")).select(
        "territory_id", "fiscal_year", "fiscal_quarter",
        F.col("b.level_name").alias("level_name"),
        F.col("b.level_no").alias("level_no"),
        F.col("b.quota").alias("quota"),
    )


# Ancestor levels whose quota is attached to every node below them.
ANCESTOR_LEVELS = ("Theater", "Area", "Region", "District")


def quota_ancestors(export: DataFrame, measure: str = "M1") -> DataFrame:
    """Each node quarter with its own quota and the quota of each ancestor.

    ``theater_quota`` .. ``district_quota`` are the stated quarter quota of the
    node whose id is this node's prefix of that level's length, same year and
    quarter; NULL when that level is not above the node or the ancestor has no
    row. One explode, one join and a pivot replace a join per level.
    """
    q = quarter_rows(export, measure)
    specs = F.array(*[
        F.struct(F.lit(LEVELS.index(name) + 1).alias("k"), F.lit(LEVEL_ID_LENGTH[name]).alias("len"))
        for name in ANCESTOR_LEVELS
    ])
    steps = q.select(
        "territory_id", "fiscal_year", "fiscal_quarter", F.col("quota").alias("own_quota"),
        F.explode_outer(F.filter(specs, lambda s: s["k"] < F.col("level_no"))).alias("s"),
    ).select(
        "territory_id", "fiscal_year", "fiscal_quarter", "own_quota",
        F.col("s.k").alias("k"),
        F.substring("territory_id", 1, F.col("s.len")).alias("anc_key"),
    )
    lookup = q.select(
        F.col("territory_id").alias("anc_id"), F.col("fiscal_year").alias("anc_year"),
        F.col("fiscal_quarter").alias("anc_quarter"), F.col("quota").alias("anc_quota"),
    )
    joined = steps.join(
        lookup,
        (steps["anc_key"] == lookup["anc_id"])
        & (steps["fiscal_year"] == lookup["anc_year"])
        & (steps["fiscal_quarter"] == lookup["anc_quarter"]),
        "left",
    )
    cols = [
        F.max(F.when(F.col("k") == LEVELS.index(name) + 1, F.col("anc_quota")))
        .cast(MONEY).alias(f"{name.lower()}_quota")
        for name in ANCESTOR_LEVELS
    ]
    return joined.groupBy("territory_id", "fiscal_year", "fiscal_quarter").agg(
        F.first("own_quota").cast(MONEY).alias("own_quota"), *cols
    )


# Employee plan quota: measure -> the four quarter columns.
EMPLOYEE_MEASURES = {
    "M1": ("m1_q1", "m1_q2", "m1_q3", "m1_q4"),
    "M2": ("m2_q1", "m2_q2", "m2_q3", "m2_q4"),
}


def employee_quota(plan: DataFrame) -> DataFrame:
    """Unpivot plan quota to one row per employee, measure and period.

    Q1-Q4 are the plan values; 1H, 2H and FY are sums that are NULL when any
    term is NULL. NULL cells stay as rows with NULL quota. ``plan`` must
    already be one row per employee (see ``coverage.active_plan``).
    """
    entries = []
    for m, (c1, c2, c3, c4) in EMPLOYEE_MEASURES.items():
        q = [F.col(c).cast(MONEY) for c in (c1, c2, c3, c4)]
        values = {
            "Q1": q[0], "Q2": q[1], "Q3": q[2], "Q4": q[3],
            "1H": q[0] + q[1], "2H": q[2] + q[3], "FY": q[0] + q[1] + q[2] + q[3],
        }
        for p in PERIODS:
            entries.append(F.struct(
                F.lit(m).alias("measure"), F.lit(p).alias("period"),
                values[p].cast(MONEY).alias("quota"),
            ))
    return plan.select("employee_id", F.inline(F.array(*entries)))


def employee_home_quota(
    plan: DataFrame, export: DataFrame, fiscal_year: int = 2024, measure: str = "M1"
) -> DataFrame:
    """Home district of each employee and that district's quarter quotas.

    The home district is the first listed M1 territory cut to district length;
    each employee gets quarters 1-4 of ``fiscal_year``, with NULL district and
    quota when there is no listed territory. ``plan`` is one row per employee
    with ``home_district_id`` (see ``coverage.with_home_district``).
    """
    quarters = plan.select(
        "employee_id", "home_district_id",
        F.lit(fiscal_year).alias("fiscal_year"),
        F.explode(F.array(*[F.lit(i) for i in (1, 2, 3, 4)])).alias("fiscal_quarter"),
    )
    dq = quarter_rows(export, measure).filter(F.col("fiscal_year") == fiscal_year).select(
        F.col("territory_id").alias("home_district_id"),
        "fiscal_quarter",
        F.col("quota").cast(MONEY).alias("district_quota"),
    )
    return quarters.join(dq, ["home_district_id", "fiscal_quarter"], "left").select(
        "employee_id", "home_district_id", "fiscal_year", "fiscal_quarter", "district_quota"
    )
