"""Invariants over the standard datasets, plan checks and file round trips.

Amounts that must add up do, quota periods agree with their quarters,
results do not depend on the number of shuffle partitions, no plan holds a
Python UDF or a nested-loop join, and exports read back unchanged.
"""

import inspect
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotaflow.plans import activity, attainment, calendar, extracts, jobs, organization, pipeline, reports
from quotaflow.sources import files
from quotaflow.sources.sinks import csv_export, overwrite_table, read_stored
from quotaflow.testing import normalise_rows

PLAN_MODULES = (activity, attainment, calendar, extracts, organization, pipeline, reports)


def datasets():
    out = {}
    for m in PLAN_MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def test_split_shares_add_up_to_the_deal(spark, sf001):
    splits = pipeline.deal_splits(spark, sf001)
    deals = spark.read.parquet(f"{sf001}/deals.parquet").select("deal_id", F.col("amount_usd").alias("deal_usd"))
    per = splits.groupBy("deal_id").agg(
        F.sum("amount_usd").alias("s"), F.sum("percent").alias("p"), F.count(F.lit(1)).alias("n")
    ).join(deals, "deal_id").filter((F.col("p") == 100) & F.col("deal_usd").isNotNull())
    off = per.filter(F.abs(F.col("s") - F.col("deal_usd")) > F.col("n") * Decimal("0.01")).count()
    assert per.count() > 0 and off == 0


def test_portfolio_totals_equal_the_deal(spark, sf001):
    p = pipeline.portfolio_breakdown(spark, sf001)
    amount_col = [c for c in p.columns if c.endswith("usd")][0]
    deals = spark.read.parquet(f"{sf001}/deals.parquet").select("deal_id", F.col("amount_usd").alias("deal_usd"))
    per = p.groupBy("deal_id").agg(F.sum(amount_col).alias("s"), F.count(F.lit(1)).alias("n")).join(deals, "deal_id")
    off = per.filter(F.col("deal_usd").isNotNull() & (F.abs(F.col("s") - F.col("deal_usd")) > F.col("n") * Decimal("0.01"))).count()
    assert per.count() > 0 and off == 0


def test_halves_and_year_agree_with_quarters(spark, sf001):
    q = organization.employee_quota(spark, sf001)
    wide = q.groupBy("employee_id", "measure").pivot("period", ["Q1", "Q2", "Q3", "Q4", "1H", "2H", "FY"]).agg(F.first("quota"))
    full = wide.filter(F.col("Q1").isNotNull() & F.col("Q2").isNotNull() & F.col("Q3").isNotNull() & F.col("Q4").isNotNull())
    assert full.count() > 0
    assert full.filter(F.col("1H") != F.col("Q1") + F.col("Q2")).count() == 0
    assert full.filter(F.col("2H") != F.col("Q3") + F.col("Q4")).count() == 0
    assert full.filter(F.col("FY") != F.col("1H") + F.col("2H")).count() == 0


def test_every_manager_sees_themselves(spark, sf001):
    pairs = organization.subordinate_access(spark, sf001)
    cols = pairs.columns
    manager, member = cols[0], cols[1]
    managers = pairs.select(manager).distinct()
    selfs = pairs.filter(F.col(manager) == F.col(member)).select(manager).distinct()
    assert managers.count() > 0 and managers.subtract(selfs).count() == 0


@pytest.mark.parametrize("name", ["manager_weekly_extract", "pooled_credit", "cert_sequence", "attainment_report", "snapshot_as_of"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    fn = datasets()[name]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = fn(spark, sf001)
            results.append(normalise_rows([tuple(r) for r in df.collect()], df.columns))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


BANNED = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct")
# The full grid of employees and courses is what this dataset is for.
FULL_GRID = {"accreditation_matrix"}
# Jobs write their tables when called, so their plans are checked through the
# datasets they are built from.
SKIP = {name for name, _ in inspect.getmembers(jobs, inspect.isfunction)}


@pytest.mark.parametrize("name", sorted(set(datasets()) - SKIP - FULL_GRID))
def test_plans_hold_no_python_udf_or_nested_loop(spark, sf0001, name):
    df = datasets()[name](spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [b for b in BANNED if b in plan]
    assert not found, f"{name}: {found}"


def test_csv_export_round_trip(spark, sf0001, tmp_path):
    df = pipeline.deal_splits(spark, sf0001).select("split_id", "deal_id", F.col("amount_usd").cast("string").alias("amount_usd"))
    path = csv_export(df, str(tmp_path / "splits_csv"))
    back = files.read_delimited(spark, path, ["split_id", "deal_id", "amount_usd"], sep="|")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))


def test_overwrite_table_round_trip_and_replace(spark, sf0001, tmp_path):
    df = calendar.period_bounds(spark, sf0001)
    path = str(tmp_path / "bounds")
    overwrite_table(df, path)
    overwrite_table(df, path)
    back = read_stored(spark, path)
    # Parquet stores every column as nullable; names and types must survive.
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))
