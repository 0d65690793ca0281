"""Tables written in one pass, in buckets, and as delimited files that are loaded back."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from quotaflow.plans import jobs, pipeline
from quotaflow.sources import files
from quotaflow.sources.sinks import csv_export, overwrite_tables, read_stored


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_deals_and_splits_join_without_a_shuffle(spark, sf0001, tmp_path):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # a broadcast would hide a shuffle
    try:
        shares = jobs.deal_store_refresh(spark, sf0001, store=str(tmp_path), buckets=4)
        plain = pipeline.deal_splits(spark, sf0001)
        assert "SortMergeJoin" in plan_of(shares) and "Exchange" not in plan_of(shares)
        assert "Exchange" in plan_of(plain)
        assert Counter(map(tuple, shares.collect())) == Counter(map(tuple, plain.collect()))
        assert spark.table("deals_by_deal").count() == spark.read.parquet(f"{sf0001}/deals.parquet").count()
        again = jobs.deal_store_refresh(spark, sf0001, store=str(tmp_path), buckets=4)
        assert again.count() == shares.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_one_pass_fills_several_tables(spark, tmp_path):
    counted = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            counted.add(batch.num_rows)
            yield batch

    rows = spark.range(10).mapInArrow(count, "id long").withColumn("table", F.when(F.col("id") < 3, "low").otherwise("high"))
    low, high, none = overwrite_tables(rows, str(tmp_path / "t"), ["low", "high", "none"])
    assert (low.count(), high.count(), none.count()) == (3, 7, 0)
    assert counted.value == 10
    low, high = overwrite_tables(rows.where("id < 0"), str(tmp_path / "t"), ["low", "high"])
    assert low.columns == ["id"] and low.count() == high.count() == 0


def test_usage_log_is_read_once_and_keeps_bad_rows(spark, sf0001, tmp_path):
    clean = jobs.usage_ingest(spark, sf0001, store=str(tmp_path))
    log = read_stored(spark, str(tmp_path / "usage_log"))
    bad = log.where(F.col("table") == "quarantine")
    raw = spark.read.parquet(f"{sf0001}/tool_usage.parquet").distinct()
    assert clean.count() + bad.count() == raw.count() and bad.count() > 0
    kept = {tuple(r) for r in bad.select("event_id", "raw.*").collect()}
    assert kept <= {tuple(r) for r in raw.collect()}


def test_delimited_files_keep_text_exactly(spark, tmp_path):
    texts = [None, "", " ", " a ", 'say "hi"', "a|b", "a\nb", "a\r\nb", "\\", '\\"', "é", "#1", '""', "\tb\t"]
    table = spark.createDataFrame([(str(i), text, text) for i, text in enumerate(texts)], "id string, a string, b string")
    path = csv_export(table, str(tmp_path / "out"))
    back = files.read_delimited(spark, path, table.columns, sep="|", malformed="bad", line_breaks=True)
    assert sorted(map(tuple, back.where("bad is null").drop("bad").collect())) == sorted(map(tuple, table.collect()))


def test_load_by_spec_sets_misfits_aside(spark, tmp_path):
    folder = tmp_path / "feed_2023-03-31"
    folder.mkdir()
    (folder / "a.txt").write_text("id|amount|note\n1| 10.5 | x \n2|$3|y\n3|1,000|\n4||\"\"\n5|1.234|z\nx|1|z\n7|1|z|more\n8|-2|z\n")
    raw = files.read_delimited(spark, str(folder), ["id", "amount", "note"], sep="|", malformed="bad")
    raw = files.stamp_report_date(raw, r"feed_([0-9-]+)/", "yyyy-MM-dd", whole_path=True)
    spec = [(True, "id", "row_id", "int"), (True, "amount", "amount", "decimal(10,2)"), (True, "note", "note", "string"), (True, "report_date", "day", "date")]
    rows = files.sort_by_spec(raw, spec, malformed="bad").collect()
    day = dt.date(2023, 3, 31)
    good = [tuple(r)[:4] for r in rows if r.misfit is None]
    assert good == [(1, Decimal("10.50"), " x ", day), (4, None, "", day), (8, Decimal("-2.00"), "z", day)]
    assert [(r.misfit.id, r.misfit.amount) for r in rows if r.misfit] == [("2", "$3"), ("3", "1,000"), ("5", "1.234"), ("x", "1"), ("7", "1")]
    assert next(r.misfit.bad for r in rows if r.misfit and r.misfit.id == "7") == "7|1|z|more"


def test_export_reload_loses_no_row(spark, sf0001, tmp_path):
    loaded = jobs.export_reload(spark, sf0001, store=str(tmp_path))
    stored = read_stored(spark, str(tmp_path / "territory_load"))
    export = spark.read.parquet(f"{sf0001}/territory_export.parquet")
    rejected = stored.where(F.col("table") == "rejected")
    assert loaded.count() + rejected.count() == export.count() and rejected.count() > 0
    raw = {r.ordinal: tuple(r) for r in export.collect()}
    assert all(tuple(r.misfit)[1:10] == raw[int(r.misfit.ordinal)][1:] for r in rejected.collect())
