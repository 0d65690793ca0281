import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quotaflow.functions.dates import minute_boundaries, months_between_boundaries, parse_mixed_timestamp
from quotaflow.functions.numbers import parse_money_text, share_of
from quotaflow.functions.stages import stage_band, stage_number, stage_outcome
from quotaflow.functions.text import clean_text, normalize_login, split_items, text_is_true
from quotaflow.operators.fiscal import fiscal_shift


def test_money_text(spark):
    rows = [("$1,234.50",), ("0",), ("",), ("$n/a",), (None,), ("  12 ",), ("1e5",), ("-3.5",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_money_text("t")).collect()]
    assert got == [Decimal("1234.50"), Decimal("0.00"), None, None, None, Decimal("12.00"), None, Decimal("-3.50")]


def test_mixed_timestamps(spark):
    rows = [("2023-01-05 01:02:03",), ("2023-01-05T01:02:03",), ("01/05/2023 01:02:03",), ("20230105",),
            ("13/45/2023 99:00:00",), ("0000-00-00 00:00:00",), ("2023-02-30 10:00:00",), ("n/a",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_mixed_timestamp("t")).collect()]
    assert got[:4] == [dt.datetime(2023, 1, 5, 1, 2, 3)] * 3 + [dt.datetime(2023, 1, 5)]
    assert got[4:] == [None] * 6


def test_clean_text(spark):
    rows = [(" Ann O'Lee [C] [on leave]\n",), ("Zoë\nBell, Jr. ",), ("a|b 1",), ("[x]",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(clean_text("t")).collect()]
    assert got == ["Ann OLee C", "ZoBell Jr", "a|b 1", "", "", None]


def test_stage_labels(spark):
    rows = [("Stage 3 - Validate",), (" stage 8 - closed/won ",), ("Stage 8 - Credit",), ("Stage 8 - No Decision",),
            ("Stage 6 - Negotiate",), ("",), (None,), ("Stage x - Odd",)]
    df = spark.createDataFrame(rows, "s string").select(stage_number("s"), stage_outcome("s"), stage_band("s"))
    assert [tuple(r) for r in df.collect()] == [
        (3, "Open", "Early"), (8, "Won", None), (8, "Won", None), (8, "Lost", None),
        (6, "Open", "Commit"), (None, None, None), (None, None, None), (None, None, None),
    ]


def test_date_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 1, 31), dt.date(2021, 2, 1), dt.datetime(2023, 1, 1, 10, 0, 59), dt.datetime(2023, 1, 1, 10, 1, 0))],
        "a date, b date, s timestamp_ntz, e timestamp_ntz",
    )
    r = df.select(months_between_boundaries("a", "b"), minute_boundaries("s", "e")).first()
    assert tuple(r) == (1, 1)


def test_fiscal_shift(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 31),), (dt.date(2021, 2, 1),)], "d date")
    got = [r[0] for r in df.select(fiscal_shift(F.col("d"))).collect()]
    assert got == [dt.date(2021, 12, 1), dt.date(2022, 1, 1)]


def test_split_share_and_text(spark):
    df = spark.createDataFrame(
        [(Decimal("1000.00"), Decimal("66.67"), "A, B,", " True ", "X.Y@corp.example.PORTAL ")],
        "amt decimal(20,2), pct decimal(5,2), items string, flag string, login string",
    )
    r = df.select(share_of("amt", "pct"), share_of("amt", F.lit(Decimal("33.33"))), split_items("items", ","),
                  text_is_true("flag"), normalize_login("login")).first()
    assert r[0] == Decimal("666.70") and r[1] == Decimal("333.30")
    assert r[2] == ["A", "B"] and r[3] is True and r[4] == "x.y@corp.example"


def test_scale_conf_bounds():
    from quotaflow.session import scale_conf

    small = scale_conf(10 * 1024 * 1024, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    mid = scale_conf(1024 ** 4, total_cores=8)
    assert mid["spark.sql.shuffle.partitions"] == str(4096)
    huge = scale_conf(100 * 1024 ** 4, total_cores=8000)
    assert huge["spark.sql.shuffle.partitions"] == str(4 * 100 * 1024)


def test_prorate_rounds_once(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from quotaflow.functions.numbers import prorate

    rows = [
        (Decimal("0.01"), Decimal("49999.99"), Decimal("100000.00")),   # 0.4999999 cent: stays 0.00
        (Decimal("0.01"), Decimal("50000.00"), Decimal("100000.00")),   # half a cent: away from zero
        (Decimal("-0.01"), Decimal("50000.00"), Decimal("100000.00")),
        (Decimal("100.00"), Decimal("1.00"), Decimal("3.00")),
        (Decimal("100.00"), Decimal("1.00"), Decimal("0.00")),
        (None, Decimal("1.00"), Decimal("3.00")),
    ]
    df = spark.createDataFrame(rows, "a decimal(20,2), p decimal(22,2), w decimal(22,2)")
    got = [r.x for r in df.select(prorate(F.col("a"), F.col("p"), F.col("w")).alias("x")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), Decimal("33.33"), None, None]
