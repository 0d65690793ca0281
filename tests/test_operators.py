"""Hand-computed cases for the domain operators, on small rows built here.

Names, e-mails and ids below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from quotaflow.operators import changes, coverage as cov, deals as dl, org, partners, quota, territory, training

EXPORT_SCHEMA = (
    "ordinal bigint, territory_id string, time_label string, level string, description string, "
    "segment string, role_type string, m1_quota string, overlay_quota string, partner_quota string"
)


def export_rows(spark, rows):
    full = [(i + 1, tid, label, level, desc, None, None, m1, None, None) for i, (tid, label, level, desc, m1) in enumerate(rows)]
    return spark.createDataFrame(full, EXPORT_SCHEMA)


def test_quota_periods_halves_and_junk(spark):
    ex = export_rows(spark, [
        ("WW_AMR", "Q1 FY22", "Theater", "Americas", "10"), ("WW_AMR", "Q2 FY22", "Theater", "Americas", "20"),
        ("WW_AMR", "Q3 FY22", "Theater", "Americas", "30"), ("WW_AMR", "Q4 FY22", "Theater", "Americas", "$40"),
        ("WW_AMR", "FY22", "Theater", "Americas", "110"),
        ("WW_EMA", "Q1 FY22", "Theater", "EMEA", "10"), ("WW_EMA", "Q2 FY22", "Theater", "EMEA", "$n/a"),
    ])
    got = {(r.territory_id, r.period): r.quota for r in quota.quota_periods(ex).filter("measure = 'M1'").collect()}
    assert got[("WW_AMR", "1H")] == Decimal("30.00") and got[("WW_AMR", "2H")] == Decimal("70.00")
    assert got[("WW_AMR", "FY")] == Decimal("110.00")
    assert got[("WW_EMA", "Q2")] is None and got[("WW_EMA", "1H")] is None


def test_quota_ancestors_are_looked_up(spark):
    ex = export_rows(spark, [
        ("WW_AMR_A01_R01_D01", "Q1 FY22", "District", "D1", "25"),
        ("WW_AMR_A01_R01_D01_T01", "Q1 FY22", "Territory", "T1", "10"),
        ("WW_AMR_A01_R01_D01_T02", "Q1 FY22", "Territory", "T2", "20"),
    ])
    rows = {r.territory_id: r for r in quota.quota_ancestors(ex).collect()}
    assert rows["WW_AMR_A01_R01_D01_T01"].district_quota == Decimal("25.00")
    assert rows["WW_AMR_A01_R01_D01_T02"].district_quota == Decimal("25.00")
    assert rows["WW_AMR_A01_R01_D01"].district_quota is None


def test_flatten_region_has_no_deeper_names(spark):
    ex = export_rows(spark, [
        ("WW", "FY22", "Hierarchy", "World", "1"), ("WW_AMR", "FY22", " theater ", "Americas", "1"),
        ("WW_AMR_A01", "FY22", "Super-Region", "Area 1", "1"), ("WW_AMR_A01_R01", "FY22", "Region", "Region 1", "1"),
        ("WW_AMR_A01_R02", "FY22", "Sub-District", "ignored", "1"), ("  ", "FY22", "Region", "blank", "1"),
    ])
    rows = {r.territory_id: r for r in territory.territory_flatten(ex).collect()}
    assert set(rows) == {"WW", "WW_AMR", "WW_AMR_A01", "WW_AMR_A01_R01"}
    r = rows["WW_AMR_A01_R01"]
    assert (r.hierarchy_name, r.theater_name, r.area_name, r.region_name) == ("World", "Americas", "Area 1", "Region 1")
    assert r.district_name is None and r.territory_name is None and rows["WW_AMR_A01"].level == "Area"


PLAN_SCHEMA = (
    "employee_id string, name string, email string, user_id string, manager_id string, sales_group string, "
    "plan_name string, termination_date string, m1_territory_ids string, m2_territory_ids string, "
    "m1_q1 decimal(20,2), m1_q2 decimal(20,2), m1_q3 decimal(20,2), m1_q4 decimal(20,2), "
    "m2_q1 decimal(20,2), m2_q2 decimal(20,2), m2_q3 decimal(20,2), m2_q4 decimal(20,2)"
)


def plan_rows(spark, rows):
    full = [(eid, name, None, uid, "1", group, None, term, m1, m2) + (None,) * 8 for eid, name, uid, group, term, m1, m2 in rows]
    return spark.createDataFrame(full, PLAN_SCHEMA)


def test_coverage_items_and_expansion(spark):
    plan = plan_rows(spark, [
        ("7", "Ann Example", "u7", "Field Sales", "", "A, B,", None),
        ("8", "Bo Example", "u8", "Systems Engineering", "", "WW_AMR_A01_R01_D01", None),
        ("9", "Gone Example", "u9", "Field Sales", "2023-01-01", "A", None),
    ])
    items = cov.plan_items(cov.active_plan(plan), "m1_territory_ids").filter("employee_id = '7'")
    assert sorted((r.position, r.item) for r in items.collect()) == [(1, "A"), (2, "B")]
    ex = export_rows(spark, [
        ("WW_AMR_A01_R01_D01", "Q1 FY22", "District", "D1", "1"),
        ("WW_AMR_A01_R01_D01_T01", "Q1 FY22", "Territory", "T1", "1"),
        ("WW_AMR_A01_R01_D01_T02", "Q1 FY22", "Territory", "T2", "1"),
        ("WW_AMR_A01_R01_D011_T09", "Q1 FY22", "Territory", "not beneath", "1"),
    ])
    exp = cov.coverage_expand(cov.active_plan(plan), ex).filter("employee_id = '8'")
    assert sorted((r.territory_id, r.is_expanded) for r in exp.collect()) == [
        ("WW_AMR_A01_R01_D01", False), ("WW_AMR_A01_R01_D01_T01", True), ("WW_AMR_A01_R01_D01_T02", True)
    ]


def test_latest_plan_row_wins(spark):
    plan = plan_rows(spark, [
        ("5", "Old Row", "u5", "Field Sales", "", "A", None),
        ("5 ", "New Row", "u5", "Field Sales", "", "B", None),
    ])
    rows = cov.active_plan(plan).collect()
    assert [(r.employee_id, r.name) for r in rows] == [("5", "New Row")]


ROSTER_SCHEMA = (
    "employee_id bigint, name string, email string, manager_id bigint, role string, role_level string, "
    "employee_level int, hire_date date, position_date date"
)


def roster(spark, edges):
    return spark.createDataFrame(
        [(e, f"P{e}", f"p{e}@corp.example", m, "Systems Engineer", "L3", 3, dt.date(2020, 1, 1), dt.date(2021, 1, 1))
         for e, m in edges], ROSTER_SCHEMA)


def test_subordinate_pairs(spark):
    r = roster(spark, [(1, None), (2, 1), (3, 2)])
    closure = org.org_closure(r)
    paths = org.org_paths(r, closure)
    assert {x.employee_id: x.path for x in paths.collect()} == {1: [1], 2: [1, 2], 3: [1, 2, 3]}
    pairs = org.subordinate_access(r, closure, paths).collect()
    assert len(pairs) == 6 and sum(1 for p in pairs if p.manager_id == p.employee_id) == 3
    assert {(p.manager_id, p.employee_id): (p.manager_level, p.depth) for p in pairs}[(1, 3)] == (1, 2)


def test_walk_stops_at_unknown_manager(spark):
    r = roster(spark, [(1, 99), (2, 1)])
    assert {x.employee_id: x.level for x in org.org_paths(r).collect()} == {1: 1, 2: 2}


def test_cycle_is_an_error(spark):
    r = roster(spark, [(1, 2), (2, 1), (3, 1)])
    with pytest.raises(org.ManagementCycleError, match="employee"):
        org.org_paths(r)


DEALS_SCHEMA = (
    "deal_id string, name string, record_type string, transaction_type string, account_id string, owner_id string, "
    "se_owner_id string, stage string, stage_before_close string, forecast_category string, currency string, "
    "amount decimal(20,2), amount_usd decimal(20,2), created_at timestamp_ntz, close_date date, territory_id string, "
    "theater string, division string, sub_division string, partner_id string, distributor_id string, "
    "partner_sourced string, technical_win_state string, partner_engagement string, next_steps_at timestamp_ntz, "
    "competitor string, use_cases string"
)
SPLITS_SCHEMA = (
    "split_id string, deal_id string, split_type string, owner_id string, percent decimal(5,2), amount decimal(20,2), "
    "commissionable_usd decimal(20,2), territory_id string, override_territory_id string, approved boolean, "
    "deleted boolean, created_at timestamp_ntz"
)


def deal(deal_id, stage="Stage 2 - Scope", amount_usd="1000.00", close=dt.date(2023, 6, 1), se="12",
         partner=None, account="acc", created=dt.datetime(2023, 1, 1, 9), record_type="Standard", theater="EMEA"):
    usd = Decimal(amount_usd) if amount_usd is not None else None
    return (deal_id, "n", record_type, "New Business", account, "own", se, stage, None, "Pipeline", "USD", usd, usd,
            created, close, "T1", theater, None, None, partner, None, "true", None, None, None, None, None)


def split(split_id, deal_id, pct, kind="Revenue", owner="own", deleted=False, created=dt.datetime(2023, 1, 1)):
    return (split_id, deal_id, kind, owner, Decimal(pct) if pct is not None else None, None, None, "T1", None, True,
            deleted, created)


def test_deal_splits_share(spark):
    deals = spark.createDataFrame([deal("d1"), deal("d2", theater="Renewals"), deal("d3", record_type="Internal")], DEALS_SCHEMA)
    splits = spark.createDataFrame([
        split("s1", "d1", "66.67"), split("s2", "d1", "33.33", owner="other"), split("s3", "d1", "10", deleted=True),
        split("s4", "d1", "100", kind=" temp coverage "), split("s5", "d2", "100"), split("s6", "d3", "100"),
    ], SPLITS_SCHEMA)
    got = {r.split_id: r.amount_usd for r in dl.deal_splits(deals, splits).collect()}
    assert got == {"s1": Decimal("666.70"), "s2": Decimal("333.30")}
    kinds = {r.split_id: r.kind for r in dl.split_kind(dl.split_facts(deals, splits, deal_cols=("owner_id",))).collect()}
    assert kinds == {"s1": "Origin", "s2": "Split"}


def test_alignment_is_exact_membership(spark):
    deals = spark.createDataFrame([deal("d1", se="12"), deal("d2", se=" "), deal("d3", se="123")], DEALS_SCHEMA)
    splits = spark.createDataFrame([split("s1", "d1", "100")], SPLITS_SCHEMA)
    rosters = spark.createDataFrame([("T1", "123")], "territory_id string, user_id string")
    got = {r.deal_id: (r.alignment, r.temp_record) for r in dl.coverage_alignment(deals, splits, rosters).collect()}
    assert got == {"d1": ("Not aligned", "Missing"), "d2": ("Empty", None), "d3": ("Aligned", None)}


HISTORY_SCHEMA = (
    "version_id bigint, deal_id string, created_at timestamp_ntz, stage string, forecast_category string, "
    "currency string, amount decimal(20,2), close_date date"
)


def test_snapshot_and_movement(spark):
    hist = spark.createDataFrame([
        (1, "d1", dt.datetime(2023, 6, 1), "Stage 1 - A", "Pipeline", "USD", Decimal("1"), dt.date(2023, 7, 1)),
        (2, "d1", dt.datetime(2023, 6, 8, 23), "Stage 2 - B", "Pipeline", "USD", Decimal("1"), dt.date(2023, 7, 1)),
        (3, "d1", dt.datetime(2023, 6, 9), "Stage 3 - C", "Pipeline", "USD", Decimal("1"), dt.date(2023, 7, 1)),
        (4, "d2", dt.datetime(2023, 6, 12), "Stage 1 - A", "Pipeline", "USD", Decimal("1"), dt.date(2023, 7, 1)),
    ], HISTORY_SCHEMA)
    snap = changes.snapshot_as_of(hist, dt.date(2023, 6, 15))
    assert [(r.deal_id, r.version_id) for r in snap.collect()] == [("d1", 2)]
    deals = spark.createDataFrame([
        deal("d1", stage="Stage 4 - D"), deal("d2", stage="Stage 8 - Closed/Won", close=dt.date(2023, 6, 14)),
        deal("d3", stage="Stage 1 - A"),
    ], DEALS_SCHEMA)
    mv = {r.deal_id: (r.movement, r.new_open, r.won_usd) for r in changes.stage_movement(deals, snap, dt.date(2023, 6, 15)).collect()}
    assert mv == {"d1": ("Advanced", 0, Decimal("0.00")), "d2": ("Won", 0, Decimal("1000.00")), "d3": ("New", 1, Decimal("0.00"))}
    diff = {r.deal_id: r for r in changes.snapshot_diff(deals, snap).collect()}
    assert diff["d3"].change_status == "New" and diff["d3"].stage_changed and diff["d3"].close_changed


def test_partner_scorecard_win_rate(spark):
    rows = []
    for p, won, lost in (("p0", 0, 0), ("p1", 2, 0), ("p2", 0, 2), ("p3", 1, 2)):
        rows += [deal(f"{p}w{i}", stage="Stage 8 - Closed/Won", partner=p) for i in range(won)]
        rows += [deal(f"{p}l{i}", stage="Stage 8 - Closed/Lost", partner=p) for i in range(lost)]
    rows.append(deal("p0o", partner="p0"))
    got = {r.partner_id: r.win_rate for r in partners.partner_scorecard(spark.createDataFrame(rows, DEALS_SCHEMA)).collect()}
    assert got == {"p0": None, "p1": Decimal("100.00"), "p2": Decimal("0.00"), "p3": Decimal("33.33")}


def test_repeat_business_second_date(spark):
    rows = [deal(f"d{m}", close=dt.date(2023, m, 10), partner="p", account="a") for m in (5, 1, 3)]
    rows.append(deal("x", close=dt.date(2023, 2, 1), partner="q", account="a"))
    rows.append(deal("neg", amount_usd="-5", close=dt.date(2023, 2, 1), partner="p", account="a"))
    got = {(r.partner_id, r.account_id): r for r in partners.repeat_business(spark.createDataFrame(rows, DEALS_SCHEMA)).collect()}
    r = got[("p", "a")]
    assert (r.deal_count, r.is_repeat, r.second_date, r.single_deal_partner) == (3, True, dt.date(2023, 3, 10), False)
    assert got[("q", "a")].second_date == dt.date(2023, 2, 1) and got[("q", "a")].single_deal_partner


def test_training_status_rules(spark):
    as_of = dt.date(2023, 12, 15)
    r = spark.createDataFrame([
        (i, f"P{i}", f"p{i}@corp.example", None, "Systems Engineer", "L3", 3, hire, None)
        for i, hire in ((1, dt.date(2015, 1, 1)), (2, dt.date(2015, 1, 1)), (3, dt.date(2015, 1, 1)),
                        (4, dt.date(2015, 1, 1)), (5, as_of - dt.timedelta(days=90)), (6, as_of - dt.timedelta(days=91)))
    ], ROSTER_SCHEMA)
    taken = {1: dt.date(2022, 4, 15), 2: dt.date(2022, 3, 15), 3: dt.date(2021, 12, 15), 4: dt.date(2021, 11, 15)}
    exams = spark.createDataFrame(
        [(i, f" P{i}@CORP.example", "ACE-100", "PASS", d, None, dt.datetime(2020, 1, 1)) for i, d in taken.items()],
        "event_id bigint, person_email string, exam_code string, grade string, exam_date date, expires_on date, created_at timestamp_ntz",
    )
    req = training.requirements_frame(spark, (("systems engineer", "ACE-100", 90, 2),))
    got = {x.employee_id: x.status for x in training.training_status(r, exams, req, as_of).collect()}
    assert got == {1: "Completed", 2: "Expire soon", 3: "Expire soon", 4: "Expired", 5: "Onboarding", 6: "Incompleted"}


def test_portfolio_residual_rows(spark):
    deals = spark.createDataFrame([deal("d1", amount_usd="100.00"), deal("d2", amount_usd="50.00")], DEALS_SCHEMA)
    lines = spark.createDataFrame(
        [("l1", "d1", "p1", 1, Decimal("70")), ("l2", "d1", "p2", 1, Decimal("30")), ("l3", "d1", "zz", 1, Decimal("5")),
         ("l4", "d2", "p1", 1, None)],
        "line_id string, deal_id string, product_id string, quantity int, total_price decimal(20,2)",
    )
    products = spark.createDataFrame(
        [("p1", "A", "Fam A", None, True, False), ("p2", "B", "Fam B", None, None, True)],
        "product_id string, name string, family string, platform string, active boolean, is_support boolean",
    )
    got = {(r.deal_id, r.family): r.family_usd for r in dl.portfolio_breakdown(deals, lines, products).collect()}
    assert got == {("d1", "Fam A"): Decimal("70.00"), ("d1", "Fam B"): Decimal("30.00"), ("d2", "Unclassified"): Decimal("50.00")}


def test_pooled_credit_goes_to_every_covering_se(spark):
    cal = spark.createDataFrame([(dt.date(2023, 6, 1), 2024, 2, 5)],
                                "date date, fiscal_year int, fiscal_quarter int, fiscal_month int")
    facts = spark.createDataFrame(
        [("s1", "d1", "own", "T1", Decimal("100"), Decimal("100.00"), dt.date(2023, 6, 1), "se1", "T1"),
         ("s2", "d2", "own", "T1", Decimal("100"), Decimal("50.00"), dt.date(2023, 6, 1), "se1", "T2")],
        "split_id string, deal_id string, owner_id string, territory_id string, percent decimal(5,2), "
        "amount_usd decimal(20,2), deal_close_date date, deal_se_owner_id string, seller_territory_id string",
    )
    rosters = spark.createDataFrame([("T1", "se1"), ("T1", "se2")], "territory_id string, se_user_id string")
    quota_rows = spark.createDataFrame(
        [("se1", 2024, 2, Decimal("10")), ("se3", 2024, 1, Decimal("5"))],
        "se_user_id string, fiscal_year int, fiscal_quarter int, se_quarter_quota decimal(20,2)",
    )
    rows = {(r.row_type, r.split_id, r.se_user_id): (r.amount_usd, r.is_temp, r.credited)
            for r in dl.pooled_credit(facts, rosters, quota_rows, cal).collect()}
    assert rows[("Split", "s1", "se1")] == (Decimal("100.00"), False, True)
    assert rows[("Split", "s1", "se2")] == (Decimal("100.00"), False, True)
    assert rows[("Split", "s2", "se1")] == (Decimal("50.00"), True, False)
    assert ("No deals", None, "se3") in rows and len(rows) == 4


def test_territory_remap_moves_inside_sales(spark):
    ex = spark.createDataFrame(
        [(1, "WW_AMR_A01_R01_D01_T01", "Q1 FY22", "Territory", "T1", None, "Inside", "1", None, None),
         (2, "WW_AMR_A01_R01_D01_T02", "Q1 FY22", "Territory", "T2", None, "Field", "1", None, None)],
        EXPORT_SCHEMA,
    )
    df = spark.createDataFrame([("d1", "WW_AMR_A01_R01_D01_T01"), ("d2", "WW_AMR_A01_R01_D01_T02"), ("d3", None)],
                               "deal_id string, territory_id string")
    got = {r.deal_id: (r.is_inside_sales, r.remapped_territory_id) for r in
           territory.territory_remap(df, "territory_id", territory.inside_sales_nodes(ex)).collect()}
    assert got == {"d1": (True, "IS_AMR_A01_R01_D01_T01"), "d2": (False, "WW_AMR_A01_R01_D01_T02"), "d3": (False, None)}


def test_identity_backfill_never_takes_a_namesakes_id(spark):
    plan = plan_rows(spark, [
        ("1", "Ann Example", "uA", "Field Sales", "", None, None),
        ("2", "ann example ", None, "Field Sales", "", None, None),
        ("3", "Solo Example", " ", "Field Sales", "", None, None),
    ])
    day = lambda n: dt.datetime(2023, 1, n)
    users = spark.createDataFrame(
        [("uA", "Ann Example", day(9)), ("uB", "ANN EXAMPLE", day(2)), ("uC", "Ann Example ", day(2)), ("uD", "Ann Example", day(1))],
        "user_id string, name string, modified_at timestamp",
    )
    got = {r.employee_id: (r.user_id, r.user_id_source) for r in cov.identity_backfill(plan, users).collect()}
    assert got == {"1": ("uA", "plan"), "2": ("uC", "backfilled"), "3": (None, None)}


def test_partner_means_round_once(spark):
    # 51 days over 101 won deals are 0.50495, which rounds to 0.50.
    day = dt.datetime(2023, 1, 1)
    rows = [("P", "Stage 8 - Closed/Won", Decimal("1.00"), day, (day + dt.timedelta(days=int(i < 51))).date()) for i in range(101)]
    deals = spark.createDataFrame(rows, "partner_id string, stage string, amount_usd decimal(20,2), created_at timestamp, close_date date")
    row = partners.partner_scorecard(deals).first()
    assert (row.mean_days_to_win, row.mean_usd) == (Decimal("0.50"), Decimal("1.00"))


def test_blended_attainment_zero_quota_rules(spark):
    from quotaflow.operators import attainment as att

    rows = [
        ("a", "M1", "FY", Decimal("100"), Decimal("80")), ("a", "M2", "FY", None, None),
        ("b", "M1", "FY", Decimal("100"), Decimal("80")), ("b", "M2", "FY", Decimal("50"), Decimal("40")),
        ("c", "M1", "FY", Decimal("100"), Decimal("80")), ("c", "M2", "FY", Decimal("0"), Decimal("0")),
    ]
    perf = spark.createDataFrame(rows, "employee_id string, measure string, period string, quota decimal(20,2), actual decimal(20,2)")
    got = {r.employee_id: r.blended_ratio for r in att.blended_attainment(perf).collect()}
    assert got == {"a": Decimal("0.8000"), "b": Decimal("0.8000"), "c": None}


def test_attainment_history_rounds_before_pass(spark):
    from quotaflow.operators import attainment as att

    yearly = spark.createDataFrame(
        [("a", 2024, Decimal("0")), ("b", 2024, Decimal("0.994")), ("c", 2024, Decimal("0.996")), ("d", 2024, None)],
        "employee_id string, fiscal_year int, ratio decimal(12,4)",
    )
    got = {r.employee_id: r.passed for r in att.attainment_history(yearly).collect()}
    assert got == {"a": None, "b": 0, "c": 1, "d": None}


def test_quota_choice_falls_back_to_home_and_territory(spark):
    from quotaflow.plans import reports

    money = Decimal
    facts = spark.createDataFrame(
        [("s1", "T1", dt.date(2023, 12, 1), "se1"), ("s2", "T9", dt.date(2023, 12, 1), "se1"), ("s3", "T1", dt.date(2023, 12, 1), None),
         ("s4", "T1", dt.date(2023, 12, 1), "other"), ("s5", None, None, " ")],
        "split_id string, territory_id string, deal_close_date date, deal_se_owner_id string",
    )
    territory_quota = spark.createDataFrame(
        [("T1", 2024, 4, money(10), money(100), money(1000))],
        "territory_id string, fiscal_year int, fiscal_quarter int, own_quota decimal(20,2), district_quota decimal(20,2), region_quota decimal(20,2)",
    )
    se_quota = spark.createDataFrame(
        [("1", "se1", 2024, 4, money(7), money(70), money(700)), ("1", "se1", 2024, 1, money(6), money(60), None)],
        "employee_id string, se_user_id string, fiscal_year int, fiscal_quarter int, se_quarter_quota decimal(20,2),"
        " home_district_quota decimal(20,2), home_region_quota decimal(20,2)",
    )
    calendar = spark.createDataFrame([(dt.date(2023, 12, 1), 2024, 4, 11)], "date date, fiscal_year int, fiscal_quarter int, fiscal_month int")
    rows = reports.resolve_quotas(facts, territory_quota, se_quota, calendar).collect()
    number = lambda v: None if v is None else int(v)
    got = {r.split_id: (r.row_type, r.deal_se_owner_id, r.fq_month, *map(number, (r.district_quota, r.region_quota, r.se_quarter_quota))) for r in rows}
    assert len(rows) == 6
    assert got == {
        "s1": ("Split", "se1", 11, 100, 1000, 7),
        "s2": ("Split", "se1", 11, 70, 700, 7),
        "s3": ("Split", None, 11, 100, 1000, 10),
        "s4": ("Split", "other", 11, 100, 1000, 10),
        "s5": ("Split", " ", None, None, None, None),
        None: ("Quota only", "se1", 2, 60, None, 6),
    }
