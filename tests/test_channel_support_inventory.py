"""Hand-computed cases for partner, support-ticket, evaluation-inventory,
training, attainment and file-reading operators, on small rows built here.

Names, e-mails, ids, tickets and workbook contents below are made up for the
tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quotaflow.functions.text import rule_label
from quotaflow.operators import attainment, deals as dl, fiscal, partners, training
from quotaflow.sources import files

D = dt.date
TS = dt.datetime


def test_contact_resolve_takes_newest_live_contact(spark):
    contacts = spark.createDataFrame(
        [("C1", "Old", "ann@partner.example", "P1", TS(2021, 1, 1), False),
         ("C2", "New", " Ann@Partner.example", "P2", TS(2022, 1, 1), False),
         ("C3", "Deleted", "ann@partner.example", "P3", TS(2023, 1, 1), True),
         ("C4", "Nobody", None, "P4", TS(2023, 1, 1), False)],
        "contact_id string, name string, email string, account_id string, created_at timestamp, deleted boolean",
    )
    accounts = spark.createDataFrame([("P2", "Partner Two", "Reseller")], "account_id string, name string, type string")
    events = spark.createDataFrame(
        [(1, "ANN@partner.example.portal"), (2, "bob@partner.example"), (3, None), (1, "ANN@partner.example.portal")],
        "event_id int, login string",
    )
    out = partners.contact_resolve(events, contacts, "login", accounts, login_suffix=".portal").collect()
    assert len(out) == 4
    got = {(r.event_id, r.contact_id, r.partner_id, r.partner_name) for r in out}
    assert got == {(1, "C2", "P2", "Partner Two"), (2, None, None, None), (3, None, None, None)}


def test_partner_attribution_and_distributor_parent(spark):
    df = spark.createDataFrame(
        [("D1", "P1", "X", "DI1"), ("D2", None, "X", "DI9"), ("D3", None, None, None)],
        "deal_id string, partner_id string, contact_partner string, distributor_id string",
    )
    parents = spark.createDataFrame([("DI1", "Parent One", "EMEA")], "distributor_id string, parent_name string, theater string")
    out = {r.deal_id: r for r in partners.distributor_parent(
        df.withColumn("credited", partners.partner_attribution("partner_id", "contact_partner")), parents
    ).collect()}
    assert out["D1"].credited == "P1" and out["D2"].credited == "X" and out["D3"].credited is None
    assert (out["D1"].parent_distributor, out["D1"].parent_distributor_theater) == ("Parent One", "EMEA")
    assert (out["D2"].parent_distributor, out["D2"].parent_distributor_theater) == ("Other", "Other")
    assert out["D3"].parent_distributor is None


def test_quote_counts(spark):
    quotes = spark.createDataFrame(
        [("Q1", "D1", "True"), ("Q2", "D1", "false"), ("Q3", "D1", None), ("Q4", "D2", "true"), ("Q5", None, "true")],
        "quote_id string, deal_id string, partner_created string",
    )
    got = {r.deal_id: (r.quotes_created, r.partner_quotes_created) for r in partners.quote_counts(quotes).collect()}
    assert got == {"D1": (3, 1), "D2": (1, 1)}


TICKETS = "ticket_id string, assigned_to_id string, specialist_1_id string, hours_1 double, " \
          "specialist_2_id string, hours_2 double, specialist_3_id string, hours_3 double, " \
          "deal_ref string, account_name string, ticket_theater string"


def tickets(spark):
    return spark.createDataFrame([
        ("T1", "U1", None, None, "U2", 3.5, None, 7.0, "006000000000000AAA", None, "US West"),
        ("T2", None, "U3", 2.0, None, None, "U4", None,
         "https://crm.example/lightning/r/Opportunity/006000000000001AAA/view", "Acme", "EMEA"),
        ("T3", "U1", None, None, None, None, None, None, "", "Acme", None),
        ("T4", "U5", None, None, None, None, None, None, "not a deal", "  ", "Europe"),
        ("T4", "U5", None, None, None, None, None, None, "not a deal", "  ", "Europe"),
    ], TICKETS)


def test_training_log_sources_and_programme_progress(spark):
    exams = spark.createDataFrame(
        [(1, " A@x.example", "EX-1", "PASS", D(2023, 1, 1), None, TS(2023, 1, 1)),
         (1, " A@x.example", "EX-1", "PASS", D(2023, 1, 1), None, TS(2023, 1, 1))],
        "event_id bigint, person_email string, exam_code string, grade string, exam_date date, expires_on date, created_at timestamp",
    )
    attendance = spark.createDataFrame(
        [("a@x.example", "Summit", D(2023, 2, 1), "Attended"), ("a@x.example", "Webinar", D(2023, 3, 1), "No Show"),
         ("b@x.example", "Summit", D(2023, 2, 1), "Cancelled")],
        "person_email string, campaign string, attended_on date, status string",
    )
    courses = spark.createDataFrame([("B@x.example", "Basics", D(2023, 4, 1)), ("b@x.example", "Next", None)],
                                    "person_email string, course string, completed_on date")
    log = sorted((r.person, r.activity_type, r.activity, r.outcome) for r in training.training_log(exams, attendance, None, courses).collect())
    assert log == [("a@x.example", "Campaign", "Summit", "Attended"), ("a@x.example", "Exam", "EX-1", "Passed"),
                   ("b@x.example", "Course", "Basics", "Completed")]
    enrol = spark.createDataFrame(
        [(1, "Onboarding", "Done", 100.0, D(2023, 1, 1), D(2023, 2, 1)), (1, "Advanced", "Active", 50.0, D(2023, 3, 1), None),
         (2, "Onboarding", "Active", None, D(2023, 3, 1), None)],
        "employee_id int, program string, status string, percent_complete double, start_date date, completed_on date",
    )
    prog = {(r.employee_id, r.program): r for r in training.program_progress(enrol).collect()}
    assert prog[(1, "Advanced")].progress_label == "1 of 2" and prog[(1, "Advanced")].mean_percent_complete == 75.0
    assert prog[(2, "Onboarding")].progress_label == "0 of 1" and prog[(2, "Onboarding")].mean_percent_complete is None


def test_rule_label_first_match(spark):
    rules = [("equals", "none", "No competitor"), ("prefix", "big", "Big Co"), ("contains", "cloud", "Cloud")]
    df = spark.createDataFrame([(" None ",), ("BigCloud",), ("my cloud",), ("other",), (None,)], "c string")
    got = [r.l for r in df.select(rule_label(F.col("c"), rules, "Other").alias("l")).collect()]
    assert got == ["No competitor", "Big Co", "Cloud", "Other", "Other"]


def test_period_to_days(spark):
    p = spark.createDataFrame(
        [("a", D(2023, 1, 30), D(2023, 2, 1)), ("b", D(2023, 1, 1), D(2023, 1, 1)), ("c", D(2023, 1, 2), D(2023, 1, 1)), ("d", None, D(2023, 1, 1))],
        "k string, start_date date, end_date date",
    )
    got = sorted((r.k, r.date) for r in fiscal.period_to_days(p).collect())
    assert got == [("a", D(2023, 1, 30)), ("a", D(2023, 1, 31)), ("a", D(2023, 2, 1)), ("b", D(2023, 1, 1))]


def test_spec_ingest_and_delimited_reader(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "one.txt").write_text("Report generated for the team\nid|amount|when\n1|10.5|2023-01-01\n2|oops|2023-01-02\n")
    (folder / "two.txt").write_text("id|amount|when\n3|7|bad date\n4||\n")
    raw = files.read_delimited(spark, str(folder), ["id", "amount", "when"], sep="|", banner="^Report ")
    typed = files.spec_ingest(raw, [(True, "id", "row_id", "int"), (False, "when", "ignored", "string"),
                                    (True, "amount", "amount", "decimal(10,2)"), (True, "when", "day", "date")])
    got = sorted(tuple(r) for r in typed.collect())
    assert typed.columns == ["row_id", "amount", "day"]
    assert got == [(1, Decimal("10.50"), D(2023, 1, 1)), (2, None, D(2023, 1, 2)), (3, Decimal("7.00"), None), (4, None, None)]


def test_report_date_stamp_from_file_name(spark, tmp_path):
    for name, rows in (("loyalty_2023-03-31.csv", "a\n1\n"), ("loyalty_latest.csv", "a\n2\n")):
        (tmp_path / name).write_text(rows)
    df = spark.read.option("header", True).csv(str(tmp_path))
    got = sorted((r.a, r.report_date) for r in files.stamp_report_date(df, r"_(\d{4}-\d{2}-\d{2})\.csv$", "yyyy-MM-dd").collect())
    assert got == [("1", D(2023, 3, 31)), ("2", None)]


def test_campaigns_either_owner_on_team(spark):
    from quotaflow.operators import engagement

    campaigns = spark.createDataFrame(
        [("K1", "a@x.example", None), ("K2", "z@x.example", " B@x.example"), ("K3", "z@x.example", "y@x.example"), ("K4", None, None)],
        "campaign_id string, owner_email string, second_owner_email string",
    )
    team = spark.createDataFrame([("A@x.example",), ("b@x.example",), ("b@x.example",)], "email string")
    assert sorted(r.campaign_id for r in engagement.campaigns_report(campaigns, team).collect()) == ["K1", "K2"]


def test_coaching_window_and_scores(spark):
    from quotaflow.operators import engagement

    a = spark.createDataFrame(
        [("S1", D(2023, 12, 1), 1, 2), ("S2", D(2023, 1, 1), 1, 2), ("S3", D(2023, 12, 10), 3, 4)],
        "assessment_id string, assessed_on date, assessor_id int, assessee_id int",
    )
    b = spark.createDataFrame(
        [(D(2023, 12, 1), 1, 2, "Listening", 4), (D(2023, 12, 1), 1, 2, "Clarity", 3), (D(2023, 12, 1), 9, 2, "Other", 1)],
        "assessed_on date, assessor_id int, assessee_id int, behaviour string, score int",
    )
    got = sorted((r.assessment_id, r.behaviour) for r in engagement.coaching_report(a, b, "2023-12-15").collect())
    assert got == [("S1", "Clarity"), ("S1", "Listening"), ("S3", None)]


def test_loyalty_latest_export_and_statuses(spark):
    from quotaflow.operators import engagement

    members = spark.createDataFrame(
        [("M1", "Ann", "P1", 10, D(2023, 1, 31)), ("M1", "Ann", "P1", 25, D(2023, 2, 28)), ("M2", "Bo", "P2", 5, D(2023, 2, 28))],
        "member_id string, member_name string, partner_id string, points int, report_date date",
    )
    acts = spark.createDataFrame(
        [("M1", "Demo", "approved", 5, D(2023, 2, 28)), ("M1", "Talk", "Rejected", 9, D(2023, 2, 28)),
         ("M1", "Demo", "approved", 5, D(2023, 2, 28))],
        "member_id string, activity string, status string, points_awarded int, report_date date",
    )
    got = sorted((r.member_id, r.points, r.activity, r.activity_status) for r in engagement.loyalty_report(members, acts).collect())
    assert got == [("M1", 25, "Demo", "Approved"), ("M2", 5, None, None)]


def test_feature_requests_union(spark):
    from quotaflow.operators import engagement

    acc = spark.createDataFrame([("R1", "Faster", "AC1", D(2023, 1, 1)), ("R1", "Faster", "AC1", D(2023, 1, 1))],
                                "request_id string, feature string, account_id string, requested_on date")
    dreq = spark.createDataFrame([("R2", "Bigger", "D1", D(2023, 2, 1)), ("R3", "Cheaper", "D9", D(2023, 3, 1))],
                                 "request_id string, feature string, deal_id string, requested_on date")
    deals = spark.createDataFrame([("D1", "AC2", Decimal("50.00"))], "deal_id string, account_id string, amount_usd decimal(20,2)")
    got = sorted((r.request_id, r.level, r.account_id, r.amount_usd) for r in engagement.feature_requests_report(acc, dreq, deals).collect())
    assert got == [("R1", "Account", "AC1", Decimal("0.00")), ("R2", "Deal", "AC2", Decimal("50.00")), ("R3", "Deal", None, Decimal("0.00"))]


def test_poc_monitor_aggregates_children(spark):
    from quotaflow.operators import engagement

    deals = spark.createDataFrame(
        [("D1", "Deal", "AC", "O", "S", "Stage 4 - Eval", Decimal("1.00")), ("D2", "Other", "AC", "O", "S", "Stage 1", None)],
        "deal_id string, name string, account_id string, owner_id string, se_owner_id string, stage string, amount_usd decimal(20,2)",
    )
    pocs = spark.createDataFrame([("D1", "Installed", D(2023, 1, 1), None)], "deal_id string, eval_stage string, shipped_on date, completed_on date")
    reqs = spark.createDataFrame([("D1", D(2022, 12, 1)), ("D1", D(2022, 12, 5))], "deal_id string, requested_on date")
    picks = spark.createDataFrame([], "deal_id string, requested_on date")
    journal = spark.createDataFrame(
        [("D1", "S1", 1, 0, 0), ("D1", "S1", 0, 1, 0), ("D1", "S2", 1, 0, 0)],
        "deal_id string, serial string, shipped_qty int, returned_qty int, sold_qty int",
    )
    rows = engagement.poc_monitor_report(deals, pocs, reqs, picks, journal).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.eval_status, r.request_count, r.first_request, r.pickup_count, r.units_shipped, r.units_returned, r.units_sold) == (
        "Active", 2, D(2022, 12, 1), None, 2, 1, 0)


def test_top_k_per_group_matches_plain_rank(spark):
    from pyspark.sql import Window

    # One hot group holding most rows, ties at the cut-off, NULL amounts and a small group.
    rows = [("hot", f"d{i}", float(i % 37)) for i in range(3000)]
    rows += [("hot", "dn1", None), ("small", "s1", 5.0), ("small", "s2", 5.0), ("small", "s3", 1.0), ("small", "s4", None)]
    df = spark.createDataFrame(rows, "se string, deal_id string, amount double")
    got = dl.top_k_per_group(df, ["se"], "amount", 3, "deal_id", buckets=8)
    w = Window.partitionBy("se").orderBy(F.col("amount").desc_nulls_last())
    want = df.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= 3)

    def key(r):
        return (r.se, r.deal_id, r.amount, r.rank)

    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))
    # The top amount repeats in the hot group, so ties beyond k are kept.
    assert got.filter(F.col("se") == "hot").count() > 3


def test_attempt_numbers_equal_a_plain_row_number(spark):
    from hypothesis import given, settings, strategies as st
    from pyspark.sql import Window

    from quotaflow.operators import training as tr

    # Made-up attempts: few people, few days, so many attempts share a day.
    attempt = st.tuples(st.sampled_from(["a@x.example", "b@x.example", "c@x.example"]), st.integers(0, 5), st.sampled_from(["ACE-1", "ARP-2"]))

    @settings(max_examples=6, deadline=None)
    @given(st.lists(attempt, min_size=1, max_size=40))
    def check(items):
        rows = [(i, p, code, "Pass", D(2023, 1, 1) + dt.timedelta(days=day), None, TS(2023, 1, 1)) for i, (p, day, code) in enumerate(items)]
        exams = spark.createDataFrame(
            rows, "event_id bigint, person_email string, exam_code string, grade string, exam_date date, expires_on date, created_at timestamp"
        )
        got = {(r.event_id, r.attempt_no) for r in tr.cert_sequence(exams, "2023-12-15").collect()}
        w = Window.partitionBy("person_email").orderBy("exam_date", "event_id")
        want = {(r.event_id, r.n) for r in exams.select("event_id", F.row_number().over(w).alias("n")).collect()}
        assert got == want

    check()
