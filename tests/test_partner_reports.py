"""Partner, channel, training and planning reports against plain Python over the same rows."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from quotaflow.operators import changes, coverage, partners, training, usage
from quotaflow.plans import activity, extracts

TRUE = ("true", "yes", "t")


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    class Tables(dict):
        def __missing__(self, name):
            self[name] = [row.asDict(recursive=True) for row in spark.read.parquet(f"{sf0001}/{name}.parquet").collect()]
            return self[name]

    return Tables()


def cents(value):
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_partner_deals_keep_everyone_and_count_amounts_once(spark, sf0001, rows):
    found = extracts.partner_deals_extract(spark, sf0001).collect()
    deals = {d["deal_id"]: d for d in rows["deals"] if d["partner_id"] or d["distributor_id"]}
    contacts = {c["contact_id"]: c for c in rows["contacts"] if not c["deleted"]}
    pairs = {(deal, c) for c, contact in contacts.items() for deal in contact["deal_ids"] or [] if deal in deals}
    pairs |= {(deal, None) for deal in deals.keys() - {deal for deal, _ in pairs}}
    pairs |= {(None, c) for c in contacts.keys() - {c for _, c in pairs}}
    people = [r for r in found if r.row_type == "Deal"]
    assert Counter((r.deal_id, r.contact_id) for r in people) == Counter(pairs)
    assert any(r.deal_id is None for r in people) and any(r.contact_id is None for r in people)
    assert sum(r.amount_usd or 0 for r in found) == sum(d["amount_usd"] or 0 for d in deals.values())
    for r in people:
        employer = contacts[r.contact_id]["account_id"] if r.contact_id else None
        assert r.partner_id == ((deals[r.deal_id]["partner_id"] if r.deal_id else None) or employer)
    assert Counter(r.line_id for r in found if r.row_type == "Line") == Counter(x["line_id"] for x in rows["deal_lines"] if x["deal_id"] in deals)
    quotes = {q["quote_id"]: q for a in rows["accounts"] for q in a["quotes"] or [] if q["deal_id"] in deals}
    wanted = Counter()
    for account in rows["accounts"]:
        for line in account["quote_lines"] or []:
            quote = quotes.get(line["quote_id"])
            if quote:
                terms = line["net_total"], quote["net_amount_usd"], quote["net_amount"]
                usd = None if None in terms or not terms[2] else cents(terms[0] * terms[1] / terms[2])
                wanted[line["quote_id"], line["product_id"], quote["partner_created"], usd] += 1
    assert Counter((r.quote_id, r.product_id, r.partner_created, r.quote_line_usd) for r in found if r.row_type == "Quote line") == wanted


def test_channel_report_counts_evaluations_and_quotes(spark, sf0001, rows):
    quarter = {c["date"]: (c["fiscal_year"], c["fiscal_quarter"]) for c in rows["fiscal_calendar"]}
    place = {
        d["deal_id"]: ((d["territory_id"] or "")[:18], *quarter[d["close_date"]])
        for d in rows["deals"] if d["partner_id"] and d["close_date"] in quarter
    }
    wanted = defaultdict(Counter)
    for deal in place.values():
        wanted[deal]["partner_deals"] += 1
    for account in rows["accounts"]:
        for name, items in (("evaluations", account["evaluations"]), ("quotes", account["quotes"])):
            for item in items or []:
                if item["deal_id"] in place:
                    wanted[place[item["deal_id"]]][name] += 1
                    wanted[place[item["deal_id"]]]["partner_quotes"] += bool(item.get("partner_created"))
    found = extracts.channel_executive_extract(spark, sf0001).collect()
    for r in found:
        counts = wanted[r.district_id, r.fiscal_year, r.fiscal_quarter]
        assert {name: r[name] for name in ("partner_deals", "evaluations", "quotes", "partner_quotes")} == {
            name: counts[name] for name in ("partner_deals", "evaluations", "quotes", "partner_quotes")
        }
    assert sum(r.evaluations for r in found) > 0 < sum(r.partner_quotes for r in found)


def test_training_log_has_all_sources(spark, sf0001, rows):
    wanted = set()
    for contact in rows["contacts"]:
        person = contact["email"] and contact["email"].strip().lower()
        if not person:
            continue
        for c in contact["campaigns"] or []:
            status = c["status"] and c["status"].strip().lower()
            if (c["training_track"] or "").strip() and status and status not in training.NOT_ATTENDED:
                wanted.add((person, "Campaign", c["training_track"], c["responded_at"] and c["responded_at"].date(), "Attended"))
        for x in contact["learning"] or []:
            if (x["completed"] or "").strip().lower() in TRUE:
                wanted.add((person, {"Path": "Learning Path"}.get(x["kind"], x["kind"]), x["title"], x["finished_on"], "Completed"))
    found = activity.training_log(spark, sf0001).collect()
    assert Counter(tuple(r)[:5] for r in found if r.source != "exams") == Counter(wanted)
    assert {r.activity_type for r in found} == {"Exam", "Campaign", "Learning Path", "Course"}


def test_enablement_tells_no_from_unknown(spark, sf0001, rows):
    contacts = {c["contact_id"]: c for c in rows["contacts"] if not c["deleted"]}
    found = {r.contact_id: r for r in activity.partner_enablement_report(spark, sf0001).collect()}
    assert found.keys() == contacts.keys()
    flag = lambda text: -1 if not (text or "").strip() else int(text.strip().lower() in TRUE)
    passed = defaultdict(set)
    for exam in rows["exams"]:
        if exam["person_email"] and (exam["grade"] or "").strip().lower() == "pass":
            passed[exam["person_email"].strip().lower()].add(exam["exam_code"])
    names = {a["account_id"]: a["name"] for a in rows["accounts"]}
    for contact_id, r in found.items():
        contact = contacts[contact_id]
        assert (r.can_size, r.can_demo) == (flag(contact["can_size"]), flag(contact["can_demo"]))
        assert r.partner_name == names.get(contact["account_id"]) and r.passed_codes == len(passed[r.email])
    assert {r.can_size for r in found.values()} == {-1, 0, 1}


def test_planning_report_counts_master_plans(spark, sf0001, rows):
    found = extracts.account_planning_report(spark, sf0001).collect()
    wanted = {}
    for account in rows["accounts"]:
        master = [p for p in account["plans"] or [] if (p["is_master"] or "").strip().lower() in TRUE]
        if not account["deleted"]:
            wanted |= {p["plan_id"]: sum(x["created_at"] <= p["created_at"] for x in master) for p in master}
    shown = {r.plan_id: r.running_plans for r in found if r.plan_id}
    leaves = {r.territory_id for r in found}
    placed = {p["plan_id"] for a in rows["accounts"] if a["territory_id"] in leaves for p in a["plans"] or []}
    assert shown == {plan: n for plan, n in wanted.items() if plan in placed} and max(shown.values()) > 1
    assert any(r.account_id is None for r in found)


def test_splits_name_their_ultimate_parent(spark, sf0001, rows):
    accounts = {a["account_id"]: a for a in rows["accounts"]}
    short = {a[:15]: a for a in sorted(accounts, reverse=True)}
    customer = {d["deal_id"]: d["account_id"] for d in rows["deals"]}
    for r in extracts.territory_analysis_extract(spark, sf0001).collect():
        account = accounts.get(customer[r.deal_id])
        key = account and (account["parent_key"] if (account["parent_key"] or "").strip() else account["account_id"][:15])
        parent = short.get(key)
        assert (r.parent_account_key, r.parent_account_id) == (key, parent)
        assert r.parent_account_name == (accounts[parent]["name"] if parent else None)


def test_families_compare_ids_with_case(spark):
    accounts = spark.createDataFrame(
        [("001aaaaaaaaaaaA111", "Upper", None), ("001aaaaaaaaaaaa111", "Lower", " "), ("001bbbbbbbbbbbb111", "Child", "001aaaaaaaaaaaA")],
        "account_id string, name string, parent_key string",
    )
    won, open_ = "Stage 8 - Closed/Won", "Stage 2 - Qualify"
    deals = spark.createDataFrame(
        [("001bbbbbbbbbbbb111", won, Decimal(5)), ("001aaaaaaaaaaaA111", open_, Decimal(2)), ("001cccccccccccc111", won, None)],
        "account_id string, stage string, amount_usd decimal(20,2)",
    )
    assert sorted(tuple(r) for r in partners.account_families(accounts, deals).collect()) == [
        ("001aaaaaaaaaaaA", "Upper", 2, 2, Decimal("5.00"), Decimal("2.00")),
        ("001aaaaaaaaaaaa", "Lower", 1, 0, Decimal("0.00"), Decimal("0.00")),
        ("001cccccccccccc", None, 0, 1, Decimal("0.00"), Decimal("0.00")),
    ]


def test_sessions_cross_midnight_and_end_after_the_gap(spark):
    at = lambda day, hour, minute: dt.datetime(2023, 1, day, hour, minute)
    events = [
        ("ann", "A", at(1, 23, 40)), ("ann", "B", at(2, 0, 10)), ("ann", "A", at(2, 0, 40)), ("ann", "A", at(2, 1, 11)),
        ("bob", "A", at(1, 1, 0)), ("bob", "A", at(1, 1, 0)), ("", "A", at(1, 1, 0)), (None, "A", at(1, 1, 0)),
    ]
    frame = spark.createDataFrame(events, "login string, tool string, created_at timestamp_ntz")
    assert sorted(tuple(r) for r in usage.usage_sessions(frame).collect()) == [
        ("ann", at(1, 23, 40), at(2, 0, 40), 3, 2), ("ann", at(2, 1, 11), at(2, 1, 11), 1, 1), ("bob", at(1, 1, 0), at(1, 1, 0), 2, 1),
    ]


def test_trend_follows_a_deal_until_its_next_version(spark):
    at = lambda day: dt.datetime(2023, 1, day, 12)
    history = [
        (1, "a", at(2), "Stage 1 - New", "Pipeline", Decimal(100)), (2, "a", at(16), "Stage 4 - Try", "Commit", Decimal(50)),
        (3, "a", at(20), "Stage 8 - Closed/Won", "Closed", Decimal(50)), (4, "b", at(12), "Stage 1 - New", " ", None),
        (5, "b", at(25), "Stage 1 - New", "Pipeline", Decimal(9)),
    ]
    versions = spark.createDataFrame(history, "version_id long, deal_id string, created_at timestamp, stage string, forecast_category string, amount decimal(20,2)")
    deals = spark.createDataFrame([("a", Decimal(200), Decimal(100))], "deal_id string, amount decimal(20,2), amount_usd decimal(20,2)")
    found = changes.open_deals_trend(versions, deals, dt.date(2023, 1, 22), weeks=3).collect()
    day = lambda n: dt.date(2023, 1, n)
    assert sorted(map(tuple, found), key=str) == sorted(
        [(day(8), "Pipeline", 1, Decimal("50.00")), (day(15), "Pipeline", 1, Decimal("50.00")), (day(15), None, 1, Decimal("0.00")), (day(22), None, 1, Decimal("0.00"))],
        key=str,
    )


def test_a_shared_user_id_goes_to_the_greatest_employee_id(spark):
    plan = spark.createDataFrame([("11", " u1", 1), ("12", "u1 ", 2), ("10", "u1", 3), ("13", " ", 4), ("14", None, 5)], "employee_id string, user_id string, quota int")
    assert [tuple(r) for r in coverage.one_per_user(plan, "quota").collect()] == [("u1", 2)]
