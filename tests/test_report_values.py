"""Access, geography and attainment reports against plain Python over the same rows."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from quotaflow.plans import extracts, jobs, organization, pipeline
from quotaflow.plans.common import STANDARD_AS_OF

WON = ("closed/won", "credit")
LOST = ("closed/lost", "disqualified", "no decision", "low capacity")


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    class Tables(dict):
        def __missing__(self, name):
            self[name] = [row.asDict(recursive=True) for row in spark.read.parquet(f"{sf0001}/{name}.parquet").collect()]
            return self[name]

    return Tables()


@pytest.fixture(scope="module")
def active(rows):
    """The active employees of the plan, by trimmed id; the last row of an employee counts."""
    latest = {p["employee_id"].strip(): p for p in rows["employee_plan"]}
    return {k: p for k, p in latest.items() if not (p["termination_date"] or "").strip()}


@pytest.fixture(scope="module")
def deals(rows):
    return {d["deal_id"]: d for d in rows["deals"]}


def user(person):
    return (person["user_id"] or "").strip() or None


def outcome(stage):
    stage = (stage or "").strip().lower()
    if stage.endswith(WON + LOST):
        return "Won" if stage.endswith(WON) else "Lost"
    return "Open" if stage[6:7] in tuple("01234567") else None


def inside_nodes(rows):
    """Territories whose newest valid row has the role type of inside sales."""
    newest = {}
    levels = ("hierarchy", "theater", "area", "region", "district", "territory", "super-region")
    for row in sorted(rows["territory_export"], key=lambda r: r["ordinal"]):
        if (row["territory_id"] or "").strip() and (row["level"] or "").strip().lower() in levels:
            newest[row["territory_id"]] = row["role_type"]
    return {node for node, role in newest.items() if (role or "").strip().lower() == "inside"}


def test_inside_sales_moves_under_the_other_tree(spark, sf0001, rows, deals):
    inside = inside_nodes(rows)
    moved = {r.deal_id: r for r in extracts.territory_remap(spark, sf0001).collect()}
    assert moved.keys() == deals.keys()
    for deal_id, r in moved.items():
        territory = deals[deal_id]["territory_id"]
        assert r.is_inside_sales == (territory in inside)
        assert r.remapped_territory_id == ("IS" + territory[2:] if r.is_inside_sales else territory)
        assert r.remapped_district_id == (territory and r.remapped_territory_id[:18])
    credit = Counter((r.split_id, r.credit_type, r.percent, r.amount_usd) for r in pipeline.overlay_credit(spark, sf0001).filter("deal_id is not null").collect())
    places = {s["split_id"]: deals[s["deal_id"]]["territory_id"] for s in rows["splits"] if s["deal_id"] in deals}
    found = extracts.inside_sales_extract(spark, sf0001).collect()
    assert Counter((r.split_id, r.credit_type, r.percent, r.amount_usd) for r in found) == Counter(
        {key: n for key, n in credit.items() if places[key[0]] in inside}
    )
    assert found and all(r.remapped_territory_id == "IS" + r.deal_territory_id[2:] for r in found)


def test_geo_extract_follows_the_sellers_profile(spark, sf0001, rows, deals):
    quarter = {c["date"]: (c["fiscal_year"], c["fiscal_quarter"], c["fiscal_month"]) for c in rows["fiscal_calendar"]}
    now = quarter[STANDARD_AS_OF]
    owners = {}
    for person in sorted({p["employee_id"].strip(): p for p in rows["employee_plan"]}.values(), key=lambda p: p["employee_id"].strip()):
        if user(person):
            listed = [item.strip() for item in (person["m1_territory_ids"] or "").split(",") if item.strip()]
            owners[user(person)] = listed[0] if listed else None
    state = lambda own, current: "Closed" if own < current else "Current" if own == current else "Open"
    found = extracts.geo_deal_extract(spark, sf0001).collect()
    assert Counter(r.split_id for r in found) == Counter(r.split_id for r in pipeline.deal_splits(spark, sf0001).collect())
    for r in found:
        deal = deals[r.deal_id]
        year, number, _ = quarter[deal["close_date"]]
        assert r.profile_territory_id == owners.get(r.owner_id)
        assert (r.fiscal_year, r.fiscal_quarter, r.outcome) == (year, number, outcome(deal["stage"]))
        assert (r.quarter_state, r.year_state) == (state((year, number), now[:2]), state(year, now[0]))
        assert r.competitor == ((deal["competitor"] or "").strip() or "Unknown")


def test_attainment_sets_bookings_against_the_quota_of_the_period(spark, sf0001, rows, active, deals):
    quarter = {c["date"]: (c["fiscal_year"], c["fiscal_quarter"]) for c in rows["fiscal_calendar"]}
    year, number = quarter[STANDARD_AS_OF]
    sums = defaultdict(lambda: defaultdict(Decimal))
    for split in pipeline.deal_splits(spark, sf0001).collect():
        deal, amount = deals[split.deal_id], split.amount_usd or Decimal(0)
        if split.owner_id is None:
            continue
        own = sums[split.owner_id]
        own["open_usd"] += amount if outcome(deal["stage"]) == "Open" else 0
        if outcome(deal["stage"]) == "Won" and deal["close_date"] <= STANDARD_AS_OF and quarter[deal["close_date"]][0] == year:
            own["booked_ytd_usd"] += amount
            own["booked_qtd_usd"] += amount if quarter[deal["close_date"]][1] == number else 0
    sellers = {user(p): (k, p) for k, p in sorted(active.items()) if user(p)}
    found = {r.owner_id: r for r in extracts.open_deals_attainment_extract(spark, sf0001).collect()}
    assert found.keys() == sums.keys()
    for owner, r in found.items():
        assert {k: r[k] for k in ("open_usd", "booked_qtd_usd", "booked_ytd_usd")} == {k: sums[owner][k] for k in ("open_usd", "booked_qtd_usd", "booked_ytd_usd")}
        employee, plan = sellers.get(owner, (None, None))
        quota = plan and plan[f"m1_q{number}"]
        assert (r.employee_id and r.employee_id.strip(), r.quarter_quota) == (employee, quota)
        rate = (r.booked_qtd_usd / quota).quantize(Decimal("0.0001"), ROUND_HALF_UP) if quota else None
        assert r.qtd_attainment == rate


def test_subdivisions_open_their_districts_up_the_chain(spark, sf0001, rows, active):
    held, districts = defaultdict(set), defaultdict(set)
    keys = {user(p): int(k) for k, p in active.items() if user(p) and k.isdigit()}
    for deal in rows["deals"]:
        division = (deal["sub_division"] or "").strip()
        if division:
            for person in (deal["owner_id"], (deal["se_owner_id"] or "").strip()):
                if person in keys:
                    held[keys[person]].add(division)
            if deal["territory_id"]:
                districts[division].add(deal["territory_id"][:18])
    manager = {r["employee_id"]: r["manager_id"] for r in rows["org_roster"]}
    below = defaultdict(set)
    for person, divisions in held.items():
        above = manager.get(person)
        while above is not None:
            below[above] |= divisions
            above = manager.get(above)
    wanted = set()
    for person in keys.values():
        for division in held[person] | below[person]:
            via = "own" if division in held[person] else "subordinate"
            wanted |= {(person, division, district, via) for district in districts[division]}
    found = extracts.subdivision_access(spark, sf0001).collect()
    assert Counter((int(r.employee_id), r.sub_division, r.district_id, r.via) for r in found) == Counter(wanted)
    assert {r.via for r in found} == {"own", "subordinate"}


def test_se_managers_get_copies_of_their_reports_districts(spark, sf0001, rows):
    own = {(r.user_id, r.district_id) for r in organization.district_access(spark, sf0001).collect()}
    latest = {p["employee_id"].strip(): p for p in rows["employee_plan"]}
    copies = set()
    for person in latest.values():
        manager = latest.get((person["manager_id"] or "").strip())
        if manager and user(manager) and user(person) and (manager["sales_group"] or "").strip().lower() == "se management":
            copies |= {(user(manager), district) for who, district in own if who == user(person)}
    found = organization.delegate_access(spark, sf0001).collect()
    assert Counter(map(tuple, found)) == Counter({(*pair, 1) for pair in own} | {(*pair, 99) for pair in copies - own})


def test_crosswalk_takes_the_most_frequent_names(spark, sf0001, rows):
    counts = defaultdict(Counter)
    text = lambda value: value and value.strip()
    for deal in rows["deals"]:
        if deal["territory_id"] is not None:
            counts[deal["territory_id"]][text(deal["theater"]), text(deal["division"]), text(deal["sub_division"])] += 1
    for r in extracts.territory_crosswalk(spark, sf0001).collect():
        names = (r.crm_theater, r.crm_division, r.crm_sub_division)
        seen = counts[r.territory_id]
        assert names == (None, None, None) if not seen else seen[names] == max(seen.values())


def test_team_report_counts_recent_tool_use(spark, sf0001, rows):
    since = STANDARD_AS_OF - dt.timedelta(days=90)
    events = {}
    for e in rows["tool_usage"]:
        for form in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%m/%d/%Y %H:%M:%S", "%Y%m%d"):
            try:
                day = dt.datetime.strptime((e["created_at"] or "").strip(), form).date()
            except ValueError:
                continue
            if e["login"] and since <= day <= STANDARD_AS_OF:
                events[e["event_id"]] = (e["login"].strip().lower().removesuffix(".portal"), e["tool"], day)
    counts, tools, days = Counter(), defaultdict(set), defaultdict(set)
    for login, tool, day in events.values():
        counts[login] += 1
        tools[login].add(tool)
        days[login].add(day)
    emails = {r["employee_id"]: (r["email"] or "").strip().lower() for r in rows["org_roster"]}
    found = extracts.team_activity_report(spark, sf0001).collect()
    assert {r.employee_id for r in found} == set(emails)
    for r in found:
        email = emails[r.employee_id]
        assert (r.events, r.tools_used, r.active_days) == (counts[email], len(tools[email]), len(days[email]))
    assert sum(r.events for r in found) > 0


def test_territory_report_counts_quarters_from_today(spark, sf0001, rows, tmp_path):
    quarter = {c["date"]: 4 * c["fiscal_year"] + c["fiscal_quarter"] for c in rows["fiscal_calendar"]}
    found = jobs.territory_quota_report(spark, sf0001, store=str(tmp_path)).collect()
    columns = ("territory_id", "fiscal_year", "fiscal_quarter", "own_quota", "district_quota", "region_quota")
    quotas = organization.quota_ancestors(spark, sf0001).select(*columns).collect()
    assert Counter(tuple(r[c] for c in columns) for r in found) == Counter(map(tuple, quotas))
    names = {(r.territory_id, r.fiscal_year): r for r in organization.territory_flatten(spark, sf0001).collect()}
    for r in found:
        assert r.quarter_offset == 4 * r.fiscal_year + r.fiscal_quarter - quarter[STANDARD_AS_OF]
        node = names.get((r.territory_id, r.fiscal_year))
        assert (r.level, r.district_name) == ((node.level, node.district_name) if node else (r.level, None))


def test_coverage_report_names_roles_and_territories(spark, sf0001, rows, active, tmp_path):
    known = jobs.coverage_refresh(spark, sf0001, store=str(tmp_path)).filter("is_known").collect()
    found = jobs.coverage_report(spark, sf0001).collect()
    place = ("employee_id", "measure", "position", "territory_id")
    assert Counter(tuple(r[c] for c in place) for r in found) == Counter(tuple(r[c] for c in place) for r in known)
    roles = {r["employee_id"]: r["role"] for r in rows["org_roster"]}
    newest = {}
    for r in sorted(organization.territory_flatten(spark, sf0001).collect(), key=lambda r: r.fiscal_year):
        newest[r.territory_id] = r.level, r.territory_name
    for r in found:
        group = (active[r.employee_id]["sales_group"] or "").strip() or None
        assert r.role == (roles.get(int(r.employee_id)) or group)
        assert (r.level, r.territory_name) == newest[r.territory_id]
