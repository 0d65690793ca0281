"""Deals, splits and crediting.

A deal (opportunity) is credited to sellers through splits. The fact grain is
one revenue split of an in-scope deal. Splits join deals on ``deal_id`` (a
shuffle join on both sides; deal ids are unique, so no key is hot there).
Per-deal labels are plain column expressions and add no shuffle.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import as_date
from quotaflow.functions.numbers import MONEY, prorate, share_of, sum_money, zero_money
from quotaflow.functions.stages import stage_band, stage_number, stage_outcome
from quotaflow.functions.text import blank_to_null, norm_label, not_true, split_items, text_is_true


@dataclass(frozen=True)
class DealScope:
    """Which deals count as bookings and pipeline.

    Record types to keep, the transaction type and theater that mark renewals,
    and the inclusive close-date range.
    """

    record_types: tuple[str, ...] = ("Standard", "Partner Registration")
    renewal_transaction: str = "Renewals"
    renewal_theater: str = "Renewals"
    close_from: _dt.date = _dt.date(2021, 2, 1)
    close_to: _dt.date = _dt.date(2024, 2, 4)

    def condition(self) -> Column:
        tx = F.trim("transaction_type")
        th = F.trim("theater")
        return (
            F.trim("record_type").isin(*self.record_types)
            & (tx.isNull() | (tx != self.renewal_transaction))
            & th.isNotNull()
            & (th != self.renewal_theater)
            & F.col("close_date").between(F.lit(self.close_from), F.lit(self.close_to))
        )


DEFAULT_SCOPE = DealScope()


def in_scope_deals(deals: DataFrame, scope: DealScope = DEFAULT_SCOPE) -> DataFrame:
    return deals.filter(scope.condition())


def split_type_is(kind: str) -> Column:
    return norm_label("split_type") == kind.lower()


def live_splits(splits: DataFrame, kind: str) -> DataFrame:
    """Splits of one type (trimmed, case ignored) that are not deleted."""
    return splits.filter(split_type_is(kind) & not_true("deleted"))


def split_facts(
    deals: DataFrame,
    splits: DataFrame,
    scope: DealScope = DEFAULT_SCOPE,
    deal_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Kept revenue splits with their effective territory and USD share.

    A kept split is a non-deleted Revenue split of an in-scope deal. Its
    territory is the trimmed override when set, else its own. ``amount_usd`` is
    the deal's USD amount times percent / 100, rounded to cents. Extra deal
    columns listed in ``deal_cols`` come along, prefixed ``deal_``.
    """
    d = in_scope_deals(deals, scope).select(
        F.col("deal_id").alias("_did"),
        F.col("amount_usd").alias("_deal_usd"),
        *[F.col(c).alias(f"deal_{c}") for c in deal_cols],
    )
    s = live_splits(splits, "Revenue")
    j = s.join(d, s["deal_id"] == d["_did"], "inner")
    return j.select(
        "split_id", "deal_id", "owner_id",
        F.coalesce(blank_to_null("override_territory_id"), F.col("territory_id")).alias("territory_id"),
        "percent",
        share_of("_deal_usd", "percent").alias("amount_usd"),
        *[f"deal_{c}" for c in deal_cols],
    )


def deal_splits(deals: DataFrame, splits: DataFrame, scope: DealScope = DEFAULT_SCOPE) -> DataFrame:
    """One row per kept revenue split: split_id, deal_id, owner_id, territory_id, percent, amount_usd."""
    return split_facts(deals, splits, scope)


def split_kind(facts: DataFrame) -> DataFrame:
    """'No split' (deal owner at 100%), 'Origin' (deal owner below 100%) or 'Split'.

    ``facts`` come from ``split_facts(..., deal_cols=("owner_id",))``.
    """
    same = F.coalesce(F.col("owner_id") == F.col("deal_owner_id"), F.lit(False))
    kind = (
        F.when(same & (F.col("percent") == 100), F.lit("No split"))
        .when(same & (F.col("percent") < 100), F.lit("Origin"))
        .otherwise(F.lit("Split"))
    )
    return facts.select("split_id", "deal_id", kind.alias("kind"))


def stage_classify(deals: DataFrame) -> DataFrame:
    """Stage number, outcome (Won / Lost / Open) and open band of each deal."""
    return deals.select(
        "deal_id",
        stage_number("stage").alias("stage_number"),
        stage_outcome("stage").alias("outcome"),
        stage_band("stage").alias("band"),
    )


def stage_amounts(facts: DataFrame) -> DataFrame:
    """Open, early, advanced, commit, booked and lost USD per kept split.

    ``facts`` carry ``deal_stage`` and ``deal_partner_sourced``. Amounts are 0.00
    when they do not apply; the partner variants repeat open and booked for
    partner-sourced deals. Open = early + advanced + commit.
    """
    amt = F.coalesce(F.col("amount_usd"), zero_money())
    outcome = stage_outcome("deal_stage")
    num = stage_number("deal_stage")
    is_open = F.coalesce(outcome == "Open", F.lit(False))
    won = F.coalesce(outcome == "Won", F.lit(False))
    lost = F.coalesce(outcome == "Lost", F.lit(False))
    partner = text_is_true("deal_partner_sourced")

    def when_(cond: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), amt).otherwise(zero_money()).cast(MONEY)

    return facts.select(
        "split_id",
        when_(is_open).alias("open_usd"),
        when_(is_open & num.between(0, 3)).alias("early_usd"),
        when_(is_open & num.between(4, 5)).alias("advanced_usd"),
        when_(is_open & num.between(6, 7)).alias("commit_usd"),
        when_(won).alias("booked_usd"),
        when_(lost).alias("lost_usd"),
        when_(is_open & partner).alias("partner_open_usd"),
        when_(won & partner).alias("partner_booked_usd"),
        won.cast("int").alias("won_flag"),
        lost.cast("int").alias("lost_flag"),
    )


def deal_count_markers(facts: DataFrame) -> DataFrame:
    """Deal-id-or-NULL markers, so counting distinct markers counts a split deal once.

    ``facts`` carry ``deal_stage`` and ``deal_partner_id``.
    """
    outcome = stage_outcome("deal_stage")
    did = F.col("deal_id")
    return facts.select(
        "split_id",
        F.when(outcome == "Won", did).alias("won_marker"),
        F.when(outcome == "Lost", did).alias("lost_marker"),
        F.when(outcome.isin("Won", "Lost"), did).alias("closed_marker"),
        F.when(outcome == "Open", did).alias("open_marker"),
        F.when((outcome == "Won") & F.col("deal_partner_id").isNotNull(), did).alias("partner_won_marker"),
    )


def fractional_counts(facts: DataFrame) -> DataFrame:
    """Won and lost deal counts per seller, weighted by split percent / 100.

    ``facts`` carry ``deal_stage``. Aggregated map-side first, so a seller with
    many splits is no hot spot.
    """
    outcome = stage_outcome("deal_stage")
    share = F.coalesce(F.col("percent"), F.lit(0).cast("decimal(5,2)")) / F.lit(100)

    def weighted(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(outcome == kind, share)), F.lit(0)).cast("decimal(12,4)")

    return (
        facts.filter(F.col("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(weighted("Won").alias("won_count"), weighted("Lost").alias("lost_count"))
    )


# Whole-deal USD size bands: (inclusive upper bound, label), after Debook and Zero.
SIZE_BANDS = ((250_000, "<=250K"), (1_000_000, "<=1M"))
TOP_SIZE_BAND = ">1M"


def size_band(amount: Column | str, bands=SIZE_BANDS, top: str = TOP_SIZE_BAND) -> Column:
    a = F.col(amount) if isinstance(amount, str) else amount
    out = F.when(a.isNull(), F.lit(None)).when(a < 0, F.lit("Debook")).when(a == 0, F.lit("Zero"))
    for bound, label in bands:
        out = out.when(a <= bound, F.lit(label))
    return out.otherwise(F.lit(top))


def deal_size_band(deals: DataFrame) -> DataFrame:
    """Band each deal by its whole-deal USD amount."""
    return deals.select("deal_id", "amount_usd", size_band("amount_usd").alias("size_band"))


# Sales-cycle bands in days: (inclusive upper bound, label) after '<0' and '0'.
CYCLE_BANDS = ((90, "1-90"), (180, "91-180"), (270, "181-270"), (365, "271-365"))


def cycle_columns(prefix: str = "") -> tuple[Column, Column]:
    """Days from a deal's creation to its close and their band; ``prefix`` stands before the deal's columns."""
    days = F.datediff(F.col(f"{prefix}close_date"), F.to_date(f"{prefix}created_at"))
    band = F.when(days.isNull(), F.lit(None)).when(days < 0, F.lit("<0")).when(days == 0, F.lit("0"))
    for bound, label in CYCLE_BANDS:
        band = band.when(days <= bound, F.lit(label))
    return days, band.otherwise(F.lit(">365"))


def sales_cycle(deals: DataFrame) -> DataFrame:
    """Days from creation to close, also for won and lost deals only, and the band."""
    days, band = cycle_columns()
    outcome = stage_outcome("stage")
    return deals.select(
        "deal_id",
        days.alias("cycle_days"),
        F.when(outcome == "Won", days).alias("won_cycle_days"),
        F.when(outcome == "Lost", days).alias("lost_cycle_days"),
        band.alias("cycle_band"),
    )


# Use-case values (lower-cased) and the group each rolls up to; others are 'Other'.
USE_CASE_GROUPS = {
    "backup": "Data Protection",
    "analytics": "Analytics",
    "ai training": "Analytics",
    "database": "Database",
    "virtualization": "Infrastructure",
    "containers": "Infrastructure",
    "file services": "Infrastructure",
}


def use_case_rollup(deals: DataFrame, mapping: dict[str, str] = USE_CASE_GROUPS, other: str = "Other") -> DataFrame:
    """Map a deal's ';' use cases to groups, de-duplicate, sort and rejoin.

    Runs per row with array functions, so it adds no shuffle.
    """
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    items = split_items("use_cases", ";")
    groups = F.array_sort(F.array_distinct(F.transform(
        items, lambda x: F.coalesce(F.try_element_at(m, F.lower(x)), F.lit(other))
    )))
    return (
        deals.select("deal_id", groups.alias("g"))
        .filter(F.size("g") > 0)
        .select("deal_id", F.array_join("g", ";").alias("use_case_groups"), F.size("g").cast("int").alias("group_count"))
    )


def temp_owner_lists(splits: DataFrame) -> DataFrame:
    """(deal_id, temp_owners): a deal's live temp-coverage owners, each once, in
    order of first appearance (ties by split_id)."""
    t = live_splits(splits, "Temp Coverage").filter(F.col("owner_id").isNotNull())
    first = t.groupBy("deal_id", "owner_id").agg(F.min(F.struct("created_at", "split_id")).alias("f"))
    per_deal = first.groupBy("deal_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("f"), F.col("owner_id")))).alias("o")
    )
    return per_deal.select("deal_id", F.transform("o", lambda x: x["owner_id"]).alias("temp_owners"))


def temp_coverage_rollup(splits: DataFrame) -> DataFrame:
    """Per deal, its temp-coverage owners in order of first appearance and their count.

    Each owner appears once, at its earliest split (ties by split_id).
    """
    return temp_owner_lists(splits).select(
        "deal_id",
        F.array_join("temp_owners", ";").alias("owner_ids"),
        F.size("temp_owners").cast("int").alias("owner_count"),
    )


UNCLASSIFIED_FAMILY = "Unclassified"


def family_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per deal and product family, the sum of counted line totals, plus the deal total.

    A line counts when its product is known and its total is not NULL.
    """
    prod = products.select(F.col("product_id").alias("_pid"), "family")
    counted = lines.filter(F.col("total_price").isNotNull()).join(
        prod, lines["product_id"] == prod["_pid"], "inner"
    )
    fam = counted.groupBy("deal_id", "family").agg(F.sum("total_price").alias("family_total"))
    per_deal = fam.groupBy("deal_id").agg(F.sum("family_total").alias("deal_total"))
    return fam.join(per_deal, "deal_id")


def portfolio_breakdown(
    deals: DataFrame, lines: DataFrame, products: DataFrame, scope: DealScope = DEFAULT_SCOPE
) -> DataFrame:
    """Prorate each in-scope deal's USD amount over product families by line totals.

    Deals without counted lines, or whose lines sum to 0, give one
    'Unclassified' row with the whole amount.
    """
    d = in_scope_deals(deals, scope).filter(F.col("amount_usd").isNotNull()).select("deal_id", "amount_usd")
    fams = family_totals(lines, products).filter(F.col("deal_total") != 0)
    j = d.join(fams, "deal_id", "left")
    amt = F.col("amount_usd").cast("decimal(20,2)")
    ft = F.col("family_total").cast("decimal(22,2)")
    tot = F.col("deal_total").cast("decimal(22,2)")
    return j.select(
        "deal_id",
        F.coalesce(F.col("family"), F.lit(UNCLASSIFIED_FAMILY)).alias("family"),
        F.when(F.col("family_total").isNull(), amt)
        .otherwise(prorate(amt, ft, tot)).cast(MONEY).alias("family_usd"),
    )


def line_to_usd(deals: DataFrame, lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert deal lines to USD at the header's implied rate (USD / local).

    A zero header amount gives 0.00; otherwise NULLs propagate. Line columns
    listed in ``keep`` come along.
    """
    d = deals.select(F.col("deal_id").alias("_did"), F.col("amount").alias("_amt"), F.col("amount_usd").alias("_usd"))
    j = lines.join(d, lines["deal_id"] == d["_did"], "inner")
    usd = F.when(F.col("_amt") == 0, zero_money()).otherwise(
        prorate(F.col("total_price"), F.col("_usd"), F.col("_amt"))
    )
    return j.select("line_id", "deal_id", usd.cast(MONEY).alias("line_usd"), *keep)


def overlay_credit(
    deals: DataFrame, splits: DataFrame, scope: DealScope = DEFAULT_SCOPE, deal_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Base revenue credit plus a full-amount row for each overlay split.

    Overlay rows never reduce base rows, so totals across credit types exceed
    the deal amount by design. Extra deal columns listed in ``deal_cols`` come
    along, prefixed ``deal_``.
    """
    d = in_scope_deals(deals, scope).select(
        "deal_id", F.col("amount_usd").alias("_usd"), *[F.col(c).alias(f"deal_{c}") for c in deal_cols]
    )
    overlay = split_type_is("Overlay")
    live = splits.filter((split_type_is("Revenue") | overlay) & not_true("deleted"))
    percent = F.when(overlay, F.lit(100)).otherwise(F.col("percent")).cast("decimal(5,2)")
    amount = F.when(overlay, F.col("_usd").cast(MONEY)).otherwise(share_of("_usd", "percent"))
    return live.join(d, "deal_id").select(
        "split_id", "deal_id", "owner_id", F.when(overlay, "Overlay").otherwise("Base").alias("credit_type"),
        percent.alias("percent"), amount.alias("amount_usd"), *[f"deal_{c}" for c in deal_cols],
    )


def territory_rosters(plan_active: DataFrame, expanded: DataFrame) -> DataFrame:
    """(territory_id, user_id): active employees' CRM user ids by covered territory."""
    users = plan_active.select("employee_id", blank_to_null("user_id").alias("user_id")).filter(
        F.col("user_id").isNotNull()
    )
    return expanded.select("employee_id", "territory_id").join(users, "employee_id").select(
        "territory_id", "user_id"
    ).distinct()


def coverage_alignment(
    deals: DataFrame, splits: DataFrame, rosters: DataFrame, scope: DealScope = DEFAULT_SCOPE
) -> DataFrame:
    """Whether each in-scope deal's SE owner covers the deal's territory.

    'Empty' without SE owner, 'Aligned' when the owner is on the territory's
    roster (exact membership), else 'Not aligned'; for those, ``temp_record``
    is 'Present' when a live temp-coverage split names the SE, else 'Missing'.
    Both lookups are two-key equi-joins, so no territory is a hot key.
    """
    d = in_scope_deals(deals, scope).select("deal_id", "territory_id", blank_to_null("se_owner_id").alias("se"))
    r = rosters.select(F.col("territory_id").alias("_rt"), F.col("user_id").alias("_ru"))
    temp = live_splits(splits, "Temp Coverage").select(
        F.col("deal_id").alias("_tdid"), F.col("owner_id").alias("_towner")
    ).distinct()
    j = d.join(r, (d["territory_id"] == r["_rt"]) & (d["se"] == r["_ru"]), "left").join(
        temp, (d["deal_id"] == temp["_tdid"]) & (d["se"] == temp["_towner"]), "left"
    )
    alignment, temp_record = alignment_status(F.col("se"), F.col("_ru").isNotNull(), F.col("_towner").isNotNull())
    return j.select(
        "deal_id", F.col("se").alias("se_owner_id"), alignment.alias("alignment"), temp_record.alias("temp_record")
    )


def alignment_status(se: Column, on_roster: Column, has_temp: Column) -> tuple[Column, Column]:
    """(alignment, temp_record) from the SE owner, whether the SE is on the
    territory's roster, and whether a live temp-coverage split names the SE."""
    alignment = (
        F.when(se.isNull(), F.lit("Empty"))
        .when(on_roster, F.lit("Aligned"))
        .otherwise(F.lit("Not aligned"))
    )
    temp_record = F.when(
        alignment == "Not aligned", F.when(has_temp, F.lit("Present")).otherwise(F.lit("Missing"))
    )
    return alignment, temp_record


# Deals at or above this USD amount must carry technical detail.
DETAIL_THRESHOLD = 250_000


def detail_columns(prefix: str = "", threshold: int = DETAIL_THRESHOLD) -> tuple[Column, Column]:
    """Whether a deal needs technical detail, and whether it is complete (NULL when not needed), as 1 or 0.

    Required at or above ``threshold`` for open deals in stage 3-7 and for
    closed deals that closed from stage 3 or later. ``prefix`` stands before
    the names of the deal's columns.
    """
    stage = f"{prefix}stage"
    outcome = stage_outcome(stage)
    advanced = ((outcome == "Open") & stage_number(stage).between(3, 7)) | (
        outcome.isin("Won", "Lost") & (stage_number(f"{prefix}stage_before_close") >= 3)
    )
    required = F.coalesce((F.col(f"{prefix}amount_usd") >= threshold) & advanced, F.lit(False))
    complete = (
        blank_to_null(f"{prefix}technical_win_state").isNotNull()
        & blank_to_null(f"{prefix}partner_engagement").isNotNull()
        & F.col(f"{prefix}next_steps_at").isNotNull()
    )
    return required.cast("int"), F.when(required, complete.cast("int"))


def detail_compliance(deals: DataFrame, threshold: int = DETAIL_THRESHOLD) -> DataFrame:
    """Whether each deal needs technical detail, and whether the detail is complete."""
    required, complete = detail_columns(threshold=threshold)
    return deals.select("deal_id", required.alias("detail_required"), complete.alias("detail_complete"))


def deal_event_log(deals: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Create, Close-Won and Close-Loss events dated on or before ``as_of``."""
    d = as_date(as_of)
    outcome = stage_outcome("stage")
    created = F.to_date("created_at")
    events = F.array(
        F.struct(F.lit("Create").alias("event"), created.alias("event_date"), (created <= d).alias("keep")),
        F.struct(F.lit("Close-Won").alias("event"), F.col("close_date").alias("event_date"),
                 ((outcome == "Won") & (F.col("close_date") <= d)).alias("keep")),
        F.struct(F.lit("Close-Loss").alias("event"), F.col("close_date").alias("event_date"),
                 ((outcome == "Lost") & (F.col("close_date") <= d)).alias("keep")),
    )
    return (
        deals.select("deal_id", "amount_usd", F.inline(events))
        .filter(F.coalesce(F.col("keep"), F.lit(False)))
        .select("deal_id", "event", "event_date", "amount_usd")
    )


def forecast_matrix(deals_in_scope: DataFrame, calendar: DataFrame) -> DataFrame:
    """Deal count and USD amount per fiscal month and forecast category."""
    cal = calendar.select(F.col("date").alias("_d"), "fiscal_year", "fiscal_month")
    d = deals_in_scope.filter(F.col("forecast_category").isNotNull())
    j = d.join(cal, d["close_date"] == cal["_d"], "inner")
    return j.groupBy("fiscal_year", "fiscal_month", F.trim("forecast_category").alias("category")).agg(
        F.count(F.lit(1)).alias("deal_count"), sum_money("amount_usd").alias("amount_usd")
    )


def pooled_credit(
    facts: DataFrame, se_rosters: DataFrame, se_quota: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Credit covering SEs with the splits of their territories.

    ``facts`` are kept splits with ``deal_se_owner_id``, ``deal_close_date`` and
    the seller's profile territory ``seller_territory_id``; ``se_rosters`` is
    (territory_id, se_user_id) of covering SEs; ``se_quota`` is (se_user_id,
    fiscal_year, fiscal_quarter, se_quarter_quota).

    A split is temp when the deal's SE owner does not cover the seller's profile
    territory (a split without SE owner is never temp). A non-temp split goes
    in full to every SE covering its own territory (``credited`` true); a temp
    split goes to its SE owner only, uncredited. SE quarters with quota but no
    rows keep a 'No deals' row. Rows are not additive across SEs: one split
    appears once per credited SE.
    """
    f = fiscal_join(facts, calendar)
    se = blank_to_null("deal_se_owner_id")
    pairs = se_rosters.filter(F.col("se_user_id").isNotNull()).distinct()
    home = pairs.select(F.col("territory_id").alias("_ht"), F.col("se_user_id").alias("_hs"))
    j = f.join(home, (F.col("seller_territory_id") == home["_ht"]) & (se == home["_hs"]), "left")
    j = j.withColumn("is_temp", se.isNotNull() & F.col("_hs").isNull()).drop("_ht", "_hs")
    # Temp splits match no territory; keys of their own spread them over all tasks.
    key = F.when(F.col("is_temp") | F.col("territory_id").isNull(), F.concat(F.lit("temp "), F.col("split_id"))).otherwise(F.col("territory_id"))
    covering = pairs.select(F.col("territory_id").alias("_ct"), F.col("se_user_id").alias("_cs"))
    rows = j.join(covering, key == covering["_ct"], "left").select(
        *f.columns, F.when(F.col("is_temp"), se).otherwise(F.col("_cs")).alias("se_user_id"),
        "is_temp", (~F.col("is_temp")).alias("credited"),
    ).filter(F.col("se_user_id").isNotNull())
    rows = rows.withColumn("row_type", F.lit("Split"))
    q = se_quota.select(
        F.col("se_user_id").alias("_qse"), F.col("fiscal_year").alias("_qy"),
        F.col("fiscal_quarter").alias("_qq"), "se_quarter_quota",
    )
    with_q = rows.join(
        q, (rows["se_user_id"] == q["_qse"]) & (rows["fq_year"] == q["_qy"]) & (rows["fq_quarter"] == q["_qq"]), "left"
    ).drop("_qse", "_qy", "_qq")
    seen = rows.select(F.col("se_user_id").alias("_s"), F.col("fq_year").alias("_y"), F.col("fq_quarter").alias("_q")).distinct()
    idle = se_quota.join(
        seen,
        (se_quota["se_user_id"] == seen["_s"]) & (se_quota["fiscal_year"] == seen["_y"]) & (se_quota["fiscal_quarter"] == seen["_q"]),
        "left_anti",
    ).select(
        F.lit("No deals").alias("row_type"), "se_user_id",
        F.col("fiscal_year").alias("fq_year"), F.col("fiscal_quarter").alias("fq_quarter"), "se_quarter_quota",
    )
    return with_q.unionByName(idle, allowMissingColumns=True)


def fiscal_join(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``fq_year``, ``fq_quarter`` and ``fq_month`` of the deal close date."""
    cal = calendar.select(
        F.col("date").alias("_fd"), F.col("fiscal_year").alias("fq_year"),
        F.col("fiscal_quarter").alias("fq_quarter"), F.col("fiscal_month").alias("fq_month"),
    )
    return facts.join(cal, facts["deal_close_date"] == cal["_fd"], "left").drop("_fd")


# Salt buckets that split one ranking group before the final ranking.
RANK_SALT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame, keys: list[str], value_col: str, k: int, id_col: str, buckets: int = RANK_SALT_BUCKETS
) -> DataFrame:
    """Rows ranking in the top ``k`` of their group by ``value_col`` descending,
    ties kept (SQL ``RANK() <= k``), with the rank in column ``rank``.

    A group is first split into ``buckets`` salt buckets by a hash of
    ``id_col`` (deterministic, so a retried task sees the same split); each
    bucket keeps its own top ``k``, and only those candidates are ranked per
    group. Every row of true rank <= k is a candidate in its bucket, and all
    rows ranked above it are candidates too, so the final rank is exact while
    no window sorts a whole hot group. NULL values rank last.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(id_col)), F.lit(buckets)))
    by_bucket = Window.partitionBy(*keys, "_salt").orderBy(F.col(value_col).desc_nulls_last())
    cand = salted.withColumn("_bucket_rank", F.rank().over(by_bucket)).filter(F.col("_bucket_rank") <= k)
    by_group = Window.partitionBy(*keys).orderBy(F.col(value_col).desc_nulls_last())
    ranked = cand.withColumn("rank", F.rank().over(by_group)).filter(F.col("rank") <= k)
    return ranked.drop("_salt", "_bucket_rank")
