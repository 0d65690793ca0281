"""Partner operators: contact matching, attribution, repeat
business, quote counts and scorecards.

Per-partner and per-account groups may be very uneven (one account can hold a
large share of deals), so these are aggregations with map-side partial
results; the only join-back is on an aggregated key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.numbers import mean_money, prorate, sum_money
from quotaflow.functions.stages import stage_outcome
from quotaflow.functions.text import norm_email, normalize_login, not_true, text_is_true


def newest_live_contacts(contacts: DataFrame) -> DataFrame:
    """One contact per normalised e-mail: the newest by creation time among
    those not deleted (contact id breaks ties). Columns: ``email_key`` plus the
    contact's ``contact_id``, ``name``, ``email`` and ``account_id``.

    A max_by aggregate, so a shared e-mail with many records combines
    map-side instead of sorting its rows in one task.
    """
    live = contacts.filter(F.col("email").isNotNull() & not_true("deleted"))
    return live.groupBy(norm_email("email").alias("email_key")).agg(
        F.max_by(
            F.struct("contact_id", "name", "email", "account_id"), F.struct("created_at", "contact_id")
        ).alias("c")
    ).select("email_key", "c.*")


def contact_resolve(
    events: DataFrame,
    contacts: DataFrame,
    email_col: str = "login",
    accounts: DataFrame | None = None,
    login_suffix: str | None = None,
) -> DataFrame:
    """Attach to each activity row the newest live contact with its e-mail, and
    that contact's partner account.

    The activity e-mail is trimmed and lower-cased; a trailing
    ``login_suffix`` (a portal marker on some logins) is removed first. Rows
    without a matching contact keep NULL contact columns. With ``accounts``
    the partner's name and type come along (``partner_name``,
    ``partner_type``). Every activity row is kept exactly once, since the
    contact side has one row per e-mail.
    """
    key = normalize_login(email_col, login_suffix) if login_suffix else norm_email(email_col)
    c = newest_live_contacts(contacts).select(
        "email_key",
        F.col("contact_id"), F.col("name").alias("contact_name"),
        F.col("email").alias("contact_email"), F.col("account_id").alias("partner_id"),
    )
    out = events.withColumn("_ekey", key).join(c, F.col("_ekey") == c["email_key"], "left").drop("_ekey", "email_key")
    if accounts is not None:
        a = accounts.select(
            F.col("account_id").alias("_acc"), F.col("name").alias("partner_name"), F.col("type").alias("partner_type")
        )
        out = out.join(a, out["partner_id"] == a["_acc"], "left").drop("_acc")
    return out


def partner_attribution(deal_partner: Column | str, contact_partner: Column | str) -> Column:
    """The deal's partner when the deal names one, else the contact's employer."""
    dp = F.col(deal_partner) if isinstance(deal_partner, str) else deal_partner
    cp = F.col(contact_partner) if isinstance(contact_partner, str) else contact_partner
    return F.coalesce(dp, cp)


def distributor_parent(deals: DataFrame, parents: DataFrame) -> DataFrame:
    """Add ``parent_distributor`` and ``parent_distributor_theater`` to deals.

    ``parents`` maps a distributor account id to a parent name and theater. A
    deal with a distributor outside the mapping gets 'Other' for both; a deal
    without a distributor gets NULL.
    """
    p = parents.select(
        F.col("distributor_id").alias("_dist"), F.col("parent_name").alias("_pn"), F.col("theater").alias("_pt")
    )
    j = deals.join(p, deals["distributor_id"] == p["_dist"], "left")
    has = F.col("distributor_id").isNotNull()
    mapped = F.col("_dist").isNotNull()
    return j.withColumn(
        "parent_distributor", F.when(has & mapped, F.col("_pn")).when(has, F.lit("Other"))
    ).withColumn(
        "parent_distributor_theater", F.when(has & mapped, F.col("_pt")).when(has, F.lit("Other"))
    ).drop("_dist", "_pn", "_pt")


def quote_counts(quotes: DataFrame) -> DataFrame:
    """Per deal: quotes created and quotes created by a partner (community quotes)."""
    return quotes.filter(F.col("deal_id").isNotNull()).groupBy("deal_id").agg(
        F.count("quote_id").alias("quotes_created"),
        F.count(F.when(text_is_true("partner_created"), F.lit(1))).alias("partner_quotes_created"),
    )


def contact_deals(contacts: DataFrame, deals: DataFrame) -> DataFrame:
    """Partner contacts full-joined to deals over the contacts' lists of deal ids.

    One row per deal and contact that lists it; deals that nobody lists and
    contacts without any of the deals have a row of their own. ``counts_deal``
    is true in one row of each deal, so that its amount can be counted once.
    """
    pairs = contacts.select("contact_id", F.explode(F.array_distinct("deal_ids")).alias("deal_id"))
    order = Window.partitionBy("deal_id").orderBy("contact_id")
    listed = deals.join(pairs, "deal_id", "left").withColumn("counts_deal", F.row_number().over(order) == 1)
    # Deals without a contact have a key each instead of a common NULL, which one task would get.
    key = F.coalesce("contact_id", F.concat(F.lit("none "), "deal_id"))
    people = contacts.drop("deal_ids")
    joined = listed.withColumn("_key", key).drop("contact_id").join(people, F.col("_key") == people["contact_id"], "full")
    return joined.drop("_key").withColumn("counts_deal", F.coalesce("counts_deal", F.lit(False)))


def account_quotes(accounts: DataFrame) -> DataFrame:
    """The quotes nested in accounts: quote_id, deal_id, is_primary, partner_created, net_amount, net_amount_usd."""
    return accounts.select(F.inline("quotes"))


def quote_lines(accounts: DataFrame) -> DataFrame:
    """Lines of the quotes nested in accounts, in USD at their quote's rate, marked when a partner made the quote."""
    lines = accounts.select(F.inline("quote_lines"))
    return lines.join(account_quotes(accounts), "quote_id").select(
        "quote_id", "deal_id", "product_id", "quantity", "partner_created",
        prorate("net_total", "net_amount_usd", "net_amount").alias("quote_line_usd"),
    )


def repeat_business(deals: DataFrame) -> DataFrame:
    """Per partner and customer account: positive deals, repeat flag and second close date.

    ``second_date`` is the second close date in ascending order (ties by
    deal_id), or the only one. ``single_deal_partner`` marks partners with
    exactly one such deal overall. The second-smallest value comes from a
    second aggregation over rows after the first, not from sorting a group.
    """
    d = deals.filter(
        F.col("partner_id").isNotNull() & F.col("account_id").isNotNull()
        & (F.col("amount_usd") > 0) & F.col("close_date").isNotNull()
    ).select("partner_id", "account_id", F.struct("close_date", "deal_id").alias("k"))
    keys = ["partner_id", "account_id"]
    first = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("deal_count"), F.min("k").alias("first_k"))
    rest = d.join(first.select(*keys, "first_k"), keys).filter(F.col("k") > F.col("first_k"))
    second = rest.groupBy(*keys).agg(F.min("k").alias("second_k"))
    per_partner = first.groupBy("partner_id").agg(F.sum("deal_count").alias("_pdeals"))
    out = first.join(second, keys, "left").join(per_partner, "partner_id")
    return out.select(
        "partner_id", "account_id", "deal_count",
        (F.col("deal_count") >= 2).alias("is_repeat"),
        F.coalesce(F.col("second_k.close_date"), F.col("first_k.close_date")).alias("second_date"),
        (F.col("_pdeals") == 1).alias("single_deal_partner"),
    )


def account_families(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Accounts and deals per ultimate parent: its key and name, counts, and won and open amounts.

    An account's family key is its ``parent_key``, or the first 15 characters of
    its own id; both compare with case. Deals are summed per account before
    they meet the accounts, so a customer with very many deals is one row there.
    """
    outcome = stage_outcome("stage")
    per_account = deals.groupBy("account_id").agg(
        F.count("*").alias("deal_count"),
        sum_money(F.when(outcome == "Won", F.col("amount_usd"))).alias("won_usd"),
        sum_money(F.when(outcome == "Open", F.col("amount_usd"))).alias("open_usd"),
    )
    keys = accounts.select("account_id", family_key().alias("family_key"), F.lit(1).alias("account_count"))
    joined = keys.join(per_account, "account_id", "full")
    families = joined.groupBy(F.coalesce("family_key", short_id("account_id")).alias("family_key")).agg(
        F.count("account_count").alias("account_count"), F.coalesce(F.sum("deal_count"), F.lit(0)).alias("deal_count"),
        sum_money("won_usd").alias("won_usd"), sum_money("open_usd").alias("open_usd"),
    )
    names = family_heads(accounts).select("family_key", F.col("parent_account_name").alias("family_name"))
    return families.join(names, "family_key", "left").select(
        "family_key", "family_name", "account_count", "deal_count", "won_usd", "open_usd"
    )


SHORT_ID_LENGTH = 15


def short_id(account_id: Column | str) -> Column:
    """The part of a record id that is unique when compared with case."""
    return F.substring(account_id, 1, SHORT_ID_LENGTH)


def family_key() -> Column:
    """The short id of an account's ultimate parent, which is itself when none is given."""
    return F.when(F.trim("parent_key") != "", F.col("parent_key")).otherwise(short_id("account_id"))


def family_heads(accounts: DataFrame) -> DataFrame:
    """The account that each short id names: family_key, parent_account_id, parent_account_name."""
    return accounts.groupBy(short_id("account_id").alias("family_key")).agg(
        F.min("account_id").alias("parent_account_id"), F.min_by("name", "account_id").alias("parent_account_name")
    )


def partner_scorecard(deals: DataFrame) -> DataFrame:
    """Per partner: deal count, mean size, open / won / lost totals, win rate, days to win.

    Win rate is 100 x won / (won + lost), NULL when nothing closed.
    """
    outcome = stage_outcome("stage")
    usd = F.col("amount_usd")
    days = F.datediff(F.col("close_date"), F.to_date("created_at"))
    g = deals.filter(F.col("partner_id").isNotNull()).groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("deal_count"),
        F.sum(usd).alias("_usd"), F.count(usd).alias("_sized"),
        sum_money(F.when(outcome == "Open", usd)).alias("open_usd"),
        sum_money(F.when(outcome == "Won", usd)).alias("won_usd"),
        sum_money(F.when(outcome == "Lost", usd)).alias("lost_usd"),
        F.count(F.when(outcome == "Won", F.lit(1))).alias("won_count"),
        F.count(F.when(outcome == "Lost", F.lit(1))).alias("lost_count"),
        F.sum(F.when(outcome == "Won", days)).alias("_days"), F.count(F.when(outcome == "Won", days)).alias("_timed"),
    )
    closed = F.col("won_count") + F.col("lost_count")
    rate = F.when(closed > 0, F.round(F.col("won_count").cast("decimal(20,0)") * 100 / closed.cast("decimal(20,0)"), 2))
    return g.select(
        "partner_id", "deal_count",
        mean_money("_usd", "_sized").alias("mean_usd"),
        "open_usd", "won_usd", "lost_usd", "won_count", "lost_count",
        rate.cast("decimal(5,2)").alias("win_rate"),
        mean_money("_days", "_timed").cast("decimal(10,2)").alias("mean_days_to_win"),
    )
