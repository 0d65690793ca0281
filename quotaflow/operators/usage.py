"""Tool-usage log: cleaning and per-user summaries.

The log is the largest table and one service login can hold a large share of
it, so every summary aggregates before it joins and never windows over a
login.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import as_date, minute_boundaries, parse_mixed_timestamp
from quotaflow.functions.text import first_letter_upper, normalize_login, norm_email
from quotaflow.operators.fiscal import fy_label

USAGE_COLUMNS = ("event_id", "tool", "login", "company_type", "action", "created_at", "deleted_at")


def parse_usage(raw: DataFrame) -> DataFrame:
    """Rows with ``_created``/``_deleted`` parsed.

    The times pass through ``inline``, so that a later filter reads them
    instead of parsing anew.
    """
    times = F.struct(parse_mixed_timestamp("created_at").alias("_created"), parse_mixed_timestamp("deleted_at").alias("_deleted"))
    return raw.select(*USAGE_COLUMNS, F.inline(F.array(times)))


def one_per_event(rows: DataFrame) -> DataFrame:
    """Drop re-delivered copies, which are equal in all columns.

    The rows are shuffled by event id, which spreads evenly. Filter by time
    first where a query needs few of them; parse times afterwards where it needs all.
    """
    return rows.dropDuplicates(["event_id"])


def clean_events(parsed: DataFrame) -> DataFrame:
    """Rows whose creation time parses, with normalised login and company type."""
    return parsed.filter(F.col("_created").isNotNull()).select(
        "event_id", "tool",
        normalize_login("login").alias("login"),
        first_letter_upper("company_type").alias("company_type"),
        "action",
        F.col("_created").alias("created_at"),
        F.col("_deleted").alias("deleted_at"),
    )


def sorted_log(parsed: DataFrame, clean: str, quarantine: str) -> DataFrame:
    """All rows of the log, each with the ``table`` it belongs to.

    Clean events have the columns of ``clean_events``; a row whose creation
    time does not parse keeps its id and has its raw text in ``raw``.
    """
    good = F.col("_created").isNotNull()
    event = {
        "tool": F.col("tool"), "login": normalize_login("login"), "company_type": first_letter_upper("company_type"),
        "action": F.col("action"), "created_at": F.col("_created"), "deleted_at": F.col("_deleted"),
    }
    return parsed.select(
        F.when(good, clean).otherwise(quarantine).alias("table"), "event_id",
        *[F.when(good, value).alias(name) for name, value in event.items()],
        F.when(~good, F.struct(*USAGE_COLUMNS[1:])).alias("raw"),
    )


# Events further apart than this belong to different sessions.
SESSION_GAP = "30 minutes"


def usage_sessions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Per login, its working sessions: events that follow each other within ``gap``.

    Events are first joined to stretches within one day and then these to
    sessions, so that no ordered window spans all events of a busy login.
    """
    def numbered(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(start)
        apart = F.col(start) > F.lag(end).over(order) + F.expr(f"interval {gap}")
        return rows.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("_n", F.sum("_apart").over(order))

    named = events.filter(F.col("login") != "").select("login", "tool", "created_at", F.to_date("created_at").alias("_day"))
    stretches = numbered(named, ["login", "_day"], "created_at", "created_at").groupBy("login", "_day", "_n").agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"),
        F.count("*").alias("events"), F.collect_set("tool").alias("tools"),
    )
    return numbered(stretches.drop("_n"), ["login"], "started_at", "ended_at").groupBy("login", "_n").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("tools")))).cast("bigint").alias("tools"),
    ).drop("_n")


def first_use(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (login, tool): first use date, its fiscal cohort ('FY24 Q2') and event count."""
    g = events.filter(F.col("login").isNotNull()).groupBy("login", "tool").agg(
        F.min(F.to_date("created_at")).alias("first_date"),
        F.count(F.lit(1)).alias("event_count"),
    )
    cal = calendar.select(F.col("date").alias("_d"), "fiscal_year", "fiscal_quarter")
    j = g.join(cal, g["first_date"] == cal["_d"], "left")
    cohort = F.when(
        F.col("fiscal_year").isNotNull(),
        F.concat(fy_label(F.col("fiscal_year")), F.lit(" Q"), F.col("fiscal_quarter").cast("string")),
    )
    return j.select("login", "tool", "first_date", cohort.alias("cohort"), "event_count")


def usage_summary(events: DataFrame) -> DataFrame:
    """Per (login, action): last use and count, with the user's total session minutes.

    Session minutes sum, over events closed after they opened, the minute
    boundaries crossed. They are summed per (login, action) first and then
    spread over the user's few action rows with a window.
    """
    e = events.filter(F.col("login").isNotNull())
    minutes = F.when(
        F.col("deleted_at") > F.col("created_at"), minute_boundaries("created_at", "deleted_at")
    ).otherwise(F.lit(0))
    g = e.groupBy("login", "action").agg(
        F.max("created_at").alias("last_used"),
        F.count(F.lit(1)).alias("action_count"),
        F.sum(minutes).alias("_minutes"),
    )
    w = Window.partitionBy("login")
    return g.select(
        "login", "action", "last_used", "action_count",
        F.sum("_minutes").over(w).cast("bigint").alias("session_minutes"),
    )


def daily_usage(events: DataFrame) -> DataFrame:
    """Per calendar day, tool and action: distinct events and distinct users."""
    return events.groupBy(F.to_date("created_at").alias("day"), "tool", "action").agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("login").alias("users"),
    )


def trailing_counts(
    events: DataFrame, key_col, date_col, as_of: _dt.date | str, days: int = 90, distinct_col: str | None = None
) -> DataFrame:
    """Per key, events dated from ``as_of`` minus ``days`` through ``as_of``, both included."""
    d = as_date(as_of)
    e = events.filter(date_col.between(F.date_sub(d, days), d) & key_col.isNotNull())
    agg = F.count_distinct(distinct_col) if distinct_col else F.count(F.lit(1))
    return e.groupBy(key_col.alias("_key")).agg(agg.alias("n"))


def trailing_activity(
    roster: DataFrame, events: DataFrame, exams: DataFrame, as_of: _dt.date | str, days: int = 90
) -> DataFrame:
    """Per roster employee: tool events and exam attempts in the trailing window.

    ``events`` may still hold re-delivered copies: the window is applied first,
    and only its events are shuffled by id. Each source is counted per e-mail
    before the join to the roster, so a hot login costs one partial aggregate,
    not a skewed join. Counts are NULL when there are none.
    """
    window = F.to_date("created_at").between(F.date_sub(as_date(as_of), days), as_date(as_of))
    recent = one_per_event(events.filter(window))
    tools = trailing_counts(recent, F.col("login"), F.to_date("created_at"), as_of, days)
    tests = trailing_counts(exams, norm_email("person_email"), F.col("exam_date"), as_of, days, "event_id")
    r = roster.select("employee_id", norm_email("email").alias("_email"))
    t = tools.select(F.col("_key").alias("_tk"), F.col("n").alias("tool_events"))
    x = tests.select(F.col("_key").alias("_xk"), F.col("n").alias("exam_attempts"))
    j = r.join(t, r["_email"] == t["_tk"], "left").join(x, r["_email"] == x["_xk"], "left")
    return j.select("employee_id", "tool_events", "exam_attempts")
