"""Employee plans and territory coverage.

Plans list the territories an employee covers as comma-separated text. These
operators split the lists into rows, replace overlay nodes by the core nodes
they stand for, expand above-leaf assignments to every leaf beneath them and
classify roles. Expansion equi-joins a prefix bridge of the tree; a top-level
assignment fans out to every leaf, so nothing here carries a broadcast hint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.text import blank_to_null, is_blank, norm_email, norm_label, split_items
from quotaflow.operators.territory import (
    DISTRICT_ID_LENGTH, LEAF_LEVEL, known_nodes, leaf_bridge,
)

PLAN_MEASURE_LISTS = {"M1": "m1_territory_ids", "M2": "m2_territory_ids"}


def latest_plan_rows(plan: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """One row per trimmed employee_id: the row appearing last in file order.

    ``order_cols`` give file order (``_file``, ``_row`` from
    ``Tables.ordered``); without them the order in which rows arrive is used.
    ``employee_id`` comes back trimmed.
    """
    if order_cols is None:
        if "_row" in plan.columns:
            order_cols = [c for c in ("_file", "_row") if c in plan.columns]
        else:
            plan = plan.withColumn("_row", F.monotonically_increasing_id())
            order_cols = ["_row"]
    data_cols = [c for c in plan.columns if c not in ("_file", "_row", "employee_id")]
    order = F.struct(*order_cols)
    return (
        plan.withColumn("_eid", F.trim("employee_id"))
        .groupBy("_eid")
        .agg(F.max_by(F.struct(*data_cols), order).alias("r"))
        .select(F.col("_eid").alias("employee_id"), "r.*")
    )


def one_per_user(plan: DataFrame, *columns: Column | str) -> DataFrame:
    """``user_id`` (trimmed) and the given columns, for one employee per CRM user id: the greatest employee id."""
    users = plan.select(blank_to_null("user_id").alias("user_id"), "employee_id", F.struct(*columns).alias("_values"))
    return users.filter("user_id is not null").groupBy("user_id").agg(F.max_by("_values", "employee_id").alias("_values")).select("user_id", "_values.*")


def is_active(plan_termination: Column | str = "termination_date") -> Column:
    """An employee is active while the termination date is blank."""
    return is_blank(plan_termination)


def is_real_hire(name: Column | str = "name") -> Column:
    """Placeholder hires have names not starting with a letter, or starting 'SR-'."""
    n = F.trim(F.col(name) if isinstance(name, str) else name)
    return n.rlike(r"^\p{L}") & ~n.startswith("SR-")


def active_plan(plan: DataFrame, drop_placeholders: bool = False) -> DataFrame:
    """Latest plan row per employee, active employees only.

    With ``drop_placeholders`` the placeholder hires are dropped too.
    """
    p = latest_plan_rows(plan).filter(is_active())
    if drop_placeholders:
        p = p.filter(is_real_hire())
    return p


def plan_items(plan: DataFrame, list_col: str) -> DataFrame:
    """(employee_id, position, item) from a comma list: trimmed, blanks dropped,
    positions counting kept items from 1."""
    return plan.select(
        "employee_id",
        F.posexplode(split_items(list_col, ",")).alias("pos0", "item"),
    ).select("employee_id", (F.col("pos0") + 1).alias("position"), "item")


def overlay_resolve(items: DataFrame, overlay_map: DataFrame) -> DataFrame:
    """Replace overlay nodes by the core nodes they map to.

    ``items`` has ``employee_id``, ``position`` and ``item``. An item equal to
    an overlay node gives one row per distinct core node; other items stay.
    Returns ``listed_id``, ``resolved_id`` and ``is_overlay``.
    """
    m = overlay_map.select(
        F.col("overlay_node").alias("_ov"), F.col("core_node").alias("_core")
    ).distinct()
    j = items.join(m, items["item"] == m["_ov"], "left")
    return j.select(
        "employee_id", "position",
        F.col("item").alias("listed_id"),
        F.coalesce(F.col("_core"), F.col("item")).alias("resolved_id"),
        F.col("_core").isNotNull().alias("is_overlay"),
    )


def expand_assignments(assign: DataFrame, export: DataFrame, key_cols: list[str]) -> DataFrame:
    """Expand assignments (``assigned_id``) above leaf level to every leaf beneath.

    Each assignment keeps its own row (``is_expanded`` false); a known node
    above Territory level adds one row per known leaf whose id starts with the
    node id followed by '_' (``is_expanded`` true). Unknown nodes and leaves are
    not expanded.
    """
    nodes = known_nodes(export)
    above = nodes.filter(F.col("level_name") != LEAF_LEVEL).select(
        F.col("territory_id").alias("_above")
    ).distinct()
    bridge = leaf_bridge(export)
    own = assign.select(*key_cols, "assigned_id",
                        F.col("assigned_id").alias("territory_id"),
                        F.lit(False).alias("is_expanded"))
    expandable = assign.join(above, assign["assigned_id"] == above["_above"], "left_semi")
    expanded = expandable.join(bridge, expandable["assigned_id"] == bridge["prefix"], "inner").select(
        *key_cols, "assigned_id",
        F.col("leaf_id").alias("territory_id"),
        F.lit(True).alias("is_expanded"),
    )
    return own.unionByName(expanded)


def coverage_expand(plan_active: DataFrame, export: DataFrame, list_col: str = "m1_territory_ids") -> DataFrame:
    """One row per employee, listed position and territory after expansion.

    Columns: employee_id, position, assigned_id, territory_id, is_expanded.
    """
    items = plan_items(plan_active, list_col).withColumnRenamed("item", "assigned_id")
    return expand_assignments(items, export, ["employee_id", "position"])


# Sales groups whose members are listed as covering sellers, and their kind.
COVERING_GROUPS = {"field sales": "AE", "systems engineering": "SE"}


def seller_kind(sales_group: Column | str = "sales_group") -> Column:
    g = norm_label(sales_group)
    out = None
    for group, kind in COVERING_GROUPS.items():
        out = F.when(g == group, F.lit(kind)) if out is None else out.when(g == group, F.lit(kind))
    return out


def coverage_by_territory(plan_active: DataFrame, expanded: DataFrame, export: DataFrame) -> DataFrame:
    """Per covered leaf territory, the covering AEs and SEs as aligned sorted lists.

    ``ae_ids``/``se_ids`` are distinct employee ids sorted as text and
    ``ae_emails``/``se_emails`` the matching trimmed lower-cased e-mails
    (NULL element when missing). Lists are empty, never NULL.
    """
    leaves = known_nodes(export).filter(F.col("level_name") == LEAF_LEVEL).select("territory_id").distinct()
    people = plan_active.select(
        "employee_id", norm_email("email").alias("email"), seller_kind().alias("kind")
    ).filter(F.col("kind").isNotNull())
    cov = (
        expanded.select("employee_id", "territory_id")
        .join(leaves, "territory_id", "left_semi")
        .join(people, "employee_id")
        .select("territory_id", "kind", "employee_id", "email")
        .distinct()
    )
    person = F.struct(F.col("employee_id").alias("id"), F.col("email").alias("email"))

    def listed(kind: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("kind") == kind, person)))

    g = cov.groupBy("territory_id").agg(listed("AE").alias("ae"), listed("SE").alias("se"))
    return g.select(
        "territory_id",
        F.transform("ae", lambda s: s["id"]).alias("ae_ids"),
        F.transform("ae", lambda s: s["email"]).alias("ae_emails"),
        F.transform("se", lambda s: s["id"]).alias("se_ids"),
        F.transform("se", lambda s: s["email"]).alias("se_emails"),
    )


def coverage_rows(plan: DataFrame, overlay_map: DataFrame, export: DataFrame) -> DataFrame:
    """Resolved, expanded coverage of active, real employees, both measures.

    M2 items are first replaced by their core nodes; every item is then
    expanded, keeping the original row. One row per employee, measure,
    position and territory; ``is_known`` marks valid nodes of the export.
    """
    p = active_plan(plan, drop_placeholders=True)
    m1 = plan_items(p, PLAN_MEASURE_LISTS["M1"]).select(
        "employee_id", F.lit("M1").alias("measure"), "position", F.col("item").alias("assigned_id")
    )
    m2_items = plan_items(p, PLAN_MEASURE_LISTS["M2"])
    m2 = overlay_resolve(m2_items, overlay_map).select(
        "employee_id", F.lit("M2").alias("measure"), "position", F.col("resolved_id").alias("assigned_id")
    )
    keys = ["employee_id", "measure", "position"]
    expanded = expand_assignments(m1.unionByName(m2), export, keys)
    # An overlay node may map to nested core nodes; keep one row per key.
    dedup = expanded.groupBy(*keys, "territory_id").agg(
        F.min("assigned_id").alias("assigned_id"), F.min("is_expanded").alias("is_expanded")
    )
    valid_ids = known_nodes(export).select(F.col("territory_id").alias("_known")).distinct()
    out = dedup.join(valid_ids, dedup["territory_id"] == valid_ids["_known"], "left")
    return out.select(
        *keys, "assigned_id", "territory_id", "is_expanded",
        F.col("_known").isNotNull().alias("is_known"),
    )


def first_listed(list_col: str = "m1_territory_ids") -> Column:
    """First non-blank item of a comma list, or NULL."""
    return F.try_element_at(split_items(list_col, ","), F.lit(1))


def with_home_district(plan: DataFrame, list_col: str = "m1_territory_ids") -> DataFrame:
    """Add ``home_district_id``: the first listed territory cut to district length."""
    return plan.withColumn("home_district_id", F.substring(first_listed(list_col), 1, DISTRICT_ID_LENGTH))


# Ordered role rules: (org role, sales group, minimum employee level) -> role.
# A None field matches anything; values compare trimmed and case-insensitive.
DEFAULT_ROLE_RULES = (
    ("se manager", None, None, "SE Manager"),
    (None, "systems engineering", 4, "Senior SE"),
    (None, "systems engineering", None, "SE"),
    (None, "field sales", None, "AE"),
)


def role_classify(plan_active: DataFrame, roster: DataFrame, rules=DEFAULT_ROLE_RULES) -> DataFrame:
    """Standard role per employee: first matching rule, else the trimmed sales group.

    The roster row is matched on the numeric value of the plan's employee id.
    """
    org = roster.select(
        F.col("employee_id").alias("_org_id"), F.col("role").alias("_org_role"),
        F.col("employee_level").alias("_org_level"),
    )
    j = plan_active.join(org, F.col("employee_id").try_cast("bigint") == F.col("_org_id"), "left")
    role_key, group_key = norm_label("_org_role"), norm_label("sales_group")
    out = None
    for org_role, group, min_level, label in rules:
        cond = F.lit(True)
        if org_role is not None:
            cond = cond & (role_key == org_role)
        if group is not None:
            cond = cond & (group_key == group)
        if min_level is not None:
            cond = cond & (F.col("_org_level") >= min_level)
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    role = out.otherwise(F.trim("sales_group"))
    return j.select("employee_id", role.alias("role"))


def identity_backfill(plan: DataFrame, users: DataFrame) -> DataFrame:
    """Fill a missing CRM user id from the most recently modified CRM user of the same name.

    Names match trimmed and case-insensitive. Ids that the plan gives to some
    employee are taken and never given to a namesake. Equal times go to the
    greatest id. ``user_id_source`` is 'plan' when the row had an id,
    'backfilled' when one was found, NULL otherwise.
    """
    rows = plan.select(
        F.trim("employee_id").alias("employee_id"), "name", norm_label("name").alias("_name"), blank_to_null("user_id").alias("_uid")
    )
    taken = rows.filter(F.col("_uid").isNotNull()).select(F.col("_uid").alias("user_id"))
    free = users.join(taken, "user_id", "left_anti").groupBy(norm_label("name").alias("_name")).agg(
        F.max(F.struct("modified_at", "user_id")).alias("_latest")
    )
    j = rows.join(free, "_name", "left")
    found = F.col("_latest.user_id")
    return j.select(
        "employee_id", "name",
        F.coalesce("_uid", found).alias("user_id"),
        F.when(F.col("_uid").isNotNull(), F.lit("plan")).when(found.isNotNull(), F.lit("backfilled")).alias("user_id_source"),
    )
