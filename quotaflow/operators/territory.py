"""Territory tree operators.

Territory ids are path-coded: six levels joined with ``_``, so the ancestor
of a node at a shallower level is the id's prefix of that level's length.
Ancestor lookups explode each node's prefixes and equi-join them, instead of
a ``startswith`` theta join, which Spark would plan as a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.text import col_

# Tree levels, top to bottom, and the id length of a node at each level.
LEVELS = ("Hierarchy", "Theater", "Area", "Region", "District", "Territory")
LEVEL_ID_LENGTH = {
    "Hierarchy": 2, "Theater": 6, "Area": 10, "Region": 14, "District": 18, "Territory": 22,
}
# Level names as written in exports (lower-cased) and their canonical name;
# older exports call the Area level Super-Region.
LEVEL_ALIASES = {
    "hierarchy": "Hierarchy",
    "theater": "Theater",
    "area": "Area",
    "super-region": "Area",
    "region": "Region",
    "district": "District",
    "territory": "Territory",
}
LEAF_LEVEL = "Territory"
DISTRICT_ID_LENGTH = LEVEL_ID_LENGTH["District"]


def canonical_level(c: Column | str) -> Column:
    """Canonical level name, or NULL for an unknown level."""
    key = F.lower(F.trim(col_(c)))
    out = None
    for alias, name in LEVEL_ALIASES.items():
        out = F.when(key == alias, F.lit(name)) if out is None else out.when(key == alias, F.lit(name))
    return out


def level_rank(c: Column | str) -> Column:
    """1 for Hierarchy down to 6 for Territory."""
    c = col_(c)
    out = None
    for i, name in enumerate(LEVELS, start=1):
        out = F.when(c == name, F.lit(i)) if out is None else out.when(c == name, F.lit(i))
    return out


def label_fiscal_year(label: Column | str) -> Column:
    """2000 plus the two digits after 'FY' in a time label, else NULL."""
    digits = F.regexp_extract(col_(label), r"FY([0-9]{2})", 1)
    return F.when(digits != "", F.lit(2000) + digits.cast("int"))


def label_period(label: Column | str) -> Column:
    """'Q1'..'Q4' for quarter labels, 'FY' for year labels, else 'FM'."""
    t = F.trim(col_(label))
    return (
        F.when(t.rlike(r"^Q[1-4] FY[0-9]{2}$"), F.concat(F.lit("Q"), F.substring(t, 2, 1)))
        .when(t.rlike(r"^FY[0-9]{2}$"), F.lit("FY"))
        .otherwise(F.lit("FM"))
    )


def valid_rows(export: DataFrame) -> DataFrame:
    """Export rows with a non-blank id and a known level.

    Adds ``level_name`` (canonical), ``level_no`` (1-6) and ``fiscal_year``.
    """
    lvl = canonical_level("level")
    return (
        export.filter(F.trim(F.col("territory_id")) != "")
        .withColumn("level_name", lvl)
        .filter(F.col("level_name").isNotNull())
        .withColumn("level_no", level_rank("level_name"))
        .withColumn("fiscal_year", label_fiscal_year("time_label"))
    )


def known_nodes(export: DataFrame) -> DataFrame:
    """Distinct (territory_id, level_name) of valid rows over all years."""
    return valid_rows(export).select("territory_id", "level_name").distinct()


def node_years(export: DataFrame) -> DataFrame:
    """One row per valid node and fiscal year: the highest-ordinal row's level and description."""
    v = valid_rows(export).filter(F.col("fiscal_year").isNotNull())
    best = F.max_by(F.struct("level_name", "level_no", "description"), F.col("ordinal"))
    return (
        v.groupBy("territory_id", "fiscal_year")
        .agg(best.alias("b"))
        .select(
            "territory_id", "fiscal_year",
            F.col("b.level_name").alias("level"),
            F.col("b.level_no").alias("level_no"),
            F.col("b.description").alias("description"),
        )
    )


def _ancestor_specs(max_level: int = 6) -> Column:
    """Array of (level number, id length) for the six levels."""
    return F.array(*[
        F.struct(F.lit(i).alias("k"), F.lit(LEVEL_ID_LENGTH[name]).alias("len"))
        for i, name in enumerate(LEVELS[:max_level], start=1)
    ])


def territory_flatten(export: DataFrame) -> DataFrame:
    """Per fiscal year, each valid node with the description of its ancestor at every level.

    Columns ``hierarchy_name`` .. ``territory_name`` hold the description of the
    node whose id is this node's prefix of that level's length (the node's own
    description at its own level); deeper levels, and ancestors absent that
    year, are NULL. The highest-ordinal valid row of a node and year wins.
    """
    nodes = node_years(export)
    lookup = nodes.select(
        F.col("territory_id").alias("anc_id"),
        F.col("fiscal_year").alias("anc_year"),
        F.col("description").alias("anc_desc"),
    )
    steps = nodes.select(
        "territory_id", "fiscal_year", "level", "level_no",
        F.explode(F.filter(_ancestor_specs(), lambda s: s["k"] <= F.col("level_no"))).alias("s"),
    ).select(
        "territory_id", "fiscal_year", "level",
        F.col("s.k").alias("k"),
        F.when(F.col("s.k") == F.col("level_no"), F.col("territory_id"))
        .otherwise(F.substring("territory_id", 1, F.col("s.len")))
        .alias("anc_id_key"),
    )
    joined = steps.join(
        lookup,
        (steps["anc_id_key"] == lookup["anc_id"]) & (steps["fiscal_year"] == lookup["anc_year"]),
        "left",
    )
    names = [
        F.max(F.when(F.col("k") == i, F.col("anc_desc"))).alias(f"{name.lower()}_name")
        for i, name in enumerate(LEVELS, start=1)
    ]
    return joined.groupBy("territory_id", "fiscal_year", "level").agg(*names)


def territory_history(export: DataFrame) -> DataFrame:
    """One surviving row per (territory_id, time_label) across all yearly exports.

    Blank ids are dropped; the highest ordinal wins, so corrections replace
    earlier rows. The legacy level Super-Region becomes Area; other level text
    is trimmed and kept. Other columns are the surviving row's raw values.
    """
    rest = ["ordinal", "level", "description", "segment", "role_type",
            "m1_quota", "overlay_quota", "partner_quota"]
    best = F.max_by(F.struct(*rest), F.col("ordinal"))
    lvl = F.trim(F.col("b.level"))
    return (
        export.filter(F.trim(F.col("territory_id")) != "")
        .groupBy("territory_id", "time_label")
        .agg(best.alias("b"))
        .select(
            "territory_id", "time_label",
            label_fiscal_year("time_label").alias("fiscal_year"),
            F.col("b.ordinal").alias("ordinal"),
            F.when(F.lower(lvl) == "super-region", F.lit("Area")).otherwise(lvl).alias("level"),
            *[F.col(f"b.{c}").alias(c) for c in rest[2:]],
        )
    )


def territory_carry_forward(export: DataFrame) -> DataFrame:
    """Copy the latest year's tree into the next year with four zero-quota quarters.

    Every valid node of the largest fiscal year Y gives quarters 1-4 of Y+1 with
    ``m1_quota`` 0.00, at the level of its highest-ordinal row in Y.
    """
    v = valid_rows(export).filter(F.col("fiscal_year").isNotNull())
    last_year = v.select(F.max("fiscal_year")).scalar()
    latest = (
        v.filter(F.col("fiscal_year") == last_year)
        .groupBy("territory_id")
        .agg(F.max_by("level_name", "ordinal").alias("level"), F.max("fiscal_year").alias("y"))
    )
    return latest.select(
        "territory_id", "level",
        (F.col("y") + 1).alias("fiscal_year"),
        F.explode(F.array(*[F.lit(q) for q in (1, 2, 3, 4)])).alias("fiscal_quarter"),
        F.lit(0).cast("decimal(20,2)").alias("m1_quota"),
    )


def leaf_bridge(export: DataFrame) -> DataFrame:
    """(prefix, leaf_id) for every known Territory-level node and each prefix of it
    that is followed by '_' in the id. Equi-joining on ``prefix`` finds all leaves
    under a node without a ``startswith`` scan."""
    leaves = known_nodes(export).filter(F.col("level_name") == LEAF_LEVEL).select("territory_id").distinct()
    parts = F.split(F.col("territory_id"), "_", -1)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(parts, 1, i), "_"),
    )
    return (
        leaves.filter(F.size(parts) > 1)
        .select(F.explode(F.array_distinct(prefixes)).alias("prefix"), F.col("territory_id").alias("leaf_id"))
        .distinct()
    )


def territory_crosswalk(nodes: DataFrame, mapping: DataFrame) -> DataFrame:
    """Attach CRM theater, division and sub-division to territory nodes.

    ``mapping`` has ``territory_id``, ``crm_theater``, ``crm_division`` and
    ``crm_sub_division``; nodes without a mapping keep NULLs.
    """
    return nodes.join(mapping, "territory_id", "left")


def derive_crosswalk(deals: DataFrame) -> DataFrame:
    """Candidate CRM mapping derived from deals.

    For each deal territory, the most frequent (theater, division,
    sub_division) among its deals, ties going to the smallest values. Counting
    per (territory, theater, division, sub-division) first keeps a hot
    territory from landing whole in one task.
    """
    counted = (
        deals.filter(F.col("territory_id").isNotNull())
        .groupBy(
            "territory_id",
            F.trim("theater").alias("t"),
            F.trim("division").alias("d"),
            F.trim("sub_division").alias("s"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min_by(F.struct("t", "d", "s"), F.struct(-F.col("n"), "t", "d", "s"))
    return counted.groupBy("territory_id").agg(best.alias("b")).select(
        "territory_id",
        F.col("b.t").alias("crm_theater"),
        F.col("b.d").alias("crm_division"),
        F.col("b.s").alias("crm_sub_division"),
    )


# Role type marking inside-sales territories, and the root that replaces the
# hierarchy code when such a territory moves to the alternate tree. The root
# keeps the hierarchy code's length, so prefix lengths still name levels.
INSIDE_ROLE_TYPE = "inside"
ALTERNATE_ROOT = "IS"


def inside_sales_nodes(export: DataFrame, role_type: str = INSIDE_ROLE_TYPE) -> DataFrame:
    """Valid nodes whose latest row carries the inside-sales role type."""
    v = valid_rows(export)
    latest = v.groupBy("territory_id").agg(F.max_by(F.col("role_type"), F.col("ordinal")).alias("rt"))
    return latest.filter(F.lower(F.trim("rt")) == role_type.lower()).select("territory_id")


def territory_remap(
    df: DataFrame, territory_col: str, inside_nodes: DataFrame, alternate_root: str = ALTERNATE_ROOT
) -> DataFrame:
    """Tag rows in inside-sales territories and move them under the alternate tree.

    Adds ``is_inside_sales`` and ``remapped_territory_id`` (the id with its
    hierarchy code replaced by ``alternate_root``; unchanged when not inside
    sales) and ``remapped_district_id``.
    """
    nodes = inside_nodes.select(F.col("territory_id").alias("_inside")).distinct()
    j = df.join(nodes, df[territory_col] == nodes["_inside"], "left")
    inside = F.col("_inside").isNotNull()
    tid = F.col(territory_col)
    remapped = F.when(inside, F.concat(F.lit(alternate_root), F.substring(tid, len(alternate_root) + 1, 1 << 20))).otherwise(tid)
    out = j.select(
        "*",
        inside.alias("is_inside_sales"),
        remapped.alias("remapped_territory_id"),
        F.substring(remapped, 1, DISTRICT_ID_LENGTH).alias("remapped_district_id"),
    )
    return out.drop("_inside")
