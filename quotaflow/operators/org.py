"""Management hierarchy: closure, paths, wide levels, tenure.

The roster is a parent-pointer forest (employee -> manager). The closure
table (employee, ancestor, distance) is built by joining a frontier one
level at a time; each step is checkpointed to the session's checkpoint
folder so lineage stays short and a lost executor recomputes only one step.
The walk stops at a NULL manager or at a manager missing from the roster; a
cycle raises an error that names an employee on it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.dates import as_date
from quotaflow.session import checkpoint_dir


class ManagementCycleError(ValueError):
    """The manager chain loops back on itself."""


def manager_edges(roster: DataFrame) -> DataFrame:
    """(employee_id, manager_id) for managers that are themselves on the roster."""
    ids = roster.select(F.col("employee_id").alias("_mid"))
    e = roster.select("employee_id", "manager_id").filter(F.col("manager_id").isNotNull())
    return e.join(ids, e["manager_id"] == ids["_mid"], "left_semi")


def org_closure(roster: DataFrame) -> DataFrame:
    """All (employee_id, ancestor_id, distance >= 1) pairs of the manager chain.

    One join per level of the deepest chain. Raises ``ManagementCycleError``
    when an employee reaches itself.
    """
    spark = roster.sparkSession
    checkpoint_dir(spark)
    edges = manager_edges(roster).select(
        F.col("employee_id").alias("_e"), F.col("manager_id").alias("_m")
    ).checkpoint()
    frontier = edges.select(
        F.col("_e").alias("employee_id"), F.col("_m").alias("ancestor_id"), F.lit(1).alias("distance")
    )
    levels = []
    while True:
        frontier = frontier.checkpoint()
        stats = frontier.agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.when(F.col("employee_id") == F.col("ancestor_id"), F.col("employee_id"))).alias("cyc"),
        ).first()
        if stats["cyc"] is not None:
            raise ManagementCycleError(f"management cycle through employee {stats['cyc']}")
        if stats["n"] == 0:
            break
        levels.append(frontier)
        frontier = frontier.join(edges, frontier["ancestor_id"] == edges["_e"]).select(
            "employee_id", F.col("_m").alias("ancestor_id"), (F.col("distance") + 1).alias("distance")
        )
    if not levels:
        return roster.sparkSession.createDataFrame([], "employee_id bigint, ancestor_id bigint, distance int")
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def org_paths(roster: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Root-to-self path, level (root is 1) and manager flag per roster employee."""
    closure = org_closure(roster) if closure is None else closure
    steps = closure.select("employee_id", "distance", "ancestor_id").unionByName(
        roster.select("employee_id", F.lit(0).alias("distance"), F.col("employee_id").alias("ancestor_id"))
    )
    paths = steps.groupBy("employee_id").agg(
        F.sort_array(F.collect_list(F.struct("distance", "ancestor_id")), asc=False).alias("p")
    ).select("employee_id", F.transform("p", lambda s: s["ancestor_id"]).alias("path"))
    managers = roster.select(F.col("manager_id").alias("_mgr")).filter(F.col("_mgr").isNotNull()).distinct()
    out = paths.join(managers, paths["employee_id"] == managers["_mgr"], "left")
    return out.select(
        "employee_id", "path", F.size("path").cast("int").alias("level"),
        F.col("_mgr").isNotNull().alias("is_manager"),
    )


def org_levels(roster: DataFrame, paths: DataFrame, depth: int = 6) -> DataFrame:
    """Wide chain: ``level1_id``/``level1_name`` .. ``level{depth}``, top first.

    Beyond the path's length the columns repeat the employee's own id and
    name; longer paths keep their first ``depth`` ids.
    """
    names = roster.select(F.col("employee_id").alias("_id"), F.col("name").alias("_name"))
    steps = paths.select("employee_id", F.posexplode(F.slice("path", 1, depth)).alias("k", "_id"))
    named = steps.join(names, "_id", "left")
    cols = []
    for i in range(depth):
        cols.append(F.max(F.when(F.col("k") == i, F.struct(F.col("_id").alias("id"), F.col("_name").alias("name")))).alias(f"l{i}"))
    wide = named.groupBy("employee_id").agg(*cols)
    own = roster.select("employee_id", F.col("name").alias("_own_name"))
    j = wide.join(own, "employee_id")
    out = [F.col("employee_id")]
    for i in range(depth):
        out.append(F.coalesce(F.col(f"l{i}.id"), F.col("employee_id")).alias(f"level{i + 1}_id"))
        out.append(
            F.when(F.col(f"l{i}").isNotNull(), F.col(f"l{i}.name")).otherwise(F.col("_own_name"))
            .alias(f"level{i + 1}_name")
        )
    return j.select(*out)


def org_tenure(roster: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Days in position, days since hire, years of service and individual-contributor flag."""
    d = as_date(as_of)
    managers = roster.select(F.col("manager_id").alias("_mgr")).filter(F.col("_mgr").isNotNull()).distinct()
    j = roster.join(managers, roster["employee_id"] == managers["_mgr"], "left")
    since_hire = F.datediff(d, F.col("hire_date"))
    return j.select(
        "employee_id",
        F.datediff(d, F.col("position_date")).alias("days_in_position"),
        since_hire.alias("days_since_hire"),
        F.round(since_hire.cast("decimal(12,2)") / F.lit(365.25).cast("decimal(6,2)"), 2)
        .cast("decimal(6,2)").alias("years_of_service"),
        F.col("_mgr").isNull().alias("is_individual"),
    )


def subordinate_access(roster: DataFrame, closure: DataFrame, paths: DataFrame) -> DataFrame:
    """Every (manager, person beneath at any depth) pair, self pairs included.

    ``manager_level`` is the manager's path level and ``depth`` the distance.
    The level is joined on the employee side, so a manager with many reports
    is never a join key.
    """
    pairs = closure.select(
        F.col("ancestor_id").alias("manager_id"), "employee_id", F.col("distance").alias("depth")
    ).unionByName(
        roster.select(F.col("employee_id").alias("manager_id"), "employee_id", F.lit(0).alias("depth"))
    )
    lv = paths.select("employee_id", F.col("level").alias("_elevel"))
    return pairs.join(lv, "employee_id").select(
        "manager_id", "employee_id",
        (F.col("_elevel") - F.col("depth")).cast("int").alias("manager_level"),
        F.col("depth").cast("int").alias("depth"),
    )
