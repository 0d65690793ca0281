"""Named parquet tables of a sales-operations data folder.

A data folder holds one ``<name>.parquet`` file (or folder) per table. The
reader only names the table; Catalyst prunes columns and pushes filters
into the scan once the operators select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.session import join_path

# Tables of the sales-operations data set and the columns operators rely on.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "fiscal_calendar": ("date", "fiscal_year", "fiscal_quarter", "fiscal_month"),
    "territory_export": (
        "ordinal", "territory_id", "time_label", "level", "description", "segment",
        "role_type", "m1_quota", "overlay_quota", "partner_quota",
    ),
    "overlay_map": ("overlay_node", "core_node"),
    "products": ("product_id", "name", "family", "platform", "active", "is_support"),
    "org_roster": (
        "employee_id", "name", "email", "manager_id", "role", "role_level",
        "employee_level", "hire_date", "position_date",
    ),
    "employee_plan": (
        "employee_id", "name", "email", "user_id", "manager_id", "sales_group",
        "plan_name", "termination_date", "m1_territory_ids", "m2_territory_ids",
        "m1_q1", "m1_q2", "m1_q3", "m1_q4", "m2_q1", "m2_q2", "m2_q3", "m2_q4",
    ),
    "deals": (
        "deal_id", "name", "record_type", "transaction_type", "account_id", "owner_id",
        "se_owner_id", "stage", "stage_before_close", "forecast_category", "currency",
        "amount", "amount_usd", "created_at", "close_date", "territory_id", "theater",
        "division", "sub_division", "partner_id", "distributor_id", "partner_sourced",
        "technical_win_state", "partner_engagement", "next_steps_at", "competitor",
        "use_cases",
    ),
    "splits": (
        "split_id", "deal_id", "split_type", "owner_id", "percent", "amount",
        "commissionable_usd", "territory_id", "override_territory_id", "approved",
        "deleted", "created_at",
    ),
    "deal_history": (
        "version_id", "deal_id", "created_at", "stage", "forecast_category", "currency",
        "amount", "close_date",
    ),
    "deal_lines": ("line_id", "deal_id", "product_id", "quantity", "total_price"),
    "exams": (
        "event_id", "person_email", "exam_code", "grade", "exam_date", "expires_on",
        "created_at",
    ),
    "tool_usage": (
        "event_id", "tool", "login", "company_type", "action", "created_at", "deleted_at",
    ),
    "crm_users": ("user_id", "name", "email", "territory_id", "active", "modified_at", "role_override", "enrolments"),
    "performance": ("employee_id",),
    "accounts": (
        "account_id", "name", "account_type", "partner_tier", "parent_key", "territory_id", "deleted",
        "plans", "quotes", "quote_lines", "evaluations",
    ),
    "contacts": (
        "contact_id", "account_id", "first_name", "last_name", "email", "role_type", "in_program",
        "can_size", "can_demo", "deleted", "created_at", "deal_ids", "campaigns", "learning",
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder, checking the columns operators need."""
    df = spark.read.parquet(table_path(data_dir, name))
    expected = TABLE_COLUMNS.get(name)
    if expected:
        missing = [c for c in expected if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
    return df


def read_with_file_order(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table adding ``_file`` and ``_row`` so 'last in file order' is exact.

    Spark packs file splits into tasks by size, so partition order is not file
    order; the parquet row index from the hidden metadata column is.
    """
    df = read_table(spark, data_dir, name)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).deals``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_COLUMNS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def ordered(self, name: str) -> DataFrame:
        """The table with its file-order columns ``_file`` and ``_row``."""
        return read_with_file_order(self.spark, self.data_dir, name)
