"""Shared settings of the ready-made datasets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

from quotaflow.sources.tables import Tables

# Reporting date of the standard runs. Every dataset takes ``as_of`` so a
# scheduler can pass the real run date instead.
STANDARD_AS_OF = _dt.date(2023, 12, 15)
# Fiscal year whose quarters the employee home-quota view shows.
STANDARD_QUOTA_YEAR = 2024


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
