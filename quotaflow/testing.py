"""Helpers to compare a Spark result with a DuckDB result order-insensitively.

Values are normalised (decimals and floats to fixed text, dates and
timestamps to ISO text, lists to tuples) and rows compared as multisets.
"""

from __future__ import annotations

import datetime as _dt
import decimal
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize() if v == v.to_integral_value() else v, "f")
    if isinstance(v, float):
        return format(decimal.Decimal(repr(v)).normalize(), "f")
    if isinstance(v, int):
        return str(v)
    if isinstance(v, _dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _dec_text(v):
    d = decimal.Decimal(v)
    return format(d.normalize(), "f") if d == d.to_integral_value() else format(d.normalize(), "f")


def normalise_rows(rows, columns) -> Counter:
    out = Counter()
    for r in rows:
        vals = []
        for v in r:
            n = _norm(v)
            if isinstance(n, str) and isinstance(v, (decimal.Decimal, float, int)) and not isinstance(v, bool):
                n = _dec_text(n)
            vals.append(n)
        out[tuple(vals)] += 1
    return out


def register_tables(con, data_dir: str, names) -> None:
    for name in names:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")


def compare(df: DataFrame, con, sql: str) -> tuple[bool, str]:
    """Run ``sql`` in DuckDB and compare it with ``df``; returns (equal, message)."""
    cols = df.columns
    spark_rows = normalise_rows([tuple(r) for r in df.collect()], cols)
    rel = con.sql(sql)
    duck_cols = rel.columns
    if [c.lower() for c in duck_cols] != [c.lower() for c in cols]:
        return False, f"columns differ: spark {cols} duckdb {duck_cols}"
    duck_rows = normalise_rows(rel.fetchall(), cols)
    if spark_rows == duck_rows:
        return True, f"{sum(spark_rows.values())} rows equal"
    only_s = spark_rows - duck_rows
    only_d = duck_rows - spark_rows
    return False, (
        f"spark {sum(spark_rows.values())} rows, duckdb {sum(duck_rows.values())} rows; "
        f"only spark {sum(only_s.values())} e.g. {list(only_s)[:3]}; only duckdb {sum(only_d.values())} e.g. {list(only_d)[:3]}"
    )
