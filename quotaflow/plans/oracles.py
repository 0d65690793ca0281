"""Reference SQL for the datasets, as DuckDB queries over the same tables.

Each ``sql/<name>.sql`` states what the dataset of that name returns, written
independently of the Spark code, with the source tables as views under their
own names. Tests run both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Map dataset name to its DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
