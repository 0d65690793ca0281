"""Data-quality checks over raw feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def duplicate_keys(df: DataFrame, table_name: str, key: Column) -> DataFrame:
    """Key values occurring more than once, with row and distinct-row counts.

    Keys are counted alone first, so only the rows of repeated ones are
    shuffled. These are counted whole and then per key: both steps aggregate
    map-side, and a hot key never gathers its rows in one task.
    """
    keyed = key.cast("string").alias("key_value")
    repeated = df.select(keyed).filter("key_value is not null").groupBy("key_value").count().filter("count > 1")
    rows = df.select(keyed, F.struct(*df.columns).alias("_row")).join(repeated, "key_value", "left_semi")
    per_row = rows.groupBy("key_value", "_row").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("key_value")
        .agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value",
                F.col("occurrences").cast("bigint").alias("occurrences"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"))
    )


def column_lengths(df: DataFrame, table_name: str) -> DataFrame:
    """Longest value (code points, trailing spaces counted) and NULL count per text column.

    One pass over the table computes every column's figures.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text_cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, max_length int, null_count bigint"
        )
    aggs = []
    for c in text_cols:
        aggs.append(F.coalesce(F.max(F.char_length(F.col(c))), F.lit(0)).cast("int").alias(f"{c}__len"))
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).cast("bigint").alias(f"{c}__nulls"))
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__len").alias("max_length"),
                 F.col(f"{c}__nulls").alias("null_count"))
        for c in text_cols
    ])
    return one.select(F.lit(table_name).alias("table_name"), F.inline(entries))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
