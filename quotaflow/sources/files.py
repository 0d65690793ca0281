"""Readers for delimited exports, and the helpers that type columns from a spec
and stamp rows with the report date in a file's name.

Every reader takes a folder (or glob) so that many exports load in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quotaflow.functions.text import col_
from quotaflow.sources.sinks import DELIMITED


def read_delimited(
    spark: SparkSession, path: str, columns: Sequence[str], sep: str = ",", banner: str | None = None,
    malformed: str | None = None, line_breaks: bool = False,
) -> DataFrame:
    """Read delimited exports whose header may sit below banner lines.

    Every line is read as text under the given column names. Dropped, wherever
    they occur in a file, are lines that repeat the whole header, and lines
    with only the first field set whose text matches the regular expression
    ``banner``. All other lines are data, also those with one value.

    With ``malformed``, a column of that name holds the raw line of rows that
    have too many or too few fields. With ``line_breaks``, quoted values may
    hold some; each file is then read by one task, so export many.
    """
    schema = StructType([StructField(c, StringType()) for c in [*columns, *([malformed] if malformed else [])]])
    # An empty field gets this value, which stands for NULL; with '' in its place, "" would be NULL too.
    reader = spark.read.options(**DELIMITED, nullValue="\0").option("multiLine", line_breaks)
    if malformed:
        reader = reader.option("columnNameOfCorruptRecord", malformed)
    df = reader.csv(path, schema=schema, sep=sep, header=False, mode="PERMISSIVE")
    drop = F.lit(True)
    for c in columns:
        drop = drop & F.trim(F.col(c)).eqNullSafe(F.lit(c))
    if banner is not None:
        alone = F.coalesce(F.col(columns[0]).rlike(banner), F.lit(False))
        for c in columns[1:]:
            alone = alone & F.col(c).isNull()
        drop = drop | alone
    return df.filter(~drop)


class SpecRow(NamedTuple):
    """One line of a column spec: keep it?, source column, new name, Spark type."""

    include: bool
    column: str
    new_name: str
    data_type: str


def spec_ingest(df: DataFrame, spec: Sequence[SpecRow | tuple]) -> DataFrame:
    """Select, rename and type columns as a spec says.

    Included columns come out in spec order under their new names, cast with
    ``try_cast`` so a malformed value becomes NULL instead of failing the job.
    """
    rows = [SpecRow(*r) for r in spec]
    missing = [r.column for r in rows if r.include and r.column not in df.columns]
    if missing:
        raise ValueError(f"spec names columns the input lacks: {missing}")
    return df.select(*[F.col(r.column).try_cast(r.data_type).alias(r.new_name) for r in rows if r.include])


def fits_type(text: Column | str, data_type: str) -> Column:
    """Whether text is blank or written as a whole number, a decimal of the type's size, or what else casts to the type."""
    value = F.trim(col_(text))
    number = re.fullmatch(r"decimal\((\d+), ?(\d+)\)", data_type)
    if number:
        size, places = map(int, number.groups())
        written = value.rlike(rf"^-?[0-9]{{1,{size - places}}}" + (rf"(\.[0-9]{{1,{places}}})?$" if places else "$"))
    elif data_type in ("int", "bigint"):
        written = value.rlike("^-?[0-9]+$") & value.try_cast(data_type).isNotNull()
    else:
        written = value.try_cast(data_type).isNotNull()
    return value.isNull() | (value == "") | written


def sort_by_spec(df: DataFrame, spec: Sequence[SpecRow | tuple], malformed: str | None = None) -> DataFrame:
    """Typed columns as in ``spec_ingest``, and ``misfit``: the raw text of rows that don't fit the spec, else NULL.

    A row fits when the text of every included column fits its type and the
    line was not malformed. Typed columns of misfits are NULL.
    """
    rows = [row for row in (SpecRow(*r) for r in spec) if row.include]
    fits = F.col(malformed).isNull() if malformed else F.lit(True)
    for row in rows:
        if row.data_type != "string":
            fits = fits & fits_type(row.column, row.data_type)

    def typed(row: SpecRow) -> Column:
        # Text keeps its blanks.
        value = F.col(row.column) if row.data_type == "string" else F.trim(row.column).try_cast(row.data_type)
        return F.when(F.col("_fits"), value).alias(row.new_name)

    raw = F.struct(*df.columns)
    return df.withColumn("_fits", fits).select(*map(typed, rows), F.when(~F.col("_fits"), raw).alias("misfit"))


def stamp_report_date(
    df: DataFrame, pattern: str, date_format: str, column: str = "report_date", whole_path: bool = False
) -> DataFrame:
    """Add the report date parsed from each row's file name, or from its path.

    ``df`` must come straight from a file source (it reads the hidden
    ``_metadata``). ``pattern`` is a regular expression whose first group holds
    the date text, parsed with ``date_format``; no match gives NULL.
    """
    text = F.regexp_extract(F.col("_metadata.file_path" if whole_path else "_metadata.file_name"), pattern, 1)
    return df.withColumn(column, F.try_to_date(F.nullif(text, F.lit("")), date_format))
