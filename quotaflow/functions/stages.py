"""Deal stage labels.

A stage label reads ``Stage n - Label``: the stage number is the seventh
character and the closing label tells won from lost. Surrounding blanks and
letter case never change the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaflow.functions.text import col_

# Endings of closed-stage labels (compared lower-cased).
WON_ENDINGS = ("closed/won", "credit")
LOST_ENDINGS = ("closed/lost", "disqualified", "no decision", "low capacity")

# Open-pipeline bands by stage number: (first, last, name).
OPEN_BANDS = ((0, 3, "Early"), (4, 5, "Advanced"), (6, 7, "Commit"))


def stage_number(stage: Column | str) -> Column:
    """The digit at character 7 of the trimmed label, else NULL."""
    ch = F.substring(F.trim(col_(stage)), 7, 1)
    return F.when(ch.rlike("^[0-9]$"), ch.cast("int"))


def _ends_with_any(label: Column, endings) -> Column:
    cond = F.lit(False)
    for e in endings:
        cond = cond | label.endswith(e)
    return cond


def stage_outcome(stage: Column | str) -> Column:
    """'Won', 'Lost', 'Open' (stage 0-7) or NULL."""
    label = F.lower(F.trim(col_(stage)))
    num = stage_number(stage)
    return (
        F.when(_ends_with_any(label, WON_ENDINGS), F.lit("Won"))
        .when(_ends_with_any(label, LOST_ENDINGS), F.lit("Lost"))
        .when(num.between(0, 7), F.lit("Open"))
    )


def stage_band(stage: Column | str) -> Column:
    """'Early', 'Advanced' or 'Commit' for open stages, else NULL."""
    num = stage_number(stage)
    is_open = stage_outcome(stage) == F.lit("Open")
    out = None
    for lo, hi, name in OPEN_BANDS:
        cond = is_open & num.between(lo, hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out
