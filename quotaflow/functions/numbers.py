"""Money and ratio expressions.

Money is ``decimal(20,2)``. Arithmetic stays in decimals so rounding is exact;
Spark's ``round`` on decimals rounds half away from zero.
"""

from __future__ import annotations

import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaflow.functions.text import col_

MONEY = "decimal(20,2)"

# A plain decimal number after '$' and ',' are removed: optional sign, digits,
# optional fraction. Exponents, 'NaN' and 'Infinity' are not money.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_money_text(c: Column | str) -> Column:
    """Quota text such as ``$1,234.50`` to decimal(20,2); junk gives NULL."""
    cleaned = F.regexp_replace(F.trim(col_(c)), r"[$,]", "")
    return F.when(cleaned.rlike(_DECIMAL_TEXT), cleaned.try_cast(MONEY))


def money(c: Column | str) -> Column:
    return col_(c).cast(MONEY)


def round_money(c: Column | str) -> Column:
    """Round to cents, half away from zero, as decimal(20,2)."""
    return F.round(col_(c), 2).cast(MONEY)


def share_of(amount: Column | str, percent: Column | str) -> Column:
    """``amount x percent / 100`` to cents; NULL when either is NULL."""
    return round_money(col_(amount) * col_(percent) / F.lit(100))


def prorate(amount: Column | str, part: Column | str, whole: Column | str) -> Column:
    """``amount x part / whole`` to cents, rounded half away from zero exactly once.

    Plain decimal division keeps six decimals and rounds there first, so a
    value just under half a cent can round up twice. Here all three are taken
    in whole cents and the quotient is formed with an exact remainder:
    cents = (2|a*p| + |w|) div (2|w|), signed. NULL when any input is NULL or
    ``whole`` is 0.
    """
    def cents(c: Column | str) -> Column:
        return (col_(c) * F.lit(100)).cast("decimal(38,0)")

    num = cents(amount) * cents(part)
    den = cents(whole)
    n = F.abs(num) * F.lit(2) + F.abs(den)
    d = F.abs(den) * F.lit(2)
    q = ((n - n % d) / d).cast("decimal(38,0)")
    signed = F.when((num < 0) != (den < 0), -q).otherwise(q)
    return F.when(den != 0, (signed * F.lit(decimal.Decimal("0.01"))).cast(MONEY))


def mean_money(total: Column | str, count: Column | str) -> Column:
    """``total / count`` to two places, rounded half away from zero once; NULL when ``count`` is 0.

    Spark's decimal average rounds at four more places first, which can round
    the same value up twice.
    """
    return prorate(total, F.lit(1), F.nullif(col_(count), F.lit(0)))


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def sum_money(c: Column | str) -> Column:
    """SUM that gives 0.00 rather than NULL when nothing is summed."""
    return F.coalesce(F.sum(col_(c)), zero_money()).cast(MONEY)
