"""Fixed-size bitmaps that tell on every worker whether a number may be in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 8 MiB, whatever the number of values; more of them only make more false hits.
BITS = 26

_BUCKET_BYTES = 4096


def number_bitmap(numbers: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """A bitmap of 2 ** ``bits`` bits in which the low bits of each number mark one.

    Spark builds it in parts of 4 KiB; the whole reaches the driver, and its
    size doesn't depend on the table. ``bits`` is 15 or more.
    """
    place = F.col(column).bitwiseAND((1 << bits) - 1) + 1
    parts = (
        numbers.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("at"))
        .distinct()
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("at").alias("part"))
    )
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    for row in parts.collect():
        start = (row["bucket"] - 1) * _BUCKET_BYTES
        bitmap[start : start + _BUCKET_BYTES] = np.frombuffer(row["part"], np.uint8)
    return bitmap


def may_hold(bitmap: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether each number's bit is set; never false for a number that went in."""
    place = numbers.view(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
