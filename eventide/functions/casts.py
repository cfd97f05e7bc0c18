"""Strict text-to-number casts and number-to-text rendering.

A malformed value becomes null instead of failing the job, so callers can
quarantine it.  Everything is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_long(col: Column) -> Column:
    """An optional sign and decimal digits within the long range, else null."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def to_double(col: Column) -> Column:
    """A decimal number (digits, optional sign, point and exponent), else null."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def long_text(col: Column) -> Column:
    """A long written in decimal digits; null stays null."""
    return col.cast("string")


def double_text(col: Column) -> Column:
    """The shortest decimal that reads back to the same double, in plain
    notation with at least one fractional digit: 46 -> '46.0', 1e7 ->
    '10000000.0', 1e-4 -> '0.0001'.

    Spark renders doubles like Java, switching to an exponent below 1e-3
    and from 1e7; those forms are rewritten here by moving the point.
    """
    s = col.cast("string")
    parts = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, parts, 1)
    digits = F.regexp_replace(
        F.concat(F.regexp_extract(s, parts, 2), F.regexp_extract(s, parts, 3)), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(s, parts, 4).cast("int")
    int_len = exp + 1
    padded = F.rpad(digits, F.greatest(int_len, F.length(digits)), "0")
    fraction = padded.substr(int_len + 1, F.lit(1000))
    large = F.concat(sign, padded.substr(F.lit(1), int_len), F.lit("."),
                     F.when(fraction == "", F.lit("0")).otherwise(fraction))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, large).otherwise(small)
    return F.when(s.contains("E"), plain).otherwise(s)
