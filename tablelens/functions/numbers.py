"""Recognise plain decimal numbers in text and convert them.

Spark's own string-to-double cast is too lenient for cleaning: it takes
'1d', '2f', '0x1p3' and 'NaN'.  A text counts as a number here only
when it is an optional sign, digits with an optional point and digits
(or a point and digits), and an optional exponent; or a signed
'inf'/'infinity' in any case.  '$12', '1,234.50' and '10%' are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)$"
INTEGER_PATTERN = r"^[+-]?\d+$"


# Every accepted finite number starts with one of these and ends with a
# digit or a point.  Testing the two characters first keeps long free
# text away from the regular expressions, and casting only what the
# pattern accepts keeps failed casts (which are costly) off the hot path.
FIRST_CHARACTERS = list("+-.0123456789")
LAST_CHARACTERS = list(".0123456789")
INFINITIES = ["inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"]


def _plain(c: Column) -> Column:
    shape = F.left(c, F.lit(1)).isin(FIRST_CHARACTERS) & F.right(c, F.lit(1)).isin(LAST_CHARACTERS)
    return shape & c.rlike(NUMBER_PATTERN)


def _is_infinity(c: Column) -> Column:
    return (F.octet_length(c) <= 9) & F.lower(c).isin(INFINITIES)


def _integer(c: Column) -> Column:
    shape = F.left(c, F.lit(1)).isin(FIRST_CHARACTERS) & F.right(c, F.lit(1)).isin(LAST_CHARACTERS)
    return shape & c.rlike(INTEGER_PATTERN)


def is_number(c: Column) -> Column:
    return F.when(c.isNotNull(), _plain(c) | _is_infinity(c))


def is_integer_literal(c: Column) -> Column:
    """An integer literal that fits a signed 64-bit integer."""
    return F.when(c.isNotNull(), _integer(c) & c.try_cast("bigint").isNotNull())


def to_double(c: Column) -> Column:
    """The number as a double; NULL for anything ``is_number`` rejects."""
    inf = F.when(c.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (
        F.when(_plain(c), c.try_cast("double"))
        .when(_is_infinity(c), inf)
        .otherwise(F.lit(None).cast("double"))
    )


def to_bigint(c: Column) -> Column:
    return F.when(_integer(c), c.try_cast("bigint")).otherwise(F.lit(None).cast("bigint"))


def to_whole(c: Column) -> Column:
    """A whole number that fits 64 bits, however it is written ('3', '3.0', '3e2'); NULL for anything else."""
    value = to_double(c)
    power = c.rlike("[eE]") & (value == F.floor(value)) & (F.abs(value) < 2.0**63)
    return F.coalesce(to_bigint(F.regexp_replace(c, r"(?<=\d)\.0*$", "")), F.when(power, value.try_cast("bigint")))
