"""Second readings of dates and numbers that one strict format per column can't read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col
from tablelens.functions.dates import DATE_FORMATS, parse_by_name, parse_with
from tablelens.functions.numbers import to_double
from tablelens.operators.cleaning import score_date_formats
from tablelens.sources.tables import stored

_CURRENCY_BEFORE = r"^([+-]?)(?U:\s*)\p{Sc}(?U:\s*)(?=[+-]?[.0-9])"
_CURRENCY_AFTER = r"(?<=[.0-9])(?U:\s*)\p{Sc}(?U:\s*)$"
_THOUSANDS = r"^[+-]?\d{1,3}(,\d{3})+(\.\d*)?([eE][+-]?\d+)?$"


def read_amount(c: Column) -> Column:
    """A number that may carry one currency sign and commas between groups of three digits, else NULL.

    What the strict reading accepts keeps its value.
    """
    bare = F.when(c.rlike(_CURRENCY_BEFORE), F.regexp_replace(c, _CURRENCY_BEFORE, "$1")).otherwise(F.regexp_replace(c, _CURRENCY_AFTER, ""))
    return F.coalesce(to_double(c), to_double(F.when(bare.rlike(_THOUSANDS), F.replace(bare, F.lit(","))).otherwise(bare)))


def read_date(own_format: Column, c: Column) -> Column:
    """A date read with the format named ``own_format``, else the one date that all fitting formats agree on."""
    readings = F.array_distinct(F.array_compact(F.array(*[parse_with(f, c) for f in DATE_FORMATS])))
    return F.coalesce(parse_by_name(own_format, c), F.when(F.size(readings) == 1, F.get(readings, F.lit(0))))


def read_again(rows: DataFrame, group: str, dates: list[str], numbers: list[str]) -> DataFrame:
    """``rows`` with a struct ``again`` that holds new readings of the text columns ``dates`` and ``numbers``.

    Each group (a file) has its own format per date column: the one that reads most
    of its values, ties by list order.
    """
    readings = [read_amount(col(c)).alias(c) for c in numbers]
    known = rows
    if dates:
        values = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in dates]))
        scores = score_date_formats(rows.select(group, values).where("value IS NOT NULL"), [group])
        named = F.map_from_entries(F.collect_list(F.struct("column_name", "best_format")))
        formats = stored(scores.where("best_format IS NOT NULL").groupBy(group).agg(named.alias("own_formats")), "date_formats")
        known = rows.join(formats, group, "left")
        readings += [read_date(F.col("own_formats")[c], col(c)).alias(c) for c in dates]
    return known.select(*[col(c) for c in rows.columns], F.struct(*readings).alias("again"))
