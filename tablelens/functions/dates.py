"""Recognise dates written as text, one explicit format at a time.

Each format is a whole-value regular expression plus a rule that turns
its groups into a calendar date (and, for the date-time format, a time
of day).  Impossible dates such as 2024-02-30 become NULL because the
final step validates the calendar.  Bare years, times and spreadsheet
serials such as 45321 match no format.  Month names are the English
three-letter abbreviations in any case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


@dataclass(frozen=True)
class DateFormat:
    name: str
    pattern: str
    year: int
    month: int
    day: int
    month_is_name: bool = False
    has_time: bool = False


# Candidate formats in preference order; ties between formats go to the earlier one.
DATE_FORMATS: tuple[DateFormat, ...] = (
    DateFormat("yyyy-MM-dd", r"^(\d{4})-(\d{2})-(\d{2})$", 1, 2, 3),
    DateFormat(
        "yyyy-MM-dd HH:mm:ss",
        r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?$",
        1, 2, 3, has_time=True,
    ),
    DateFormat("yyyy/M/d", r"^(\d{4})/(\d{1,2})/(\d{1,2})$", 1, 2, 3),
    DateFormat("M/d/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 1, 2),
    DateFormat("d/M/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 2, 1),
    DateFormat("M-d-yyyy", r"^(\d{1,2})-(\d{1,2})-(\d{4})$", 3, 1, 2),
    DateFormat("d-M-yyyy", r"^(\d{1,2})-(\d{1,2})-(\d{4})$", 3, 2, 1),
    DateFormat("MMM d, yyyy", r"^([A-Za-z]{3}) (\d{1,2}), (\d{4})$", 3, 1, 2, month_is_name=True),
    DateFormat("d MMM yyyy", r"^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$", 3, 2, 1, month_is_name=True),
)

FORMATS_BY_NAME = {f.name: f for f in DATE_FORMATS}
# ISO date-time is also known by its 'T' spelling.
FORMATS_BY_NAME["yyyy-MM-dd'T'HH:mm:ss"] = DATE_FORMATS[1]


def _group(c: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(c, pattern, i)


def _month_number(text: Column) -> Column:
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(months, F.lower(text))


def parse_with(fmt: DateFormat | str, c: Column) -> Column:
    """Parse text ``c`` with one format into ``timestamp_ntz``; NULL when it does not fit."""
    if isinstance(fmt, str):
        if fmt not in FORMATS_BY_NAME:
            raise ValueError(f"unknown date format {fmt!r}; known: {sorted(FORMATS_BY_NAME)}")
        fmt = FORMATS_BY_NAME[fmt]
    p = fmt.pattern
    year = _group(c, p, fmt.year).try_cast("int")
    day = _group(c, p, fmt.day).try_cast("int")
    month = _month_number(_group(c, p, fmt.month)) if fmt.month_is_name else _group(c, p, fmt.month).try_cast("int")
    if fmt.has_time:
        hour = _group(c, p, 4).try_cast("int")
        minute = _group(c, p, 5).try_cast("int")
        sec_text = F.concat(
            F.coalesce(F.nullif(_group(c, p, 6), F.lit("")), F.lit("00")),
            F.lit("."),
            F.coalesce(F.nullif(_group(c, p, 7), F.lit("")), F.lit("0")),
        )
        seconds = sec_text.try_cast("decimal(16,6)")
    else:
        hour, minute, seconds = F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)")
    built = F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds)
    return F.when(c.rlike(p), built).otherwise(F.lit(None).cast("timestamp_ntz"))


def looks_like_date(c: Column) -> Column:
    """Whether text ``c`` has the form of some format, which takes 8 to 30 characters; its date may still be impossible."""
    return F.char_length(c).between(8, 30) & c.rlike("|".join(f.pattern for f in DATE_FORMATS))


def first_parse(c: Column, formats: tuple[DateFormat, ...] = DATE_FORMATS) -> Column:
    """Parse with the first format (in list order) that accepts the value."""
    return F.coalesce(*[parse_with(f, c) for f in formats])


def parse_by_name(name: Column, c: Column) -> Column:
    """Parse text ``c`` with the format that the column ``name`` names, row by row."""
    return F.coalesce(*[F.when(name == f.name, parse_with(f, c)) for f in DATE_FORMATS])
