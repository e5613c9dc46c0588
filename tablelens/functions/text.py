"""Text cell normalisation as native column expressions.

Trimming follows Python's notion of white space (``str.strip``), which
is wider than Spark's ``trim`` (spaces only): it includes tabs,
newlines, no-break spaces, the ideographic space and the separators
U+001C-U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (all lie below U+3001).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Cell texts a CSV reader treats as missing, matched exactly and before trimming.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Typographic characters mapped to ASCII before text is reduced to Latin-1.
LATIN1_REPLACEMENTS = {
    "\u2018": "'", "\u2019": "'",
    "\u201c": '"', "\u201d": '"',
    "\u2013": "-", "\u2014": "--",
    "\u2026": "...",
    "\u2022": "-", "\u25cf": "-", "\u25e6": "-", "\u2023": "-",
    "\u00a0": " ",
    "\u2192": "->", "\u2190": "<-",
}

UNSUPPORTED_FILE_MESSAGE = "Unsupported file type. Please upload a CSV or Excel file."


_WS_CHARS = list(WHITESPACE)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Python ``str.strip`` semantics).

    Spark's trim with a character set scans the whole string, so it only
    runs on the few cells whose first or last character is white space.
    """
    padded = F.left(c, F.lit(1)).isin(_WS_CHARS) | F.right(c, F.lit(1)).isin(_WS_CHARS)
    return F.when(padded, F.btrim(c, F.lit(WHITESPACE))).otherwise(c)


def rstrip_ws(c: Column) -> Column:
    return F.when(F.right(c, F.lit(1)).isin(_WS_CHARS), F.rtrim(c, F.lit(WHITESPACE))).otherwise(c)


def clean_cell(c: Column) -> Column:
    """Trimmed text; the bare text 'nan' becomes NULL, '' stays ''."""
    return F.nullif(strip_ws(c), F.lit("nan"))


def missing_token_to_null(c: Column) -> Column:
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def to_latin1(c: Column) -> Column:
    """Map typographic characters to ASCII, then drop everything above U+00FF.

    NULL becomes ''. Applying it twice changes nothing.
    """
    out = F.coalesce(c, F.lit(""))
    singles = {k: v for k, v in LATIN1_REPLACEMENTS.items() if len(v) == 1}
    out = F.translate(out, "".join(singles), "".join(singles.values()))
    for bad, good in LATIN1_REPLACEMENTS.items():
        if len(good) > 1:
            out = F.replace(out, F.lit(bad), F.lit(good))
    return F.regexp_replace(out, r"[^\x00-\xFF]", "")


def dropped_by_latin1(c: Column) -> Column:
    """How many characters ``to_latin1`` deletes: those above U+00FF with no mapping."""
    keep = r"[\x00-\xFF" + "".join(LATIN1_REPLACEMENTS) + "]"
    return F.char_length(F.regexp_replace(c, keep, ""))


def strip_markdown(c: Column) -> Column:
    """Remove bold, then italic, then leading heading markers.

    Matches are the shortest, scanned left to right and never cross a
    newline (``(?d)`` makes ``\\n`` the only line terminator, as in Python).
    A heading marker is a run of '#' at a line start and the spaces after it.
    """
    out = F.regexp_replace(c, r"(?d)\*\*(.*?)\*\*", "$1")
    out = F.regexp_replace(out, r"(?d)\*(.*?)\*", "$1")
    return F.regexp_replace(out, r"(?md)^#+ *", "")


def plain_text(c: Column) -> Column:
    """Report body text: Latin-1 mapping, then markdown removal."""
    return to_latin1(strip_markdown(to_latin1(c)))


def strip_sql_fences(c: Column) -> Column:
    """Bare statement text from a model reply: no code fences, no trailing ';'."""
    out = F.regexp_replace(F.coalesce(c, F.lit("")), r"```sql|```", "")
    out = strip_ws(out)
    out = F.regexp_replace(out, r";+$", "")
    return strip_ws(out)
