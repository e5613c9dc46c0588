"""Column naming, missing-value handling and column roles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lower-case name fragments that mark a numeric column as a likely measure.
MEASURE_KEYWORDS = ("sales", "revenue", "amount", "profit", "price", "total", "units", "qty", "quantity")


def q(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_temporal(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))


def role_of(dtype: T.DataType) -> str:
    """'date', 'numeric' or 'categorical'; booleans and nested types are categorical."""
    if is_temporal(dtype):
        return "date"
    if is_numeric(dtype):
        return "numeric"
    return "categorical"


def clean_value(name: str, dtype: T.DataType) -> Column:
    """The column with floating NaN turned into NULL (NaN means missing here)."""
    c = col(name)
    if is_floating(dtype):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def is_missing(name: str, dtype: T.DataType) -> Column:
    c = col(name)
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def likely_measures(names_and_roles: list[tuple[str, str]]) -> set[str]:
    """Numeric columns whose name suggests a measure; all numeric ones when none does."""
    numeric = [n for n, r in names_and_roles if r == "numeric"]
    hits = {n for n in numeric if any(k in n.lower() for k in MEASURE_KEYWORDS)}
    return hits or set(numeric)


def unique_names(names: list[str], taken: list[str] = ()) -> list[str]:
    """Suffix later case-insensitive repeats with _2, _3, ... (Spark ignores case).

    ``taken`` are names already in use that must not be produced.
    """
    seen: dict[str, int] = {t.lower(): 1 for t in taken}
    taken = {t.lower() for t in taken}
    out = []
    for n in names:
        key = n.lower()
        if key not in seen and key not in taken:
            seen[key] = 1
            taken.add(key)
            out.append(n)
            continue
        k = seen.get(key, 1)
        while True:
            k += 1
            cand = f"{n}_{k}"
            if cand.lower() not in taken:
                break
        seen[key] = k
        taken.add(cand.lower())
        out.append(cand)
    return out
