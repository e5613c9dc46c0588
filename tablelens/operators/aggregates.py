"""The tables behind charts: calendar trends, category rankings, histograms.

Each operator aggregates first (partial aggregation on the map side, so
only one row per group and partition is shuffled) and only then joins
the small result to a calendar or a dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import clean_value, col, is_numeric, is_temporal

# Supported period names and their aliases.
PERIODS = {"day": "day", "d": "day", "week": "week", "w": "week", "month": "month", "me": "month", "m": "month",
           "quarter": "quarter", "qe": "quarter", "q": "quarter", "year": "year", "ye": "year", "y": "year"}
STEPS = {"day": "interval 1 day", "week": "interval 7 days", "month": "interval 1 month",
         "quarter": "interval 3 months", "year": "interval 12 months"}
# Aggregates whose value for an empty period is 0 rather than NULL.
ZERO_WHEN_EMPTY = {"sum", "count", "nunique"}


def period_name(freq: str) -> str:
    try:
        return PERIODS[freq.lower()]
    except KeyError:
        raise ValueError(f"unknown period {freq!r}; use one of {sorted(set(PERIODS.values()))}") from None


def period_start(d: Column, freq: str) -> Column:
    """First day of the calendar period holding date ``d`` (weeks start on Monday)."""
    p = period_name(freq)
    if p == "day":
        return F.to_date(d)
    return F.trunc(F.to_date(d), p)


def period_label(start: Column, freq: str) -> Column:
    """Label of a period: its last day (a week is labelled by its Sunday)."""
    p = period_name(freq)
    if p == "day":
        return start
    if p == "week":
        return F.date_add(start, 6)
    if p == "month":
        return F.last_day(start)
    if p == "quarter":
        return F.last_day(F.add_months(start, 2))
    return F.last_day(F.add_months(start, 11))


def period_before(start: Column, freq: str) -> Column:
    """Start of the period before the one starting at ``start``."""
    p = period_name(freq)
    if p == "day":
        return F.date_sub(start, 1)
    if p == "week":
        return F.date_sub(start, 7)
    return F.add_months(start, -{"month": 1, "quarter": 3, "year": 12}[p])


def nth_period_label_after(label: Column, k: Column, freq: str) -> Column:
    """The label k periods after ``label``."""
    p = period_name(freq)
    if p == "day":
        return F.date_add(label, k)
    if p == "week":
        return F.date_add(label, k * 7)
    months = {"month": 1, "quarter": 3, "year": 12}[p]
    return F.last_day(F.add_months(label, k * months))


def aggregate_expr(agg: str | Column, value: Column) -> Column:
    if isinstance(agg, Column):
        return agg
    a = agg.lower()
    fns = {
        "sum": F.sum, "mean": F.avg, "avg": F.avg, "median": F.median, "min": F.min, "max": F.max,
        "count": F.count, "std": F.stddev_samp, "nunique": F.count_distinct,
    }
    if a not in fns:
        raise ValueError(f"unknown aggregate {agg!r}; use one of {sorted(fns)}")
    return fns[a](value)


def trend(
    df: DataFrame, date_col: str, value_col: str, freq: str = "month", agg: str | Column = "sum",
    keys: list[str] = (), keep_empty: bool = True,
) -> DataFrame:
    """Aggregate ``value_col`` by calendar period of ``date_col``.

    Rows missing the date or the value (NULL or NaN) are dropped first.
    With ``keep_empty`` every period from the first to the last with data
    is present (per group of ``keys``): empty periods are 0 for sum, count
    and nunique, NULL otherwise.  Columns: keys..., period (label), value.
    """
    keys = list(keys)
    vtype = df.schema[value_col].dataType
    value = clean_value(value_col, vtype)
    kept = df.select(*[col(k) for k in keys], col(date_col).alias("_d"), value.alias("_v")).where(
        F.col("_d").isNotNull() & F.col("_v").isNotNull()
    )
    grouped = kept.groupBy(*keys, period_start(F.col("_d"), freq).alias("start")).agg(
        aggregate_expr(agg, F.col("_v")).cast("double").alias("value")
    )
    if keep_empty:
        # Each present period emits itself and the empty periods up to the
        # next present one (a window over one row per period), so the table
        # is scanned and shuffled once and no calendar join is needed.
        nxt = F.lead("start").over(Window.partitionBy(*keys).orderBy("start"))
        until = F.when(nxt.isNull(), F.col("start")).otherwise(period_before(nxt, freq))
        step = F.expr(STEPS[period_name(freq)])
        filled = grouped.withColumn("_until", until).select(
            *keys, "value", F.posexplode(F.sequence(F.col("start"), F.col("_until"), step)).alias("_i", "_p"))
        empty = F.lit(0.0) if isinstance(agg, str) and agg.lower() in ZERO_WHEN_EMPTY else F.lit(None).cast("double")
        grouped = filled.select(*keys, F.col("_p").alias("start"),
                                F.when(F.col("_i") == 0, F.col("value")).otherwise(empty).alias("value"))
    return grouped.select(*keys, period_label(F.col("start"), freq).alias("period"), "value")


def category_totals(df: DataFrame, category_col: str, value_col: str, agg: str = "sum") -> DataFrame:
    """Aggregate a value by category, largest first (ties by category).

    Missing categories are dropped; a category whose values are all
    missing sums to 0.
    """
    vtype = df.schema[value_col].dataType
    out = df.where(col(category_col).isNotNull()).groupBy(col(category_col).alias("category")).agg(
        aggregate_expr(agg, clean_value(value_col, vtype)).cast("double").alias("value")
    )
    if agg in ZERO_WHEN_EMPTY:
        out = out.withColumn("value", F.coalesce("value", F.lit(0.0)))
    return out


def rank_categories(totals: DataFrame, n: int | None = 10, ascending: bool = False) -> DataFrame:
    """The first n categories by value (then category ascending); n of 0 or None keeps all.

    With a limit Spark plans a top-n selection per partition
    (TakeOrderedAndProject) rather than a full sort.
    """
    order = [F.asc("value") if ascending else F.desc("value"), F.asc("category")]
    ranked = totals.orderBy(*order)
    return ranked.limit(n) if n else ranked


def histogram(df: DataFrame, value_col: str, bins: int = 30) -> DataFrame:
    """Counts of the finite values of a column in ``bins`` equal-width bins.

    Bin b covers [min + (b-1)w, min + bw) and the last bin also holds the
    maximum.  A constant column gives one bin holding every value.
    Edges are computed once and each value is placed against those same
    edges, so rounding can never put a value in a bin whose range does
    not contain it.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    vtype = df.schema[value_col].dataType
    v = clean_value(value_col, vtype).cast("double")
    finite = df.select(v.alias("v")).where(F.col("v").isNotNull() & (F.abs("v") < float("inf")))
    spark = df.sparkSession
    # One global aggregate decides the bin edges; its single row comes back as numbers.
    lo, hi = finite.agg(F.min("v"), F.max("v")).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, lower_edge double, upper_edge double, n bigint")
    nb = 1 if lo == hi else bins
    w = (hi - lo) / nb
    edges = spark.range(1, nb + 1).select(F.col("id").cast("int").alias("bin")).select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower_edge"),
        F.when(F.col("bin") == nb, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper_edge"),
    )
    guess = F.floor((F.col("v") - F.lit(lo)) / F.lit(w)).cast("int") + 1 if w > 0 else F.lit(1)
    placed = finite.select("v", F.least(F.greatest(guess, F.lit(1)), F.lit(nb)).alias("b0"))
    lower = F.lit(lo) + (F.col("b0") - 1) * F.lit(w)
    upper = F.lit(lo) + F.col("b0") * F.lit(w)
    b = (
        F.when((F.col("b0") > 1) & (F.col("v") < lower), F.col("b0") - 1)
        .when((F.col("b0") < nb) & (F.col("v") >= upper), F.col("b0") + 1)
        .otherwise(F.col("b0"))
    )
    counts = placed.groupBy(b.alias("bin")).agg(F.count("*").alias("n"))
    return edges.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"), "lower_edge", "upper_edge", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def auto_series(df: DataFrame) -> DataFrame:
    """Pick a chartable (kind, x, y) series from any result by its column types.

    A date or timestamp column plus a numeric one (booleans count as
    numeric) gives a 'line' of the first of each; otherwise a text-like
    column plus a numeric one gives a 'bar'.  Anything else, or fewer
    than two columns, gives no rows.
    """
    fields = df.schema.fields
    empty = df.sparkSession.createDataFrame([], "kind string, x string, y double")
    if len(fields) < 2:
        return empty
    dates = [f for f in fields if is_temporal(f.dataType)]
    numeric = [f for f in fields if is_numeric(f.dataType) or isinstance(f.dataType, T.BooleanType)]
    others = [f for f in fields if f not in dates and f not in numeric]
    if not numeric:
        return empty
    yf = numeric[0]
    y = clean_value(yf.name, yf.dataType).cast("double") if not isinstance(yf.dataType, T.BooleanType) else col(yf.name).cast("double")
    if dates:
        xf = dates[0]
        x = F.date_format(col(xf.name), "yyyy-MM-dd") if isinstance(xf.dataType, T.DateType) else F.date_format(
            col(xf.name), "yyyy-MM-dd'T'HH:mm:ss")
        return df.select(F.lit("line").alias("kind"), x.alias("x"), y.alias("y"))
    if others:
        return df.select(F.lit("bar").alias("kind"), col(others[0].name).cast("string").alias("x"), y.alias("y"))
    return empty
