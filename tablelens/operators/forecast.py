"""Linear-trend forecasts of calendar series, optionally many series at once.

A series is resampled by calendar period (see ``aggregates.trend``),
numbered from 0, and fitted with ordinary least squares of value on
period number.  The fit is two aggregates (``regr_slope`` and
``regr_intercept``), so fitting one series or a million grouped series
is the same plan.  Predictions are floored at 0 (sales cannot be
negative) and dated at period ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.aggregates import nth_period_label_after, trend

TOO_SHORT = "A trend needs values in two periods or more."


def forecast_history(
    df: DataFrame, date_col: str, value_col: str, freq: str = "month", agg: str = "sum",
    keys: list[str] = (), require_two: bool = True,
) -> DataFrame:
    """The numbered series a forecast is fitted on: keys..., period, period_index, value.

    Under ``sum`` empty periods are 0 and stay; under ``mean`` they are
    dropped and the rest renumbered without gaps.  For a single series
    (no keys) fewer than two periods raises an error when the result is
    computed; grouped series are kept and judged by the fit.
    """
    keys = list(keys)
    series = trend(df, date_col, value_col, freq, agg, keys).where(F.col("value").isNotNull())
    if require_two and not keys:
        # One row for the whole calendar, also when it is empty, so that the check always runs.
        whole = series.agg(F.sort_array(F.collect_list(F.struct("period", "value"))).alias("s"))
        checked = F.when(F.size("s") < 2, F.raise_error(F.lit(TOO_SHORT))).otherwise(F.col("s"))
        numbered = whole.select(F.posexplode(checked).alias("i", "x"))
        return numbered.select("x.period", F.col("i").cast("bigint").alias("period_index"), "x.value")
    w = Window.partitionBy(*keys).orderBy("period")
    out = series.withColumn("period_index", (F.row_number().over(w) - 1).cast("bigint"))
    return out.select(*keys, "period", "period_index", "value")


def fit_line(history: DataFrame, keys: list[str] = ()) -> DataFrame:
    """OLS line value = intercept + slope * period_index, per series.

    Columns: keys..., n_periods, slope, intercept, mean, max_abs, last_period.
    Slope and intercept are NULL for a series of fewer than two periods.
    """
    return history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.regr_slope("value", "period_index").alias("slope"),
        F.regr_intercept("value", "period_index").alias("intercept"),
        F.avg("value").alias("mean"),
        F.max(F.abs("value")).alias("max_abs"),
        F.max("period").alias("last_period"),
    )


def predict(fit: DataFrame, k: Column, freq: str) -> tuple[Column, Column]:
    """(period, value) of the k-th period after the last one, floored at 0."""
    index = F.col("n_periods") - 1 + k
    value = F.greatest(F.col("intercept") + F.col("slope") * index, F.lit(0.0))
    return nth_period_label_after(F.col("last_period"), k, freq), value


def forecast_next(fit: DataFrame, h: int = 1, freq: str = "month", keys: list[str] = ()) -> DataFrame:
    """The next h periods of each fitted series: keys..., period, value."""
    if h < 1:
        raise ValueError("h must be 1 or more")
    steps = fit.where(F.col("slope").isNotNull()).select("*", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("k"))
    period, value = predict(steps, F.col("k"), freq)
    return steps.select(*keys, period.alias("period"), value.alias("value"))


def direction(slope: Column, max_abs: Column) -> Column:
    """'increasing', 'decreasing' or 'flat' (a slope within float noise of 0 is flat)."""
    flat = F.abs(slope) <= F.lit(1e-12) * max_abs
    return F.when(flat, "flat").when(slope > 0, "increasing").when(slope < 0, "decreasing").otherwise("flat")


def pct_per_period(slope: Column, mean: Column) -> Column:
    return F.when(mean == 0, F.lit(0.0)).otherwise(slope / mean * 100)


def forecast_summary(fit: DataFrame, value_name: str, freq: str = "month") -> DataFrame:
    """One sentence per series with direction, % change per period and next value.

    Percent to 1 decimal, next value to 2 decimals with thousands
    separators; both rounded half to even on the exact binary value.
    """
    _, nxt = predict(fit, F.lit(1), freq)
    pct = pct_per_period(F.col("slope"), F.col("mean"))
    d = direction(F.col("slope"), F.col("max_abs"))
    pct_text = F.regexp_replace(F.format_number(F.col("pct"), 1), ",", "")
    sentence = F.concat(
        F.lit("Based on "), F.col("n_periods").cast("string"),
        F.lit(f" historical periods, the trend for '{value_name}' is "), F.col("direction"),
        F.lit(", changing by approximately "), pct_text,
        F.lit("% per period on average. The forecasted value for the next period is "),
        F.format_number(F.col("next_value"), 2), F.lit("."),
    )
    return (
        fit.where(F.col("slope").isNotNull())
        .select("n_periods", d.alias("direction"), pct.alias("pct"), nxt.alias("next_value"))
        .select("n_periods", "direction", F.col("pct").alias("pct_per_period"), "next_value", sentence.alias("summary"))
    )


def forecast_series(history: DataFrame, nxt: DataFrame, keys: list[str] = ()) -> DataFrame:
    """History ('Actual') and forecast ('Forecast') as one labelled series."""
    a = history.select(*keys, "period", "value", F.lit("Actual").alias("series"))
    f = nxt.select(*keys, "period", "value", F.lit("Forecast").alias("series"))
    return a.unionByName(f)


def forecast_by_group(df: DataFrame, date_col: str, value_col: str, keys: list[str], freq: str = "month") -> DataFrame:
    """Fit and forecast the next period of every group's series in one job.

    Each group's calendar runs from its own first to last period with
    data (empty periods 0).  Groups with fewer than two periods are
    'insufficient' with NULL numbers; every group of ``df`` gets a row.
    """
    history = forecast_history(df, date_col, value_col, freq, "sum", keys, require_two=False)
    fit = fit_line(history, keys)
    groups = df.select(*keys).distinct()
    period, value = predict(fit, F.lit(1), freq)
    ok = F.col("n_periods") >= 2
    fitted = fit.select(
        *keys, "n_periods", "slope", "intercept", period.alias("next_period"), value.alias("next_value"),
        direction(F.col("slope"), F.col("max_abs")).alias("direction"),
        pct_per_period(F.col("slope"), F.col("mean")).alias("pct_per_period"),
    )
    out = groups.join(fitted, keys, "left").withColumn("n_periods", F.coalesce("n_periods", F.lit(0)).cast("bigint"))
    cols = ["slope", "intercept", "next_period", "next_value", "direction", "pct_per_period"]
    return out.select(
        *keys, "n_periods",
        *[F.when(ok, F.col(c)).alias(c) for c in cols],
        F.when(ok, F.lit("ok")).otherwise(F.lit("insufficient")).alias("status"),
    )


def backtest(history: DataFrame, keys: list[str] = ()) -> DataFrame:
    """Rolling-origin one-step backtest of the linear forecast.

    For every cutoff c from 2 to n-1 the line is fitted on periods
    0..c-1 only and period c is predicted (floored at 0).  The prefix
    fits come from running sums, so there is no pairing of cutoffs with
    periods: with x = 0..c-1, Sx and Sxx are closed forms and Sy and
    Sxy are running sums over the ordered series.
    """
    w = Window.partitionBy(*keys).orderBy("period_index").rowsBetween(Window.unboundedPreceding, -1)
    c = F.col("period_index").cast("double")
    s = history.select(
        *keys, "period", "period_index", "value",
        F.sum("value").over(w).alias("sy"),
        F.sum(F.col("value") * F.col("period_index")).over(w).alias("sxy"),
    ).where(F.col("period_index") >= 2)
    sx = c * (c - 1) / 2
    sxx = (c - 1) * c * (2 * c - 1) / 6
    slope = (F.col("sxy") - sx * F.col("sy") / c) / (sxx - sx * sx / c)
    intercept = (F.col("sy") - slope * sx) / c
    predicted = F.greatest(intercept + slope * c, F.lit(0.0))
    return s.select(
        *keys, "period", F.col("value").alias("actual"), predicted.alias("predicted"),
    ).withColumn("abs_error", F.abs(F.col("predicted") - F.col("actual")))
