"""Jobs over the stores' daily register reports (``register_days``, ``stores``).

Charts, profiles, forecasts and the SQL acceptance queries of the
typed register table.  Every job takes the folder holding the tables
and returns a DataFrame.  NaN in a measure counts as missing.
Constants ending in ``_SQL`` state the same results in DuckDB's dialect
over tables registered under their own names; the tests compare the
jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import clean_value
from tablelens.operators import aggregates, forecast, profiling
from tablelens.operators.sql import run_sql
from tablelens.plans.sqlfiles import sql_text
from tablelens.sources.tables import read_table

# Measures of a register report, in table order.
MEASURES = ["visitors", "transactions", "units", "gross_sales", "returns_amount", "discount_amount", "ad_spend",
            "temperature_c"]


def register_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "register_days")


def stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stores")


# ---------------------------------------------------------------- trends


def _gross_trend(spark, tables_dir, freq, agg="sum"):
    return aggregates.trend(register_days(spark, tables_dir), "business_day", "gross_sales", freq, agg)


def trend_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily gross sales of all stores, every day from first to last, empty days 0."""
    return _gross_trend(spark, tables_dir, "day")


def trend_week(spark: SparkSession, tables_dir: str, agg: str = "sum") -> DataFrame:
    """Weekly (Monday to Sunday) gross sales labelled by the Sunday."""
    return _gross_trend(spark, tables_dir, "week", agg)


def trend_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly gross sales labelled by month end."""
    return _gross_trend(spark, tables_dir, "month")


def trend_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly gross sales labelled by quarter end."""
    return _gross_trend(spark, tables_dir, "quarter")


def trend_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly gross sales labelled by 31 December."""
    return _gross_trend(spark, tables_dir, "year")


def _trend_sql(start: str, label: str, step: str) -> str:
    return f"""
WITH kept AS (
  SELECT {start} AS s, gross_sales AS v FROM register_days
  WHERE business_day IS NOT NULL AND gross_sales IS NOT NULL AND NOT isnan(gross_sales)
), g AS (SELECT s, sum(v) AS value FROM kept GROUP BY s),
cal AS (
  SELECT CAST(unnest(generate_series((SELECT min(s) FROM g), (SELECT max(s) FROM g), INTERVAL {step})) AS DATE) AS s
)
SELECT CAST({label.replace('START', 'cal.s')} AS DATE) AS period, CAST(coalesce(g.value, 0) AS DOUBLE) AS value
FROM cal LEFT JOIN g ON g.s = cal.s
"""


DAILY_GROSS_SALES_SQL = _trend_sql("business_day", "START", "1 DAY")
WEEKLY_GROSS_SALES_SQL = _trend_sql("CAST(date_trunc('week', business_day) AS DATE)", "START + INTERVAL 6 DAY", "7 DAY")
MONTHLY_GROSS_SALES_SQL = _trend_sql("CAST(date_trunc('month', business_day) AS DATE)", "last_day(START)", "1 MONTH")
QUARTERLY_GROSS_SALES_SQL = _trend_sql(
    "CAST(date_trunc('quarter', business_day) AS DATE)", "last_day(START + INTERVAL 2 MONTH)", "3 MONTH")
YEARLY_GROSS_SALES_SQL = _trend_sql(
    "CAST(date_trunc('year', business_day) AS DATE)", "last_day(START + INTERVAL 11 MONTH)", "1 YEAR")


# ---------------------------------------------------------------- rankings


def _store_sums(spark, tables_dir) -> DataFrame:
    """Gross sales per store_id, aggregated before any join (one row per store)."""
    rd = register_days(spark, tables_dir)
    return rd.groupBy("store_id").agg(F.sum(clean_value("gross_sales", rd.schema["gross_sales"].dataType)).alias("v"))


def _store_dimension_totals(spark, tables_dir, attribute: str) -> DataFrame:
    dim = stores(spark, tables_dir).select("store_id", F.col(attribute).alias("category"))
    joined = _store_sums(spark, tables_dir).join(dim, "store_id", "inner").where(F.col("category").isNotNull())
    return joined.groupBy("category").agg(F.coalesce(F.sum("v"), F.lit(0.0)).alias("value"))


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total gross sales per store region, largest first (ties by region)."""
    return aggregates.rank_categories(_store_dimension_totals(spark, tables_dir, "region"), n=None)


def category_top_n(spark: SparkSession, tables_dir: str, n: int | None = 10) -> DataFrame:
    """The n store codes with the highest total gross sales (0 or None: all)."""
    return aggregates.rank_categories(_store_dimension_totals(spark, tables_dir, "store_code"), n=n)


def category_bottom_n(spark: SparkSession, tables_dir: str, n: int | None = 10) -> DataFrame:
    """The n store codes with the lowest total gross sales."""
    return aggregates.rank_categories(_store_dimension_totals(spark, tables_dir, "store_code"), n=n, ascending=True)


def _store_totals_sql(attribute: str) -> str:
    return f"""
SELECT s.{attribute} AS category, CAST(coalesce(sum(CASE WHEN isnan(r.gross_sales) THEN NULL ELSE r.gross_sales END), 0) AS DOUBLE) AS value
FROM register_days r JOIN stores s ON r.store_id = s.store_id
WHERE s.{attribute} IS NOT NULL
GROUP BY s.{attribute}
"""


REGION_GROSS_SALES_SQL = _store_totals_sql("region") + "ORDER BY value DESC, category"
TOP_STORES_SQL = _store_totals_sql("store_code") + "ORDER BY value DESC, category LIMIT 10"
BOTTOM_STORES_SQL = _store_totals_sql("store_code") + "ORDER BY value ASC, category LIMIT 10"


def histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Counts of gross sales per report in equal-width bins."""
    return aggregates.histogram(register_days(spark, tables_dir), "gross_sales", bins)


def auto_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart series picked for (business_day, register, gross_sales)."""
    return aggregates.auto_series(register_days(spark, tables_dir).select("business_day", "register", "gross_sales"))


AUTO_SERIES_SQL = """
SELECT 'line' AS kind, strftime(business_day, '%Y-%m-%d') AS x,
       CASE WHEN isnan(gross_sales) THEN NULL ELSE gross_sales END AS y
FROM register_days
"""


# ---------------------------------------------------------------- profiles


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of each register column: date, numeric or categorical, and likely measures."""
    return profiling.column_roles(register_days(spark, tables_dir))


def overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and missing cells of the register reports."""
    return profiling.overview(register_days(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each numeric register column."""
    return profiling.numeric_summary(register_days(spark, tables_dir))


def approx_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As numeric_summary, with sketch quartiles (rank error at most n/10000)."""
    return profiling.numeric_summary(register_days(spark, tables_dir), approx=True)


def categorical_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct values, top value and its count of the register and store text columns."""
    return profiling.categorical_summary({
        "register_days": register_days(spark, tables_dir),
        "stores": stores(spark, tables_dir),
    })


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and percentage of the register columns that have any."""
    return profiling.missing_report(register_days(spark, tables_dir))


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the 1.5-IQR fences per numeric register column (exact quartiles)."""
    return profiling.iqr_outliers(register_days(spark, tables_dir))


def approx_iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As iqr_outliers with sketch quartiles; counts are exact for the fences returned."""
    return profiling.iqr_outliers(register_days(spark, tables_dir), approx=True)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the register measures."""
    return profiling.correlation_matrix(register_days(spark, tables_dir), MEASURES)


def table_digest(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Shape, types, roles and first values of the register table, for a prompt."""
    return profiling.table_digest(register_days(spark, tables_dir), ["report_id", "reported_at"], n)


def store_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and measure: n, mean, exact quartiles and IQR outlier count."""
    return profiling.group_profile(register_days(spark, tables_dir), ["store_id"], MEASURES)


NUMERIC_COLUMNS = ["report_id", "store_id"] + MEASURES


def _unpivot_sql(columns: list[str]) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, CAST(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE {c} END AS DOUBLE) AS value FROM register_days"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


NUMERIC_SUMMARY_SQL = f"""
WITH long AS ({_unpivot_sql(NUMERIC_COLUMNS)})
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM long GROUP BY column_name
"""

IQR_OUTLIERS_SQL = f"""
WITH long AS ({_unpivot_sql(NUMERIC_COLUMNS)}),
q AS (
  SELECT column_name, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY column_name
),
f AS (SELECT column_name, n, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q WHERE n >= 4)
SELECT f.column_name, f.lower_fence, f.upper_fence,
       count(*) FILTER (WHERE l.value < f.lower_fence OR l.value > f.upper_fence) AS outlier_count
FROM f JOIN long l ON l.column_name = f.column_name
GROUP BY f.column_name, f.lower_fence, f.upper_fence
HAVING outlier_count > 0
"""

OVERVIEW_SQL = """
SELECT count(*) AS n_rows, 14 AS n_columns,
  CAST(sum((report_id IS NULL)::INT + (store_id IS NULL)::INT + (business_day IS NULL)::INT + (register IS NULL)::INT
   + (reported_at IS NULL)::INT + (visitors IS NULL)::INT + (transactions IS NULL)::INT
   + (units IS NULL OR isnan(units))::INT + (gross_sales IS NULL OR isnan(gross_sales))::INT
   + (returns_amount IS NULL OR isnan(returns_amount))::INT + (discount_amount IS NULL OR isnan(discount_amount))::INT
   + (ad_spend IS NULL OR isnan(ad_spend))::INT + (temperature_c IS NULL OR isnan(temperature_c))::INT
   + (promo IS NULL)::INT) AS BIGINT) AS missing_cells
FROM register_days
"""

CATEGORICAL_SUMMARY_SQL = """
WITH long AS (
  SELECT 'register_days' AS table_name, 'register' AS column_name, register AS value FROM register_days
  UNION ALL SELECT 'stores', 'store_code', store_code FROM stores
  UNION ALL SELECT 'stores', 'store_name', store_name FROM stores
  UNION ALL SELECT 'stores', 'region', region FROM stores
), counts AS (
  SELECT table_name, column_name, value, count(*) AS cnt FROM long WHERE value IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY cnt DESC, value) AS rn FROM counts
)
SELECT table_name, column_name, CAST(sum(cnt) AS BIGINT) AS n, count(*) AS n_unique,
       max(CASE WHEN rn = 1 THEN value END) AS top, max(CASE WHEN rn = 1 THEN cnt END) AS freq
FROM ranked GROUP BY table_name, column_name
"""


def _missing_sql() -> str:
    cols = {
        "report_id": False, "store_id": False, "business_day": False, "register": False, "reported_at": False,
        "visitors": False, "transactions": False, "units": True, "gross_sales": True, "returns_amount": True,
        "discount_amount": True, "ad_spend": True, "temperature_c": True, "promo": False,
    }
    parts = [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if fl else ''}) AS missing_count, count(*) AS n FROM register_days"
        for c, fl in cols.items()
    ]
    return (
        "WITH m AS (" + "\nUNION ALL\n".join(parts) + ")\n"
        "SELECT column_name, missing_count, round_even(missing_count * 100.0 / n, 2)::DOUBLE AS missing_pct\n"
        "FROM m WHERE missing_count > 0 ORDER BY missing_count DESC, column_name"
    )


MISSING_REPORT_SQL = _missing_sql()


def _corr_sql() -> str:
    parts = []
    for a in MEASURES:
        for b in MEASURES:
            ca = f"CASE WHEN isnan(CAST({a} AS DOUBLE)) THEN NULL ELSE CAST({a} AS DOUBLE) END"
            cb = f"CASE WHEN isnan(CAST({b} AS DOUBLE)) THEN NULL ELSE CAST({b} AS DOUBLE) END"
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
                f"CASE WHEN regr_count({ca}, {cb}) < 2 OR regr_sxx({ca}, {cb}) = 0 OR regr_syy({ca}, {cb}) = 0 THEN NULL "
                f"ELSE {'1.0' if a == b else f'corr({ca}, {cb})'} END AS corr FROM register_days"
            )
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()


# ---------------------------------------------------------------- forecasts


def forecast_history(spark: SparkSession, tables_dir: str, freq: str = "month", agg: str = "sum") -> DataFrame:
    """Numbered monthly (or weekly, quarterly) gross sales series a forecast is fitted on."""
    return forecast.forecast_history(register_days(spark, tables_dir), "business_day", "gross_sales", freq, agg)


def _fit(spark, tables_dir, freq="month"):
    return forecast.fit_line(forecast_history(spark, tables_dir, freq))


def forecast_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of monthly gross sales on period index."""
    return _fit(spark, tables_dir).select("n_periods", "slope", "intercept", "mean")


def forecast_next(spark: SparkSession, tables_dir: str, h: int = 1, freq: str = "month") -> DataFrame:
    """The next h periods of monthly gross sales, floored at 0."""
    if not 1 <= h <= 12:
        raise ValueError("h must be between 1 and 12")
    return forecast.forecast_next(_fit(spark, tables_dir, freq), h, freq)


def forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly gross sales trend in one sentence."""
    return forecast.forecast_summary(_fit(spark, tables_dir), "gross_sales")


def forecast_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History and next-month forecast of gross sales as one labelled series."""
    history = forecast_history(spark, tables_dir)
    return forecast.forecast_series(history, forecast.forecast_next(forecast.fit_line(history), 1))


def forecast_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's gross sales forecast for every store at once."""
    return forecast.forecast_by_group(register_days(spark, tables_dir), "business_day", "gross_sales", ["store_id"])


def store_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step-ahead errors of every store's monthly linear forecast, at every cutoff.

    Shows which stores' forecasts can be trusted: per store, monthly sums
    of gross sales from its first to last month (empty months 0), refit
    on months 0..c-1 for each cutoff c >= 2 and compared with month c.
    """
    history = forecast.forecast_history(
        register_days(spark, tables_dir), "business_day", "gross_sales", "month", "sum", ["store_id"], require_two=False
    )
    return forecast.backtest(history, ["store_id"])


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step-ahead errors of the monthly linear forecast at every cutoff."""
    return forecast.backtest(forecast_history(spark, tables_dir))


FORECAST_FIT_SQL = f"""
WITH h AS ({MONTHLY_GROSS_SALES_SQL}), i AS (SELECT value, row_number() OVER (ORDER BY period) - 1 AS idx FROM h)
SELECT count(*) AS n_periods, regr_slope(value, idx) AS slope, regr_intercept(value, idx) AS intercept, avg(value) AS mean
FROM i
"""

FORECAST_HISTORY_SQL = f"""
WITH h AS ({MONTHLY_GROSS_SALES_SQL})
SELECT period, row_number() OVER (ORDER BY period) - 1 AS period_index, value FROM h
"""


# ---------------------------------------------------------------- SQL


def _register_sql(spark, tables_dir, name: str) -> DataFrame:
    return spark.sql(sql_text(name), register_days=register_days(spark, tables_dir), stores=stores(spark, tables_dir))


def sql_filter_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filters and projections: promo reports of first-series stores with a size band."""
    return _register_sql(spark, tables_dir, "promo_reports_of_big_stores")


def sql_group_having(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grouping: busy registers with distinct stores, promo sales and store lists."""
    return _register_sql(spark, tables_dir, "busy_registers")


def sql_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordering with offset: reports ranked 11 to 20 by gross sales."""
    return _register_sql(spark, tables_dir, "reports_ranked_11_to_20")


def sql_self_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joins: each store's day total beside the same day a week earlier."""
    return _register_sql(spark, tables_dir, "day_total_vs_week_before")


def sql_subquery_cte(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subqueries: stores against the average store total, and stores without reports."""
    return _register_sql(spark, tables_dir, "stores_against_average")


def sql_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window functions: day rank, previous day and 7-day running sum per store."""
    return _register_sql(spark, tables_dir, "store_day_windows")


def sql_set_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set operations: store-days with promo but no ads, and ads but no promo."""
    return _register_sql(spark, tables_dir, "promo_without_ads")


def sql_scalar_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scalar functions: date, string, math and null functions per report."""
    return _register_sql(spark, tables_dir, "report_fields")


# Example question asked of the register table as 'data'.
EXAMPLE_QUESTION_SQL = """
SELECT register, count(*) AS n_reports, round(sum(gross_sales), 2) AS gross_sales
FROM data
WHERE gross_sales IS NOT NULL AND NOT isnan(gross_sales)
GROUP BY register
ORDER BY gross_sales DESC
"""


def sql_query(spark: SparkSession, tables_dir: str, statement: str = EXAMPLE_QUESTION_SQL) -> DataFrame:
    """Run one SELECT over the register reports exposed as 'data'; commands are refused."""
    return run_sql(spark, register_days(spark, tables_dir), statement)


PROMO_REPORTS_OF_BIG_STORES_SQL = """
SELECT DISTINCT r.report_id, s.store_code, r.business_day,
  CASE WHEN s.floor_area_m2 IS NULL THEN 'online' WHEN s.floor_area_m2 >= 1000 THEN 'large' ELSE 'small' END AS size_band
FROM register_days r JOIN stores s ON r.store_id = s.store_id
WHERE r.promo AND r.business_day BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AND s.store_code LIKE 'ST-0%'
  AND r.visitors IS NOT NULL AND r.gross_sales IS NOT NULL AND NOT isnan(r.gross_sales)
"""

BUSY_REGISTERS_SQL = """
SELECT register, count(*) AS n_reports, count(DISTINCT store_id) AS n_stores,
  sum(CASE WHEN isnan(gross_sales) THEN NULL ELSE gross_sales END) FILTER (WHERE promo) AS promo_sales,
  array_to_string(list_sort(list_distinct(list(store_id))), ',') AS store_list
FROM register_days GROUP BY register HAVING count(*) > 100
"""

REPORTS_RANKED_11_TO_20_SQL = """
SELECT report_id, store_id, gross_sales FROM (
  SELECT DISTINCT report_id, store_id, gross_sales FROM register_days
  WHERE gross_sales IS NOT NULL AND NOT isnan(gross_sales)
) ORDER BY gross_sales DESC, report_id LIMIT 10 OFFSET 10
"""

_DAY_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM register_days),
t AS (
  SELECT store_id, business_day,
         CAST(coalesce(sum(CASE WHEN isnan(gross_sales) THEN NULL ELSE gross_sales END), 0) AS DOUBLE) AS value
  FROM d GROUP BY store_id, business_day
)
"""

DAY_TOTAL_VS_WEEK_BEFORE_SQL = _DAY_TOTALS_SQL + """
SELECT t.store_id, t.business_day, t.value, p.value AS prior_value, t.value - p.value AS change
FROM t LEFT JOIN t p ON p.store_id = t.store_id AND p.business_day = t.business_day - INTERVAL 7 DAY
"""

STORE_DAY_WINDOWS_SQL = _DAY_TOTALS_SQL + """
SELECT store_id, business_day, value,
  CAST(dense_rank() OVER (PARTITION BY store_id ORDER BY value DESC) AS INT) AS rank_in_store,
  lag(value) OVER (PARTITION BY store_id ORDER BY business_day) AS prev_value,
  sum(value) OVER (PARTITION BY store_id ORDER BY business_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS sum_7d
FROM t
"""

STORES_AGAINST_AVERAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM register_days),
t AS (
  SELECT store_id, CAST(coalesce(sum(CASE WHEN isnan(gross_sales) THEN NULL ELSE gross_sales END), 0) AS DOUBLE) AS total
  FROM d GROUP BY store_id
)
SELECT s.store_id, t.total, coalesce(t.total > (SELECT avg(total) FROM t), false) AS above_average,
       EXISTS (SELECT 1 FROM register_days r WHERE r.store_id = s.store_id) AS has_reports
FROM stores s LEFT JOIN t ON s.store_id = t.store_id
"""

PROMO_WITHOUT_ADS_SQL = """
WITH a AS (SELECT DISTINCT store_id, business_day FROM register_days WHERE promo),
b AS (SELECT DISTINCT store_id, business_day FROM register_days WHERE ad_spend > 0 AND NOT isnan(ad_spend))
SELECT store_id, business_day, 'promo_only' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT store_id, business_day, 'ads_only' AS side FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

REPORT_FIELDS_SQL = """
SELECT report_id, strftime(business_day, '%Y-%m') AS month_text, strftime(business_day, '%a') AS weekday,
  replace(lower(register), '-', '') AS register_lc,
  CASE WHEN gross_sales IS NULL OR isnan(gross_sales) THEN NULL
       ELSE round(CAST(gross_sales - coalesce(returns_amount, 0) AS DECIMAL(38, 10)), 2)::DOUBLE END AS net,
  CAST(trunc(epoch(reported_at - CAST(business_day AS TIMESTAMP)) / 3600) AS BIGINT) AS lag_hours,
  CASE WHEN visitors IS NULL OR visitors = 0 THEN NULL ELSE transactions / visitors END AS per_visit
FROM (SELECT DISTINCT * FROM register_days)
"""
