"""Jobs over the stored tables, compared with DuckDB SQL stating the same result."""

import math
import os

import duckdb
import pytest

from tablelens.plans import ledger, replies, uploads

REGISTER_CASES = {
    "trend_day": "DAILY_GROSS_SALES_SQL", "trend_week": "WEEKLY_GROSS_SALES_SQL",
    "trend_month": "MONTHLY_GROSS_SALES_SQL", "trend_quarter": "QUARTERLY_GROSS_SALES_SQL",
    "trend_year": "YEARLY_GROSS_SALES_SQL", "category_totals": "REGION_GROSS_SALES_SQL",
    "category_top_n": "TOP_STORES_SQL", "category_bottom_n": "BOTTOM_STORES_SQL", "auto_series": "AUTO_SERIES_SQL",
    "overview": "OVERVIEW_SQL", "numeric_summary": "NUMERIC_SUMMARY_SQL",
    "categorical_summary": "CATEGORICAL_SUMMARY_SQL", "missing_report": "MISSING_REPORT_SQL",
    "iqr_outliers": "IQR_OUTLIERS_SQL", "correlation_matrix": "CORRELATION_MATRIX_SQL",
    "forecast_history": "FORECAST_HISTORY_SQL", "forecast_fit": "FORECAST_FIT_SQL",
    "sql_filter_project": "PROMO_REPORTS_OF_BIG_STORES_SQL", "sql_group_having": "BUSY_REGISTERS_SQL",
    "sql_top_k": "REPORTS_RANKED_11_TO_20_SQL", "sql_self_join": "DAY_TOTAL_VS_WEEK_BEFORE_SQL",
    "sql_subquery_cte": "STORES_AGAINST_AVERAGE_SQL",
    "sql_set_ops": "PROMO_WITHOUT_ADS_SQL", "sql_scalar_functions": "REPORT_FIELDS_SQL",
}
ORDERED = {"category_totals", "category_top_n", "category_bottom_n", "missing_report", "sql_top_k"}


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if hasattr(v, "isoformat"):
        return str(v)[:19]
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(sf001, f)}'")
    return con


def compare(rows, expected, ordered):
    a = [tuple(norm(x) for x in r) for r in rows]
    b = [tuple(norm(x) for x in r) for r in expected]
    if ordered:
        assert a == b
    else:
        assert sorted(map(repr, a)) == sorted(map(repr, b))


LEDGER_CASES = {
    "drop_empty_rows": ledger.DROP_EMPTY_ROWS_SQL, "drop_empty_columns": ledger.DROP_EMPTY_COLUMNS_SQL,
    "count_duplicates": ledger.COUNT_DUPLICATES_SQL, "drop_duplicates": ledger.DROP_DUPLICATES_SQL,
    "preview": ledger.PREVIEW_SQL, "coerce_numeric": ledger.COERCE_NUMERIC_SQL,
    "parse_dates": ledger.PARSE_ISO_DATES_SQL, "trim_strings": ledger.TRIM_STRINGS_SQL,
}


@pytest.mark.parametrize("job", sorted(LEDGER_CASES))
def test_ledger_job_matches_sql(spark, sf001, duck, job):
    df = getattr(ledger, job)(spark, sf001)
    compare(df.collect(), duck.execute(LEDGER_CASES[job]).fetchall(), job == "preview")


OTHER_CASES = {
    (uploads, "route_uploads"): uploads.ROUTE_UPLOADS_SQL,
    (replies, "strip_sql_fences"): replies.SQL_STATEMENTS_SQL,
}


@pytest.mark.parametrize("module,job", sorted(OTHER_CASES, key=lambda k: k[1]))
def test_other_job_matches_sql(spark, sf001, duck, module, job):
    df = getattr(module, job)(spark, sf001)
    compare(df.collect(), duck.execute(OTHER_CASES[(module, job)]).fetchall(), False)


def test_clean_ledger_is_consistent(spark, sf001):
    cleaned = ledger.clean_ledger(spark, sf001)
    audit = [r["message"] for r in ledger.cleaning_audit(spark, sf001).collect()]
    n = cleaned.count()
    assert audit[0].endswith(f"Cleaned shape: {n} rows x {len(cleaned.columns) - 2} cols")
    assert cleaned.select("upload_id", "line_no").distinct().count() == n
    assert dict(cleaned.dtypes)["order_date"] == "timestamp_ntz" and dict(cleaned.dtypes)["revenue"] == "double"
    q = ledger.quarantine_unparsed_cells(spark, sf001)
    assert q.where("raw_value IS NULL").count() == 0
