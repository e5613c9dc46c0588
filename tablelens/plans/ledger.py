"""Jobs over ``ledger_rows``: text cells of uploads that arrived pre-split.

The ledger is the landing table of every uploaded sales file, cells
exactly as typed.  ``clean_ledger_tables`` cleans it once (see
``operators.cleaning``) and writes three tables below the shared
folder: the cleaned rows, the quarantined cells and the audit log.
The question-style jobs (best region, weakest products, top customers,
monthly revenue, next month's forecast) read the cleaned table.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import col
from tablelens.functions.dates import parse_with
from tablelens.functions.text import dropped_by_latin1, strip_ws, to_latin1
from tablelens.operators import aggregates, cleaning, forecast, group_profiles, profiling, recovery, reports, spellings
from tablelens.sources.tables import new_run_dir, read_table, table_path

LEDGER_KEYS = ["upload_id", "line_no"]
# Text columns whose distinct counts are profiled approximately.
HIGH_CARDINALITY = ["customer", "product", "region", "channel", "order_date"]
NUMBERS = ["units", "unit_price", "revenue"]
NAMES = ["region", "customer", "product", "category", "channel"]


def ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_rows")


def _data_columns(df: DataFrame) -> list[str]:
    return cleaning.data_columns(df, LEDGER_KEYS)


# ---------------------------------------------------------------- single steps


def trim_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text cell trimmed of white space; the bare text 'nan' becomes NULL."""
    df = ledger_rows(spark, tables_dir)
    return cleaning.trim_cells(df, _data_columns(df))


def drop_empty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows with at least one data cell present ('' counts as present)."""
    df = ledger_rows(spark, tables_dir)
    return cleaning.drop_empty_rows(df, _data_columns(df))


def drop_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which data columns are empty in every row and would be dropped."""
    df = ledger_rows(spark, tables_dir)
    return cleaning.column_fill(df, _data_columns(df))


def count_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct data tuples (raw text) and duplicates of the ledger."""
    df = ledger_rows(spark, tables_dir)
    return cleaning.count_duplicates(df, _data_columns(df))


def drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first row (smallest upload_id, line_no) of each set of equal raw rows."""
    df = ledger_rows(spark, tables_dir)
    return cleaning.drop_duplicates(df, _data_columns(df), LEDGER_KEYS, cleaning.key_ranges(df, LEDGER_KEYS))


def detect_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date score of each text column over its first 20 non-missing cleaned values.

    The values are those of the cleaning run (trimmed, repeats removed),
    read from the deduplicated table it wrote.
    """
    deduped = spark.read.parquet(clean_ledger_tables(spark, tables_dir)["deduplicated"])
    cols = cleaning.text_columns(deduped, _data_columns(deduped))
    return cleaning.score_date_formats(cleaning.first_values(deduped, cols, LEDGER_KEYS))


def parse_dates(spark: SparkSession, tables_dir: str, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """order_date parsed with one format; failures, impossible dates and junk become NULL."""
    df = ledger_rows(spark, tables_dir)
    return cleaning.parse_dates(
        df.select("upload_id", "line_no", F.col("order_date").alias("raw")), "raw", fmt, "order_ts"
    )


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text column: share of plain numbers over all rows and the resulting type."""
    df = ledger_rows(spark, tables_dir)
    cols = _data_columns(df)
    scores = cleaning.numeric_decision(cleaning.score_numbers(cleaning.trim_cells(df, cols), cols))
    return scores.where(F.col("non_null") > 0).select("column_name", "n_rows", "hits", "converted", "target_type")


def preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n ledger rows in file order (upload_id, line_no)."""
    return ledger_rows(spark, tables_dir).orderBy(*LEDGER_KEYS).limit(n)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null counts and approximate distinct counts of the busy text columns."""
    df = ledger_rows(spark, tables_dir)
    return profiling.approx_distinct_counts(cleaning.trim_cells(df, HIGH_CARDINALITY), HIGH_CARDINALITY)


def note_text_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text notes reduced to trimmed Latin-1 text, with the count of dropped characters."""
    df = ledger_rows(spark, tables_dir).select("upload_id", "line_no", "note").where(F.col("note").isNotNull())
    notes = df.dropDuplicates(LEDGER_KEYS)
    text = strip_ws(to_latin1(F.col("note")))
    return notes.select(
        "upload_id", "line_no", text.alias("note_text"), F.char_length(text).alias("n_chars"),
        dropped_by_latin1(F.col("note")).cast("int").alias("dropped_chars"),
    )


def audit_each_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every upload as its own file and report per upload what changed."""
    return cleaning.audit_by_group(ledger_rows(spark, tables_dir), "upload_id", LEDGER_KEYS)


def profile_each_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every upload as its own file and profile each column it keeps."""
    return group_profiles.profile_groups(ledger_rows(spark, tables_dir), "upload_id", LEDGER_KEYS)


def report_each_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every upload's report: overview, cleaning, and the summary and insights recorded for it."""
    return reports.report_sections(audit_each_upload(spark, tables_dir), read_table(spark, tables_dir, "uploads"),
                                   read_table(spark, tables_dir, "model_replies"))


# ---------------------------------------------------------------- whole cleaning run

_RUNS: dict[tuple, dict[str, str]] = {}
_LOCK = threading.Lock()


def _source_signature(spark: SparkSession, tables_dir: str) -> tuple:
    """Changes when a file of the ledger is added, removed or written again, in any store that Spark reads."""
    files = spark.read.format("binaryFile").load(table_path(tables_dir, "ledger_rows"))
    identity = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(identity)).first())


def clean_ledger_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Clean the whole ledger and write the cleaned rows, quarantine and audit.

    Returns the paths of the written tables.  Without ``out_dir`` a new
    folder below the shared folder is used, and within one Spark
    application a second call for the same unchanged source reuses the
    first run's tables (the cleaned table is the input of many questions).
    """
    sig = (spark.sparkContext.applicationId, tables_dir, _source_signature(spark, tables_dir))
    with _LOCK:
        if out_dir is None and sig in _RUNS:
            return _RUNS[sig]
        base = out_dir or new_run_dir(spark, "clean_ledger")
        paths = {name: f"{base}/{name}" for name in ("deduplicated", "cleaned", "quarantine", "audit", "conversions")}

        def materialize(df: DataFrame) -> DataFrame:
            df.write.mode("overwrite").parquet(paths["deduplicated"])
            return spark.read.parquet(paths["deduplicated"])

        result = cleaning.clean_table(ledger_rows(spark, tables_dir), LEDGER_KEYS, materialize)
        result.table.write.mode("overwrite").parquet(paths["cleaned"])
        result.quarantine.write.mode("overwrite").parquet(paths["quarantine"])
        result.audit.coalesce(1).write.mode("overwrite").parquet(paths["audit"])
        types = [(c, result.date_columns.get(c), result.numeric_columns.get(c)) for c in result.kept_columns]
        types = spark.createDataFrame(types, "column_name string, date_format string, number_type string")
        types.coalesce(1).write.mode("overwrite").parquet(paths["conversions"])
        if out_dir is None:
            _RUNS[sig] = paths
        return paths


def cleaned_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(clean_ledger_tables(spark, tables_dir)["cleaned"])


def clean_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ledger cleaned into typed rows (see operators.cleaning for the rules)."""
    return cleaned_ledger(spark, tables_dir)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered log of what cleaning the ledger did."""
    return spark.read.parquet(clean_ledger_tables(spark, tables_dir)["audit"]).orderBy("seq")


def quarantine_unparsed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-missing cleaned cells that failed their column's date or number conversion."""
    return spark.read.parquet(clean_ledger_tables(spark, tables_dir)["quarantine"])


def recover_lost_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned ledger with its dates and numbers read anew, each file's dates in the file's own format.

    Beside the ledger, ``cells/outcome=recovered`` lists the cells that cleaning had
    lost, and ``cells/outcome=unparsed`` those that no reading fits, with their text.
    """
    paths = clean_ledger_tables(spark, tables_dir)
    out = new_run_dir(spark, "recover_lost_values")
    types = {r["column_name"]: r for r in spark.read.parquet(paths["conversions"]).collect()}  # a row per column
    texts = spark.read.parquet(paths["deduplicated"]).select(*LEDGER_KEYS, *map(col, types))
    dates, numbers = [c for c in ["order_date"] if c in types], [c for c in NUMBERS if c in types]
    rows = recovery.read_again(texts, "upload_id", dates, numbers)

    def cleaned(c: str):
        if types[c]["date_format"]:
            return parse_with(types[c]["date_format"], col(c))
        return cleaning.to_number(col(c), types[c]["number_type"]) if types[c]["number_type"] else col(c)

    again = {c: F.col("again")[c] for c in dates + numbers}
    rows.select(*LEDGER_KEYS, *[again.get(c, cleaned(c)).alias(c) for c in types]).write.parquet(f"{out}/ledger")
    outcome = lambda c: F.when(again[c].isNull(), "unparsed").when(cleaned(c).isNull(), "recovered")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("raw_value"), outcome(c).alias("outcome")) for c in again])
    if again:
        lost = rows.select(*LEDGER_KEYS, F.inline(cells)).where("raw_value IS NOT NULL AND outcome IS NOT NULL")
        lost.write.partitionBy("outcome").parquet(f"{out}/cells")
    return spark.read.parquet(f"{out}/ledger")


def standard_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned ledger with one spelling per region, customer, product, category and channel.

    The replaced spellings are written beside it, with their standard and row counts.
    """
    out = new_run_dir(spark, "standard_spellings")
    df = cleaned_ledger(spark, tables_dir)
    names = cleaning.text_columns(df, [c for c in NAMES if c in df.columns])
    if not names:
        return df
    spellings.replaced_spellings(df, names).write.parquet(f"{out}/replaced")
    spellings.standardise(df, spark.read.parquet(f"{out}/replaced"), names).write.parquet(f"{out}/ledger")
    return spark.read.parquet(f"{out}/ledger")


def upload_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which files to fix: per upload, the share of its cells that failed conversion and the columns that lost most.

    Repeated rows count once, for the upload that keeps the row.
    """
    paths = clean_ledger_tables(spark, tables_dir)
    rows = spark.read.parquet(paths["deduplicated"])
    filled = sum((F.col(c).isNotNull().cast("int") for c in _data_columns(rows) if not c.startswith("_")), F.lit(0))
    cells = rows.groupBy("upload_id").agg(F.sum(filled).alias("n_cells"))
    lost = spark.read.parquet(paths["quarantine"]).groupBy("upload_id", "column_name").agg(F.count("*").alias("n"))
    most = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("order"), "column_name")))
    lost = lost.groupBy("upload_id").agg(F.sum("n").alias("n_quarantined"), F.transform(most, lambda x: x["column_name"]).alias("lost_columns"))
    senders = read_table(spark, tables_dir, "uploads").select("upload_id", "uploader", "file_name")
    all_uploads = ledger_rows(spark, tables_dir).select("upload_id").distinct()
    joined = all_uploads.join(senders, "upload_id", "left").join(cells, "upload_id", "left").join(lost, "upload_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return joined.select(
        "upload_id", "uploader", "file_name", count("n_cells").alias("n_cells"), count("n_quarantined").alias("n_quarantined"),
        F.coalesce(F.try_divide("n_quarantined", "n_cells"), F.lit(0.0)).alias("quarantined_share"),
        F.coalesce("lost_columns", F.array().cast("array<string>")).alias("lost_columns"),
    )


# ---------------------------------------------------------------- questions over the cleaned ledger


def _revenue_by(spark, tables_dir, category: str) -> DataFrame:
    return aggregates.category_totals(cleaned_ledger(spark, tables_dir), category, "revenue")


def best_region(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Which region sells most: cleaned revenue per region, highest first."""
    return aggregates.rank_categories(_revenue_by(spark, tables_dir, "region"), n)


def weakest_products(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Which products perform worst: the n products with the lowest cleaned revenue."""
    return aggregates.rank_categories(_revenue_by(spark, tables_dir, "product"), n, ascending=True)


def top_customers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n customers with the highest cleaned revenue, with their row counts."""
    df = cleaned_ledger(spark, tables_dir).where(F.col("customer").isNotNull())
    totals = df.groupBy("customer").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).cast("double").alias("revenue"), F.count(F.lit(1)).alias("n_rows")
    )
    return totals.orderBy(F.desc("revenue"), F.asc("customer")).limit(n)


def monthly_revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cleaned revenue per region, every month of each region's span present."""
    df = cleaned_ledger(spark, tables_dir).where(F.col("region").isNotNull())
    return aggregates.trend(df, "order_date", "revenue", "month", "sum", keys=["region"])


def trend_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cleaned revenue per sales channel, every week of each channel's span present."""
    df = cleaned_ledger(spark, tables_dir).where(F.col("channel").isNotNull() & F.col("revenue").isNotNull())
    return aggregates.trend(df, "order_date", "revenue", "week", "sum", keys=["channel"])


def forecast_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict next month's sales: monthly cleaned revenue, its line and next month."""
    history = forecast.forecast_history(cleaned_ledger(spark, tables_dir), "order_date", "revenue", "month", "sum")
    nxt = forecast.forecast_next(forecast.fit_line(history), 1, "month")
    return forecast.forecast_series(history, nxt)


# ---------------------------------------------------------------- the same results in DuckDB SQL

_DATA = ["order_date", "region", "customer", "product", "category", "units", "unit_price", "revenue", "discount",
         "channel", "note", "unnamed_13"]
_WS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def _trimmed(c: str) -> str:
    return f"CASE WHEN trim({c}, '{_WS}') = 'nan' THEN NULL ELSE trim({c}, '{_WS}') END"


DROP_EMPTY_ROWS_SQL = f"SELECT * FROM ledger_rows WHERE coalesce({', '.join(_DATA)}) IS NOT NULL"

DROP_EMPTY_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS column_name, count({c}) AS non_null, count({c}) = 0 AS dropped FROM ledger_rows"
    for i, c in enumerate(_DATA)
)

COUNT_DUPLICATES_SQL = f"""
SELECT n_rows, n_distinct, n_rows - n_distinct AS duplicates
FROM (SELECT count(*) AS n_rows FROM ledger_rows),
     (SELECT count(*) AS n_distinct FROM (SELECT DISTINCT {', '.join(_DATA)} FROM ledger_rows))
"""

DROP_DUPLICATES_SQL = f"""
SELECT * FROM ledger_rows
QUALIFY row_number() OVER (PARTITION BY {', '.join(_DATA)} ORDER BY upload_id, line_no) = 1
"""

PREVIEW_SQL = "SELECT * FROM ledger_rows ORDER BY upload_id, line_no LIMIT 20"

TRIM_STRINGS_SQL = "SELECT upload_id, line_no, " + ", ".join(f"{_trimmed(c)} AS {c}" for c in _DATA) + " FROM ledger_rows"

_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
COERCE_NUMERIC_SQL = "WITH t AS (SELECT " + ", ".join(f"{_trimmed(c)} AS {c}" for c in _DATA) + " FROM ledger_rows)\n" + (
    "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE regexp_full_match({c}, '{_NUMBER}') OR regexp_full_match(lower({c}), '[+-]?(inf|infinity)')) AS hits,
  hits * 10 > count(*) * 9 AS converted,
  CASE WHEN NOT converted THEN NULL
       WHEN count(*) FILTER (WHERE regexp_full_match({c}, '[+-]?\\d+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL) = hits THEN 'bigint'
       ELSE 'double' END AS target_type
FROM t HAVING count({c}) > 0"""
        for c in _DATA
    )
)

PARSE_ISO_DATES_SQL = f"""
SELECT upload_id, line_no, order_date AS raw,
  CASE WHEN regexp_full_match(trim(order_date, '{_WS}'), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
       THEN try_strptime(trim(order_date, '{_WS}'), '%Y-%m-%d') END AS order_ts
FROM ledger_rows
"""
