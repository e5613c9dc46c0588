"""Jobs over received files: routing, CSV and workbook ingestion, replacement.

``uploads`` lists every received file; ``upload_lines`` holds the raw
lines of CSV uploads and ``sheet_cells`` the cells of workbook uploads.
The ingestion jobs write their long cell tables below the shared
folder, clustered by upload, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import Window

from tablelens.functions.numbers import is_integer_literal, is_number
from tablelens.functions.text import clean_cell
from tablelens.operators import cleaning, restatements
from tablelens.sources import csv_lines, sales, sheet_tables, uploads as up, workbooks
from tablelens.sources.tables import new_run_dir, read_table, stored, table_path


def _uploads(spark, tables_dir):
    return read_table(spark, tables_dir, "uploads")


def _lines(spark, tables_dir):
    return csv_lines.read_upload_lines(spark, table_path(tables_dir, "upload_lines"))


def write_by_upload(df: DataFrame, path: str, order: list[str]) -> DataFrame:
    """Write a cell table ordered by upload and read it back; a large upload spans several files."""
    df.repartitionByRange("upload_id", *order).sortWithinPartitions("upload_id", *order).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def route_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reader each received file's suffix selects, or the rejection message."""
    return up.route(_uploads(spark, tables_dir))


def clean_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names of every CSV upload, stripped and made unique per upload."""
    records = csv_lines.assemble_records(_lines(spark, tables_dir))
    return csv_lines.header_cells(records)


def _csv_cells(spark, tables_dir) -> DataFrame:
    lines = _lines(spark, tables_dir).join(_uploads(spark, tables_dir).select("upload_id"), "upload_id", "left_semi")
    return csv_lines.parse_csv_cells(lines)


def ingest_csv_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV upload parsed into (upload, record, column, value) cells, written by upload."""
    out = new_run_dir(spark, "ingest_csv_uploads")
    return write_by_upload(_csv_cells(spark, tables_dir), f"{out}/cells", ["record_no", "position"])


def _workbook_cells(spark, tables_dir) -> DataFrame:
    return workbooks.parse_workbook_cells(read_table(spark, tables_dir, "sheet_cells"))


def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sheet of every workbook upload as (upload, row, column, value) cells, written by upload."""
    out = new_run_dir(spark, "ingest_workbooks")
    return write_by_upload(_workbook_cells(spark, tables_dir), f"{out}/cells", ["row_no", "col_no"])


def load_by_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read every supported upload through the reader its suffix selects.

    CSV uploads give their parsed lines, workbook uploads their first
    sheet; content stored for the other reader is ignored.  Rejected
    uploads and their error are written beside the cell table.
    """
    out = new_run_dir(spark, "load_by_suffix")
    routes = up.route(_uploads(spark, tables_dir))
    routes.where(F.col("reader").isNull()).write.mode("overwrite").parquet(f"{out}/rejected")
    csv_ids = routes.where(F.col("reader") == "csv").select("upload_id")
    xlsx_ids = routes.where(F.col("reader") == "xlsx").select("upload_id")
    csv = csv_lines.parse_csv_cells(_lines(spark, tables_dir).join(csv_ids, "upload_id", "left_semi")).select(
        "upload_id", F.lit("csv").alias("source"), "record_no", "position", "column_name", "value"
    )
    xlsx = _workbook_cells(spark, tables_dir).join(xlsx_ids, "upload_id", "left_semi").select(
        "upload_id", F.lit("xlsx").alias("source"), F.col("row_no").cast("bigint").alias("record_no"),
        F.col("col_no").alias("position"), "column_name", "value",
    )
    return write_by_upload(csv.unionByName(xlsx), f"{out}/cells", ["record_no", "position"])


def csv_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type cleaning would give each column of each CSV upload.

    Per upload and header position: non-missing cells, the best date
    format over the first 20 non-missing trimmed values and whether it
    makes the column a date, and the number hits over all records and the
    resulting number type (over 90% of records).  Cells are those of the
    parsed file, before repeated records are removed.  The first values
    come from a window whose per-column limit is applied before the
    shuffle, so a long file is never gathered in one task.
    """
    cells = _csv_cells(spark, tables_dir).select(
        "upload_id", "record_no", "position", "column_name", clean_cell(F.col("value")).alias("value")
    ).checkpoint()
    keys = ["upload_id", "position", "column_name"]
    w = Window.partitionBy(*keys).orderBy("record_no")
    first = (cells.where(F.col("value").isNotNull()).withColumn("_rn", F.row_number().over(w))
             .where(F.col("_rn") <= cleaning.DATE_SAMPLE_SIZE))
    dates = cleaning.score_date_formats(first.select(*keys, "value"), ["upload_id", "position"])
    v = F.col("value")
    numbers = cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("non_null"),
        F.count_if(is_number(v)).alias("hits"), F.count_if(is_integer_literal(v)).alias("int_hits"),
    )
    out = cleaning.numeric_decision(numbers).join(dates.select(*keys, "best_format", "is_date"), keys, "left")
    is_date = F.coalesce(F.col("is_date"), F.lit(False))
    return out.select(
        "upload_id", F.col("position").cast("int").alias("position"), "column_name",
        F.col("n_rows").alias("n_records"), "non_null", F.col("best_format").alias("date_format"),
        is_date.alias("is_date"), F.col("hits").alias("number_hits"), F.when(~is_date, F.col("target_type")).alias("number_type"),
    )


def latest_upload_per_file(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Ledger rows of the current upload of each file (a later send replaces the earlier one).

    Merges into the current-rows table at ``table_dir`` (a new folder
    below the shared folder by default) and returns its current rows.
    """
    target = table_dir or new_run_dir(spark, "latest_upload_per_file")
    return up.merge_current_rows(spark, _uploads(spark, tables_dir), read_table(spark, tables_dir, "ledger_rows"), target)


def workbook_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sheet of every workbook upload as typed cells, each also written as a typed table of its own.

    Below the run's folder, ``sheets/upload_id=N`` is the table of upload N and
    ``files`` lists what was written.
    """
    out = new_run_dir(spark, "workbook_tables")
    sheet_tables.typed_sheets(read_table(spark, tables_dir, "sheet_cells")).write.parquet(f"{out}/rows")
    sheets = spark.read.parquet(f"{out}/rows")
    sheet_tables.write_sheet_tables(sheets, f"{out}/sheets").write.parquet(f"{out}/files")
    return sheet_tables.sheet_cells(sheets)


def upload_records(spark: SparkSession, tables_dir: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the ``wanted`` uploads hold, whichever way they arrived, in the two forms that ``sales.typed_sales`` takes.

    Records (source, upload_id, row_no, columns, values) of 'csv' and 'xlsx' are read
    as the file's suffix says; source 'split' is the ledger, a table with columns of
    its own.  Uploads without a reader give none.
    """
    routes = up.route(_uploads(spark, tables_dir)).join(wanted.select("upload_id"), "upload_id", "left_semi")
    of = lambda df, reader: df.join(routes.where(reader).select("upload_id"), "upload_id", "left_semi")
    ledger = of(read_table(spark, tables_dir, "ledger_rows"), F.col("reader").isNotNull())
    names = [c for c in ledger.columns if c not in ("upload_id", "line_no")]
    split = ledger.select(F.lit("split").alias("source"), "upload_id", F.col("line_no").alias("row_no"), *names)
    csv = csv_lines.csv_records(of(_lines(spark, tables_dir), F.col("reader") == "csv")).select(
        F.lit("csv").alias("source"), "upload_id", F.col("record_no").alias("row_no"), "columns", "values")
    xlsx = workbooks.sheet_records(of(read_table(spark, tables_dir, "sheet_cells"), F.col("reader") == "xlsx")).select(
        F.lit("xlsx").alias("source"), "upload_id", F.col("row_no").cast("bigint").alias("row_no"), "columns", "values")
    return csv.unionByName(xlsx), split


def sales_from_all_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed sales table from the current upload of every file, however it arrived.

    Cells that failed to parse are written beside it, with upload, row and column.
    """
    out = new_run_dir(spark, "sales_from_all_uploads")
    current = up.current_uploads(_uploads(spark, tables_dir))
    table, failed = sales.typed_sales(*upload_records(spark, tables_dir, current))
    table.write.parquet(f"{out}/sales")
    failed.write.parquet(f"{out}/failed_cells")
    return spark.read.parquet(f"{out}/sales")


def restated_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue before and after every send that replaced an earlier one of the same file.

    All sends are read as the sales table of current uploads is, replaced ones too.
    """
    sends = restatements.repeated_sends(_uploads(spark, tables_dir))
    involved = sends.select("upload_id").union(sends.select("previous_upload_id")).distinct()
    sales_rows, _ = sales.typed_sales(*upload_records(spark, tables_dir, involved))
    monthly = stored(restatements.monthly_revenue(sales_rows), "monthly_revenue")
    return restatements.restatements(sends, monthly).select(
        "upload_id", "previous_upload_id", "uploader", "file_name", "period", "revenue_before", "revenue_after")


_WS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# The routing decision in DuckDB SQL.
ROUTE_UPLOADS_SQL = f"""
SELECT upload_id, file_name,
  CASE WHEN lower(rtrim(file_name, '{_WS}')) LIKE '%.csv' THEN 'csv'
       WHEN lower(rtrim(file_name, '{_WS}')) LIKE '%.xlsx' THEN 'xlsx' END AS reader,
  CASE WHEN NOT (lower(rtrim(file_name, '{_WS}')) LIKE '%.csv' OR lower(rtrim(file_name, '{_WS}')) LIKE '%.xlsx')
       THEN 'Unsupported file type. Please upload a CSV or Excel file.' END AS error
FROM uploads
"""
