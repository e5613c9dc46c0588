"""Read the first sheet of workbook uploads from their stored cells.

Input rows are (upload_id, sheet_no, row_no, col_no, kind, text), one
per non-empty cell.  Row 0 of sheet 0 is the header.  Every data row
present in the sheet gets one cell per header column; absent and error
cells are NULL, date cells holding a spreadsheet day serial become ISO
dates, booleans become 'true' / 'false'.  Cells are grouped per row
and headers per upload (both bounded by the number of columns) and
joined once by upload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.text import strip_ws

# Day 0 of spreadsheet date serials.
SERIAL_EPOCH = "1899-12-30"


def cell_text(kind: Column, text: Column) -> Column:
    serial = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), text.try_cast("int"))
    return (
        F.when(kind == "e", F.lit(None).cast("string"))
        .when((kind == "d") & text.rlike(r"^\d+$") & serial.isNotNull(), serial.cast("string"))
        .when((kind == "b") & (text == "1"), F.lit("true"))
        .when((kind == "b") & (text == "0"), F.lit("false"))
        .otherwise(text)
    )


def sheet_records(cells: DataFrame) -> DataFrame:
    """(upload_id, row_no, col_nos, columns, values) of every data row of each first sheet; the lists follow the header."""
    first = cells.where(F.col("sheet_no") == 0)
    headers = first.where(F.col("row_no") == 0).groupBy("upload_id").agg(
        F.array_sort(F.collect_list(F.struct("col_no", strip_ws(F.col("text")).alias("column_name")))).alias("_header")
    )
    rows = first.where(F.col("row_no") >= 1).groupBy("upload_id", "row_no").agg(
        F.map_from_entries(F.collect_list(F.struct("col_no", cell_text(F.col("kind"), F.col("text"))))).alias("_cells")
    )
    return rows.join(headers, "upload_id").select(
        "upload_id", "row_no", F.col("_header.col_no").alias("col_nos"), F.col("_header.column_name").alias("columns"),
        F.transform("_header", lambda h: F.try_element_at("_cells", h["col_no"])).alias("values"),
    )


def parse_workbook_cells(cells: DataFrame) -> DataFrame:
    """(upload_id, row_no, col_no, column_name, value): ``sheet_records`` with one row per cell."""
    grid = sheet_records(cells).select("upload_id", "row_no", F.explode(F.arrays_zip("col_nos", "columns", "values")).alias("cell"))
    return grid.select("upload_id", "row_no", F.col("cell.col_nos").alias("col_no"), F.col("cell.columns").alias("column_name"),
                       F.col("cell.values").alias("value"))
