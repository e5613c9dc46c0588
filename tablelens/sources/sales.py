"""One typed sales table from files whose columns differ.

A record carries its file's column names and its cells.  Columns are aligned by
name, and each file's dates are read with a format of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col
from tablelens.functions.dates import parse_by_name
from tablelens.functions.numbers import to_double
from tablelens.functions.text import WHITESPACE, clean_cell, strip_ws
from tablelens.operators.cleaning import drop_empty_rows, score_date_formats
from tablelens.sources.tables import stored

FILE = ["source", "upload_id"]
SALES_COLUMNS = ["order_date", "region", "customer", "product", "category", "units", "unit_price", "revenue", "discount", "channel", "note"]
NUMBERS = ["units", "unit_price", "revenue"]
PARSED = ["order_date", *NUMBERS]


def aligned_records(records: DataFrame) -> DataFrame:
    """Records (source, upload_id, row_no, columns, values) as text rows under SALES_COLUMNS.

    Per file, rows without any value go, cells are trimmed, and of rows equal in all
    the file's columns the one with the smallest row_no stays.  A column belongs to
    the name it equals once trimmed, lower-cased and with '_' for spaces; of several
    the first counts.  Columns a file lacks are NULL and others are left out.
    """
    plain = F.transform("columns", lambda name: F.replace(F.lower(strip_ws(name)), F.lit(" "), F.lit("_")))
    places = F.transform(F.array(*map(F.lit, SALES_COLUMNS)), lambda name: F.array_position("_names", name).cast("int") - 1)
    cells = records.where(F.exists("values", lambda v: v.isNotNull())).select(
        *FILE, "row_no", F.transform("values", clean_cell).alias("_cells"), plain.alias("_names"))
    distinct = cells.groupBy(*FILE, "_cells", places.alias("_places")).agg(F.min("row_no").alias("row_no"))

    def cell(i: int) -> Column:
        place = F.get("_places", F.lit(i))
        return F.when(place >= 0, F.get("_cells", place))

    return distinct.select(*FILE, "row_no", *[cell(i).alias(name) for i, name in enumerate(SALES_COLUMNS)])


def aligned_rows(table: DataFrame) -> DataFrame:
    """``aligned_records`` for files that share a table (source, upload_id, row_no, then the files' columns).

    Its column names are the same for every row, so they are matched once and
    cells are trimmed and compared as columns.
    """
    named = [c for c in table.columns if c not in (*FILE, "row_no")]
    names = [c.strip(WHITESPACE).lower().replace(" ", "_") for c in named]
    cells = [f"_c{i}" for i in range(len(named))]
    trimmed = drop_empty_rows(table, named).select(*FILE, "row_no", *[clean_cell(col(c)).alias(cell) for c, cell in zip(named, cells)])
    distinct = trimmed.groupBy(*FILE, *cells).agg(F.min("row_no").alias("row_no"))
    filled = {name: F.col(cell) for name, cell in reversed(list(zip(names, cells)))}
    return distinct.select(*FILE, "row_no", *[filled.get(c, F.lit(None).cast("string")).alias(c) for c in SALES_COLUMNS])


def typed_sales(records: DataFrame, table: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The typed sales rows of all files, and the cells that failed to parse (file, row_no, column_name, raw_value).

    Files come as ``records`` (see ``aligned_records``) or in a common ``table`` (see ``aligned_rows``).

    A file's dates are read with the format that parses most of them, ties by list
    order.  Numbers are judged cell by cell.  Cells that fail are NULL in the table.
    """
    aligned = aligned_records(records)
    rows = stored(aligned if table is None else aligned_rows(table).unionByName(aligned), "sales_records")
    dates = rows.where(F.col("order_date").isNotNull()).select(*FILE, F.lit("order_date").alias("column_name"), F.col("order_date").alias("value"))
    formats = stored(score_date_formats(dates, FILE).select(*FILE, F.col("best_format").alias("_format")), "sales_formats")
    known = rows.join(formats, FILE, "left")
    parsed = {"order_date": parse_by_name(F.col("_format"), F.col("order_date")), **{c: to_double(F.col(c)) for c in NUMBERS}}
    table = known.select(*FILE, "row_no", *[parsed.get(c, F.col(c)).alias(c) for c in SALES_COLUMNS])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), parsed[c].isNull().alias("_failed")) for c in PARSED])
    failed = known.select(*FILE, "row_no", F.inline(cells)).where(F.col("raw_value").isNotNull() & F.col("_failed")).drop("_failed")
    return table, failed
