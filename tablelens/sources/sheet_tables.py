"""First sheets of workbooks as typed tables, one schema per workbook.

All workbooks are decided in one job: each column's type follows from what its
cells are.  A row then holds its sheet's columns and one typed cell for each, so
sheets with different headers share a table; ``write_sheet_tables`` also gives each
sheet a Parquet table of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.dates import DATE_FORMATS, parse_with
from tablelens.functions.numbers import is_number, to_double, to_whole
from tablelens.functions.text import missing_token_to_null, strip_ws
from tablelens.sources.csv_lines import unique_header
from tablelens.sources.tables import open_store
from tablelens.sources.workbooks import SERIAL_EPOCH, cell_text

# Value fields of a typed cell, by data type.
TYPES = {"boolean": "boolean_value", "timestamp": "timestamp_value", "bigint": "bigint_value", "double": "double_value", "string": "string_value"}
# The serial of 9999-12-31, the last day a sheet can show.
_LAST_SERIAL = 2_958_465


def serial_time(text: Column) -> Column:
    """The time of a day serial, its fraction to the millisecond, or of an ISO date or date-time."""
    serial = to_double(text)
    seconds = (F.round(serial * 86_400_000) / 1000).cast("decimal(18,6)")
    shown = F.lit(SERIAL_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.coalesce(F.when(serial.between(0, _LAST_SERIAL + 1), shown), *(parse_with(f, text) for f in DATE_FORMATS[:2]))


def typed_sheets(cells: DataFrame) -> DataFrame:
    """(upload_id, row_no, columns, cells) of every data row of each first sheet.

    ``columns`` lists col_no, column_name and data_type of every column with any
    cell in the sheet; ``cells`` has the value of each in the field of its type.
    Names are the header's without surrounding white space; a blank or missing one
    becomes '_cN' (N is col_no) and repeats are numbered, ignoring case.  A column is
    boolean, timestamp, bigint or double if all its cells are, else string, as is
    one without values.  Absent cells, errors and missing-value tokens are NULL.
    """
    first = cells.where(F.col("sheet_no") == 0)
    kind, raw = F.col("kind"), F.col("text")
    text = missing_token_to_null(cell_text(kind, raw))
    plain = F.when(~kind.isin("b", "d"), text)
    present = F.col("row_no") >= 1
    hits = lambda test: F.count_if(present & text.isNotNull() & test)
    columns = first.groupBy("upload_id", "col_no").agg(
        F.max(F.when(F.col("row_no") == 0, strip_ws(raw))).alias("header"), hits(F.lit(True)).alias("n"), hits(kind == "b").alias("boolean"),
        hits((kind == "d") & serial_time(raw).isNotNull()).alias("timestamp"), hits(to_whole(plain).isNotNull()).alias("bigint"),
        hits(F.coalesce(is_number(plain), F.lit(False))).alias("double"))
    data_type = F.coalesce(*(F.when((F.col("n") > 0) & (F.col("n") == F.col(t)), F.lit(t)) for t in list(TYPES)[:-1]), F.lit("string"))
    name = F.when(F.coalesce("header", F.lit("")) == "", F.concat(F.lit("_c"), F.col("col_no").cast("string"))).otherwise(F.col("header"))
    sheets = columns.groupBy("upload_id").agg(F.array_sort(F.collect_list(F.struct("col_no", name.alias("name"), data_type.alias("type")))).alias("all"))
    named = F.zip_with("all", unique_header(F.col("all.name")), lambda c, n: F.struct(
        c["col_no"].alias("col_no"), n.alias("column_name"), c["type"].alias("data_type")))
    sheets = sheets.select("upload_id", named.alias("columns"))

    held = F.when(text.isNotNull(), F.struct(text.alias("text"), raw.alias("raw")))
    rows = first.where(present).groupBy("upload_id", "row_no").agg(F.map_from_entries(F.collect_list(F.struct("col_no", held.alias("cell")))).alias("held"))

    def typed(column: Column) -> Column:
        cell = F.try_element_at("held", column["col_no"])
        values = {"boolean": cell["text"].try_cast("boolean"), "timestamp": serial_time(cell["raw"]), "bigint": to_whole(cell["text"]),
                  "double": to_double(cell["text"]), "string": cell["text"]}
        return F.struct(*(F.when(column["data_type"] == t, v).alias(TYPES[t]) for t, v in values.items()))

    return rows.join(sheets, "upload_id").select("upload_id", "row_no", "columns", F.transform("columns", typed).alias("cells"))


def sheet_cells(sheets: DataFrame) -> DataFrame:
    """``typed_sheets`` with one row per cell, the value in the field of its type."""
    cells = sheets.select("upload_id", "row_no", F.explode(F.arrays_zip("columns", "cells")).alias("x"))
    return cells.select("upload_id", "row_no", "x.columns.*", "x.cells.*")


def _as_table(rows: pa.RecordBatch) -> pa.Table:
    """Rows of one sheet (upload_id, row_no, columns, cells) under the sheet's own column names."""
    columns, cells = rows.column(2)[0].as_py(), rows.column(3).flatten()
    at = np.arange(len(rows)) * len(columns)
    values = [cells.field(TYPES[c["data_type"]]).take(pa.array(at + k)) for k, c in enumerate(columns)]
    number = "row_no"
    while number in {c["column_name"].lower() for c in columns}:
        number = f"_{number}"
    return pa.table([rows.column(1), *values], [number, *(c["column_name"] for c in columns)])


def write_sheet_tables(sheets: DataFrame, folder: str) -> DataFrame:
    """Write each sheet of ``typed_sheets`` as a Parquet table below ``folder``; returns what lies where when run.

    One row per file written: upload_id, path, n_rows.  A sheet's table is the folder
    ``upload_id=<its id>``; a long sheet has several files, written by several tasks.
    A task that runs again writes the same files again.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, open_file, current = TaskContext.get().partitionId(), None, None
        done: list[list] = []
        for batch in batches:
            ids = batch.column(0).to_pylist()
            starts = [k for k in range(len(ids)) if k == 0 or ids[k] != ids[k - 1]]
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                table = _as_table(batch.slice(start, end - start))
                if open_file is None or ids[start] != current:
                    if open_file is not None:
                        open_file.close()
                    current = ids[start]
                    path = f"{folder}/upload_id={current}/part-{part:05d}.parquet"
                    store, inner = open_store(path)
                    store.create_dir(inner.rpartition("/")[0], recursive=True)
                    open_file = pq.ParquetWriter(inner, table.schema, filesystem=store)
                    done.append([current, path, 0])
                open_file.write_table(table)
                done[-1][2] += len(table)
        if open_file is not None:
            open_file.close()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["upload_id", "path", "n_rows"])

    ordered = sheets.repartitionByRange("upload_id", "row_no").sortWithinPartitions("upload_id", "row_no")
    return ordered.select("upload_id", "row_no", "columns", "cells").mapInArrow(write, "upload_id long, path string, n_rows long")
