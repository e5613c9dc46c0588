"""Read uploaded files: CSV text files and .xlsx workbooks, chosen by suffix.

``read_csv_files`` reads every cell as text (Spark's CSV reader with
RFC 4180 quoting), turns the missing-value tokens into NULL and then
types each column strictly, as a CSV reader does: bigint when every
present value is an integer literal that fits 64 bits, double when
every present value is a plain number, boolean when every present value
is a true/false word, text otherwise (an all-missing column is double).
The decision is one aggregate over long (column, value) pairs.

``read_workbook_cells`` turns .xlsx files into the cell layout of
``sources.workbooks`` (one row per stored cell).  A workbook is a zip
of XML parts; the parts are decoded inside the tasks, one file per
task, with the standard library.  Date-styled numbers are reported as
kind 'd' holding the day serial, as stored.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import col
from tablelens.functions.numbers import is_integer_literal, is_number, to_bigint, to_double
from tablelens.functions.text import UNSUPPORTED_FILE_MESSAGE, missing_token_to_null
from tablelens.sources import workbooks
from tablelens.sources.csv_lines import unique_header

# Texts read as booleans.
TRUE_WORDS = ["True", "TRUE", "true"]
FALSE_WORDS = ["False", "FALSE", "false"]

CELL_SCHEMA = T.StructType([
    T.StructField("upload_id", T.StringType()),
    T.StructField("sheet_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("col_no", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
])


def infer_types(df: DataFrame, columns: list[str] | None = None) -> dict[str, str]:
    """Strict type of each text column: 'bigint', 'double', 'boolean' or 'string'."""
    columns = columns if columns is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not columns:
        return {}
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("v")) for c in columns])
    v = F.col("v")
    counts = df.select(F.inline(cells)).groupBy("column_name").agg(
        F.count(v).alias("n"), F.count_if(is_integer_literal(v)).alias("ints"),
        F.count_if(is_number(v)).alias("nums"), F.count_if(v.isin(TRUE_WORDS + FALSE_WORDS)).alias("bools"),
    ).collect()
    out = {}
    for r in counts:
        if r["n"] == 0 or r["nums"] == r["n"] and r["ints"] < r["n"]:
            out[r["column_name"]] = "double"
        elif r["ints"] == r["n"]:
            out[r["column_name"]] = "bigint"
        elif r["bools"] == r["n"]:
            out[r["column_name"]] = "boolean"
        else:
            out[r["column_name"]] = "string"
    return out


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    def typed(c: str):
        t = types.get(c, "string")
        if t == "bigint":
            return to_bigint(col(c)).alias(c)
        if t == "double":
            return to_double(col(c)).alias(c)
        if t == "boolean":
            return F.when(col(c).isin(TRUE_WORDS), True).when(col(c).isin(FALSE_WORDS), False).alias(c)
        return col(c)
    return df.select(*[typed(c) for c in df.columns])


def read_csv_files(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header row into a strictly typed DataFrame.

    ``multi_line`` allows quoted fields with line breaks (a file is then
    read by one task).  Repeated header names get Spark's numbered names.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
           .option("inferSchema", False).option("enforceSchema", False).csv(path))
    text = raw.select(*[missing_token_to_null(col(c)).alias(c) for c in raw.columns])
    return apply_types(text, infer_types(text))


# ---------------------------------------------------------------- workbooks

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates (ECMA-376 numbering).
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")) for f in root.iterfind("m:numFmts/m:numFmt", _NS)
              if re.search(r"[dmy]", re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")), re.I)}
    date_ids = _DATE_FORMAT_IDS | custom
    xfs = root.findall("m:cellXfs/m:xf", _NS)
    return {i for i, xf in enumerate(xfs) if int(xf.get("numFmtId", "0")) in date_ids}


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def workbook_cells(upload_id: str, content: bytes) -> list[tuple]:
    """(upload_id, sheet_no, row_no, col_no, kind, text) of every stored cell of one .xlsx file."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text_of(si) for si in ElementTree.fromstring(zf.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
    rels = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))}
    sheets = ElementTree.fromstring(zf.read("xl/workbook.xml")).findall("m:sheets/m:sheet", _NS)
    dates = _date_styles(zf)
    out = []
    for sheet_no, sheet in enumerate(sheets):
        target = rels[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        root = ElementTree.fromstring(zf.read(part))
        for c in root.iter(f"{{{_NS['m']}}}c"):
            m = _CELL_REF.fullmatch(c.get("r", ""))
            if not m:
                continue
            col_no, row_no = _column_index(m.group(1)), int(m.group(2)) - 1
            t = c.get("t", "n")
            v = c.find("m:v", _NS)
            if t == "inlineStr":
                kind, text = "inlineStr", _text_of(c)
            elif v is None:
                continue
            elif t == "s":
                kind, text = "s", shared[int(v.text)]
            elif t == "n" and int(c.get("s", "0")) in dates:
                kind, text = "d", v.text
            elif t == "str":
                kind, text = "s", v.text or ""
            else:
                kind, text = t, v.text or ""
            out.append((upload_id, sheet_no, row_no, col_no, kind, text))
    return out


def _decode(batches):
    for pdf in batches:
        rows = [cell for path, content in zip(pdf["path"], pdf["content"]) for cell in workbook_cells(path, content)]
        yield pd.DataFrame(rows, columns=[f.name for f in CELL_SCHEMA.fields])


def read_workbook_cells(spark: SparkSession, path: str) -> DataFrame:
    """Stored cells of every .xlsx file under ``path`` (a file, folder or glob).

    Each file is decoded by one task; ``upload_id`` is the file path.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(path)
    return files.select("path", "content").mapInPandas(_decode, CELL_SCHEMA)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """The first sheet of each .xlsx file as a typed table (header row names the columns).

    A blank header becomes '_cN' (N is the column's place) and repeated ones are numbered.
    """
    named = F.transform("columns", lambda name, i: F.when(name == "", F.concat(F.lit("_c"), F.get("col_nos", i).cast("string"))).otherwise(name))
    records = workbooks.sheet_records(read_workbook_cells(spark, path)).withColumn("columns", unique_header(named))
    cells = records.select("upload_id", "row_no", F.explode(F.arrays_zip("columns", "values")).alias("c")).select(
        "upload_id", "row_no", F.col("c.columns").alias("column_name"), F.col("c.values").alias("value"))
    names = sorted({r["column_name"] for r in cells.select("column_name").distinct().collect()})
    wide = cells.groupBy("upload_id", "row_no").pivot("column_name", names).agg(F.first("value"))
    text = wide.select(*[missing_token_to_null(col(c)).alias(c) if c in names else col(c) for c in wide.columns])
    return apply_types(text, infer_types(text, names))


READERS = {".csv": read_csv_files, ".xlsx": read_workbooks}


def load_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one uploaded file with the reader its lower-cased suffix selects."""
    name = path.rstrip().lower()
    for suffix, reader in READERS.items():
        if name.endswith(suffix):
            return reader(spark, path.rstrip())
    raise ValueError(UNSUPPORTED_FILE_MESSAGE)
