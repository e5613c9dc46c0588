"""Parse CSV uploads stored as raw text lines into long (record, column, value) cells.

Input rows are (upload_id, line_no, line): line 0 is the header, a
quoted field may hold a newline, so one record can span several
consecutive lines.  A line starts a new record exactly when the number
of double quotes before it in its file is even.  That parity is a
running sum per file; it is computed in blocks of lines (a per-block
total, a small window over block totals per file, and a window inside
each block), so no file is ever handled by a single task however long
it is.  Records are then re-assembled from their few lines and split
into fields with a regular expression that honours RFC 4180 quoting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.text import missing_token_to_null, strip_ws

LINE_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# A comma and one field: quoted (doubled quotes inside, may span lines) or bare.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
BLOCK_LINES = 1 << 16


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read stored CSV lines with a declared schema (no inference, no schema merge)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def running_total(df: DataFrame, key: str, order: str, value: str, out: str, block: int = BLOCK_LINES) -> DataFrame:
    """Inclusive running sum of ``value`` per ``key`` in ``order``, computed block-wise."""
    d = df.withColumn("_blk", F.floor(F.col(order) / block))
    totals = d.groupBy(key, "_blk").agg(F.sum(value).alias("_bt"))
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_blk", F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"))
    upto = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return d.join(offsets, [key, "_blk"]).withColumn(out, F.col("_off") + F.sum(value).over(upto)).drop("_blk", "_off")


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, 2, F.greatest(F.length(field) - 2, F.lit(0))), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_record(text: Column) -> Column:
    """The fields of one CSV record, unquoted.

    With a comma put before the record every field has one, and no match is
    empty, so empty fields keep their place.
    """
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1), unquote)


def unique_header(names: Column) -> Column:
    """Header names in order; one that is taken, ignoring case, gets the first free of _2, _3, ..."""
    def add(done: Column, name: Column) -> Column:
        taken = lambda n: F.exists(done, lambda x: F.lower(x) == F.lower(n))
        numbered = lambda k: F.concat(name, F.lit("_"), k.cast("string"))
        free = F.filter(F.sequence(F.lit(2), F.size(done) + 2), lambda k: ~taken(numbered(k)))
        return F.concat(done, F.array(F.when(taken(name), numbered(F.get(free, 0))).otherwise(name)))
    return F.aggregate(names, F.array().cast("array<string>"), add)


def assemble_records(lines: DataFrame) -> DataFrame:
    """(upload_id, record_no, first_line, text): lines joined into records.

    Record 0 is the header when it starts at line 0.  Identical repeated
    (upload_id, line_no) lines count once.
    """
    ls = lines.dropDuplicates(["upload_id", "line_no"])
    ls = ls.withColumn("_odd", ((F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2).cast("long"))
    ls = running_total(ls, "upload_id", "line_no", "_odd", "_quotes")
    ls = ls.withColumn("_start", (((F.col("_quotes") - F.col("_odd")) % 2) == 0).cast("long"))
    ls = running_total(ls, "upload_id", "line_no", "_start", "_rec")
    parts = ls.groupBy("upload_id", (F.col("_rec") - 1).alias("record_no")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines")
    )
    return parts.select(
        "upload_id", "record_no", F.col("_lines")[0]["line_no"].alias("first_line"),
        F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("text"),
    )


def header_cells(records: DataFrame) -> DataFrame:
    """(upload_id, position, raw_name, column_name) from record 0 of each upload.

    column_name is the raw name without surrounding white space; a blank
    name becomes '_cN' (N its 0-based position); repeats are numbered by
    ``unique_header``.  An upload without line 0 has no header.
    """
    header = records.where((F.col("record_no") == 0) & (F.col("first_line") == 0))
    header = header.select("upload_id", split_record(F.col("text")).alias("raw"))
    blank = lambda name, i: F.when(strip_ws(name) == "", F.concat(F.lit("_c"), i.cast("string"))).otherwise(strip_ws(name))
    named = header.withColumn("names", unique_header(F.transform("raw", blank)))
    cells = named.select("upload_id", F.posexplode(F.arrays_zip("raw", "names")).alias("position", "x"))
    return cells.select("upload_id", "position", F.col("x.raw").alias("raw_name"), F.col("x.names").alias("column_name"))


def csv_records(lines: DataFrame) -> DataFrame:
    """(upload_id, record_no, columns, values) of every data record; both lists follow the header.

    A field absent from a short record, or equal to a missing-value token
    (exactly, before trimming), is NULL; fields beyond the header are dropped.
    """
    records = assemble_records(lines)
    headers = header_cells(records).groupBy("upload_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "column_name"))), lambda h: h["column_name"]).alias("columns")
    )
    data = records.where(F.col("record_no") >= 1).select("upload_id", "record_no", split_record(F.col("text")).alias("_fields"))
    value = lambda _, i: missing_token_to_null(F.get("_fields", i))
    return data.join(headers, "upload_id").select("upload_id", "record_no", "columns", F.transform("columns", value).alias("values"))


def parse_csv_cells(lines: DataFrame) -> DataFrame:
    """(upload_id, record_no, position, column_name, value): ``csv_records`` with one row per cell."""
    cells = csv_records(lines).select("upload_id", "record_no", F.posexplode(F.arrays_zip("columns", "values")).alias("position", "cell"))
    return cells.select("upload_id", "record_no", "position", F.col("cell.columns").alias("column_name"), F.col("cell.values").alias("value"))
