"""Received files: reader routing and replace-by-file semantics."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.text import UNSUPPORTED_FILE_MESSAGE, rstrip_ws, strip_ws

# Readers by lower-cased file-name ending.
READERS = {".csv": "csv", ".xlsx": "xlsx"}


def route(uploads: DataFrame) -> DataFrame:
    """(upload_id, file_name, reader, error): the reader a file's suffix selects.

    The suffix test ignores case and trailing white space; anything but
    .csv and .xlsx (including .xls and .csv.gz) is rejected.
    """
    name = F.lower(rstrip_ws(F.col("file_name")))
    reader = F.lit(None).cast("string")
    for suffix, r in reversed(list(READERS.items())):
        reader = F.when(name.endswith(suffix), F.lit(r)).otherwise(reader)
    return uploads.select(
        "upload_id", "file_name", reader.alias("reader"),
        F.when(reader.isNull(), F.lit(UNSUPPORTED_FILE_MESSAGE)).alias("error"),
    )


def current_uploads(uploads: DataFrame) -> DataFrame:
    """(uploader, file_name, upload_id): the latest send of each file.

    A file is (uploader, file_name without surrounding white space);
    its current upload has the latest received_at, ties to the larger id.
    """
    latest = F.max_by("upload_id", F.struct("received_at", "upload_id"))
    return uploads.groupBy("uploader", strip_ws(F.col("file_name")).alias("file_name")).agg(latest.alias("upload_id"))


def current_rows(uploads: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows whose upload is the current upload of its file (replaced uploads are gone)."""
    return rows.join(current_uploads(uploads).select("upload_id"), "upload_id", "left_semi")


COMMITS = "version int, batch string"


def merge_current_rows(spark: SparkSession, uploads: DataFrame, rows: DataFrame, table_dir: str) -> DataFrame:
    """Upsert by file into the current-rows table at ``table_dir`` and return its current rows.

    A run adds one batch with a name of its own: ``rows/batch=B`` holds the
    rows of uploads that are new or whose number of rows changed,
    ``manifest/B`` lists every file's current upload with the batch that
    holds its rows, and a single file below ``commits`` makes the batch
    count.  Readers follow the last commit, so a run that stops anywhere
    before it changes nothing.  Runs must follow one another.
    """
    last = _last_commit(spark, table_dir)
    version = last["version"] + 1 if last else 1
    batch = f"v{version}-{uuid.uuid4().hex[:12]}"
    counts = rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rows"))
    current = current_uploads(uploads).join(counts, "upload_id", "left").fillna(0, ["n_rows"])
    if last:
        held = spark.read.parquet(f"{table_dir}/manifest/{last['batch']}").select("upload_id", "n_rows", "batch")
        current = current.join(held, ["upload_id", "n_rows"], "left").fillna(batch, ["batch"])
    else:
        current = current.withColumn("batch", F.lit(batch))
    current.write.parquet(f"{table_dir}/manifest/{batch}")
    fresh = spark.read.parquet(f"{table_dir}/manifest/{batch}").where(F.col("batch") == batch)
    rows.join(fresh, "upload_id", "left_semi").write.parquet(f"{table_dir}/rows/batch={batch}")
    spark.createDataFrame([(version, batch)], COMMITS).coalesce(1).write.mode("append").parquet(f"{table_dir}/commits")
    return read_current_rows(spark, table_dir)


def _last_commit(spark: SparkSession, table_dir: str):
    """The newest commit, or None for a new table; any other trouble with reading is an error."""
    try:
        commits = spark.read.schema(COMMITS).parquet(f"{table_dir}/commits")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return commits.orderBy(F.desc("version")).first()


def read_current_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current rows recorded at ``table_dir`` (see ``merge_current_rows``)."""
    last = _last_commit(spark, table_dir)
    if last is None:
        raise FileNotFoundError(f"no finished run below {table_dir}")
    manifest = spark.read.parquet(f"{table_dir}/manifest/{last['batch']}")
    return spark.read.parquet(f"{table_dir}/rows").join(manifest, ["upload_id", "batch"], "left_semi").drop("batch")
