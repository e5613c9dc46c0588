"""Streaming jobs over register reports as they arrive.

Both jobs read Parquet files landing in a folder, keep their progress
and state in a checkpoint folder, and can be stopped and restarted at
any point without losing or repeating a report.  Reports are identified
by report_id (rows sharing a report_id are copies of one report).

State grows with the number of distinct reports: no watermark is used
because a repeat or a late report may arrive at any time and must still
be recognised.  On a cluster, run them with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so that state lives
on local disk instead of the executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablelens.streaming.upserts import read_latest, upsert_writer

REGISTER_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("business_day", T.DateType()),
    T.StructField("register", T.StringType()),
    T.StructField("reported_at", T.TimestampNTZType()),
    T.StructField("visitors", T.LongType()),
    T.StructField("transactions", T.LongType()),
    T.StructField("units", T.DoubleType()),
    T.StructField("gross_sales", T.DoubleType()),
    T.StructField("returns_amount", T.DoubleType()),
    T.StructField("discount_amount", T.DoubleType()),
    T.StructField("ad_spend", T.DoubleType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("promo", T.BooleanType()),
])


def read_reports(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of register reports from Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(REGISTER_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_dedup_reports(reports: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Deliver each report once to the Parquet table ``out_dir``.

    The file sink commits each micro-batch in its own log, and the
    deduplication state lives in the checkpoint, so a restart neither
    loses nor repeats a report.
    """
    once = reports.dropDuplicates(["report_id"])
    writer = once.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out_dir)


def read_reports_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The delivered reports (only files committed by the stream are read)."""
    return spark.read.schema(REGISTER_SCHEMA).parquet(out_dir)


def start_trend_day(reports: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep daily gross sales totals current as reports arrive, however late.

    Each distinct report counts once; a day's value is the sum of its
    reports' non-missing gross sales (0 if all are missing).  Updated
    day totals are upserted into ``table_dir`` (see ``upserts``).
    """
    once = reports.dropDuplicates(["report_id"])
    gross = F.nanvl(F.col("gross_sales"), F.lit(None).cast("double"))
    days = once.groupBy("business_day").agg(
        F.coalesce(F.sum(gross), F.lit(0.0)).alias("value"), F.count(F.lit(1)).alias("n_reports")
    )
    writer = days.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        upsert_writer(table_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_day_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_latest(spark, table_dir, ["business_day"]).select("business_day", "value", "n_reports")
