"""What a file changed when it was sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.text import strip_ws


def repeated_sends(uploads: DataFrame) -> DataFrame:
    """(upload_id, previous_upload_id, uploader, file_name) of every upload that replaced an earlier one.

    Sends of a file, an uploader's name without surrounding white space, follow one
    another by received_at, then upload_id.
    """
    files = uploads.select("upload_id", "uploader", strip_ws(F.col("file_name")).alias("file_name"), "received_at")
    before = F.lag("upload_id").over(Window.partitionBy("uploader", "file_name").orderBy("received_at", "upload_id"))
    sends = files.withColumn("previous_upload_id", before).where("previous_upload_id IS NOT NULL")
    return sends.select("upload_id", "previous_upload_id", "uploader", "file_name")


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per upload and month (its last day); rows without a date or a revenue leave a NULL in either.

    Rows aren't filtered by these, as a filter would parse the text of each a second time.
    """
    return sales.groupBy("upload_id", F.last_day("order_date").alias("period")).agg(F.sum("revenue").alias("revenue"))


def restatements(sends: DataFrame, monthly: DataFrame) -> DataFrame:
    """Revenue before and after each repeated send, for every month that either of the two sends has."""
    none, monthly = F.lit(0.0), monthly.where("period IS NOT NULL AND revenue IS NOT NULL")
    after = sends.join(monthly, "upload_id").select(*sends.columns, "period", none.alias("before"), F.col("revenue").alias("after"))
    earlier = monthly.withColumnRenamed("upload_id", "previous_upload_id")
    before = sends.join(earlier, "previous_upload_id").select(*sends.columns, "period", F.col("revenue").alias("before"), none.alias("after"))
    return before.unionByName(after).groupBy(*sends.columns, "period").agg(
        F.sum("before").alias("revenue_before"), F.sum("after").alias("revenue_after"))
