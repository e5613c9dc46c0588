"""The text of a file's report, put together for every file at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.text import plain_text

NO_SUMMARY = "No executive summary generated yet."
NO_INSIGHTS = "No insights generated yet. Click 'Generate Insights & Recommendations' above first."


def cleaning_messages() -> Column:
    """The lines that say what cleaning did, from the columns of ``cleaning.audit_by_group``."""
    shape = F.format_string("Original shape: %s rows x %s cols -> Cleaned shape: %s rows x %s cols", "rows_before", "cols_before", "rows_after", "cols_after")
    duplicates = F.when(F.col("duplicates_removed") > 0, F.format_string("Removed %s duplicate row(s).", "duplicates_removed"))
    dates = F.when(F.size("date_columns") > 0, F.concat(F.lit("Auto-detected date column(s): "), F.array_join("date_columns", ", ")))
    numbers = F.transform("numeric_columns", lambda c: F.concat(F.lit("Converted column '"), c, F.lit("' to numeric.")))
    return F.concat(F.array_compact(F.array(shape, duplicates, dates)), numbers)


def latest_reply(replies: DataFrame, kind: str, name: str) -> DataFrame:
    """(upload_id, ``name``): the newest reply of one kind that has any text."""
    written = replies.where((F.col("kind") == kind) & F.col("reply").rlike(r"\S"))
    return written.groupBy("upload_id").agg(F.max_by("reply", F.struct("asked_at", "reply_id")).alias(name))


def report_sections(audits: DataFrame, uploads: DataFrame, replies: DataFrame) -> DataFrame:
    """(upload_id, section, title, body): four sections for every upload in ``audits``.

    ``audits`` comes from ``cleaning.audit_by_group``.  An upload without a file
    name is called 'dataset', and one without recorded replies says so.
    """
    named = audits.join(uploads.select("upload_id", "file_name"), "upload_id", "left")
    told = named.join(latest_reply(replies, "summary", "summary"), "upload_id", "left").join(latest_reply(replies, "insight", "insights"), "upload_id", "left")
    name = F.coalesce(F.nullif("file_name", F.lit("")), F.lit("dataset"))
    overview = F.concat(F.lit("File analyzed: "), name, F.lit("\nRows: "), F.format_number("rows_after", 0), F.lit("   Columns: "), F.col("cols_after").cast("string"))
    bodies = {
        "Dataset Overview": overview,
        "Data Cleaning Summary": F.array_join(F.transform(cleaning_messages(), lambda m: F.concat(F.lit("- "), m)), "\n"),
        "Executive Summary": F.coalesce("summary", F.lit(NO_SUMMARY)),
        "AI-Generated Insights & Recommendations": F.coalesce("insights", F.lit(NO_INSIGHTS)),
    }
    sections = [F.struct(F.lit(i).alias("section"), F.lit(title).alias("title"), body.alias("body")) for i, (title, body) in enumerate(bodies.items(), 1)]
    return told.select("upload_id", F.inline(F.array(*sections))).withColumn("body", plain_text(F.col("body")))
