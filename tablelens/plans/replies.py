"""Jobs over ``model_replies``: replies of the hosted language model per upload.

SQL replies are reduced to bare statements and checked against the
cleaned ledger; prose replies are made printable in a Latin-1 report
font and stripped of markdown.  All text work is native column
expressions.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablelens.functions import text
from tablelens.operators.sql import plan_sql
from tablelens.plans.ledger import cleaned_ledger
from tablelens.sources.tables import new_run_dir, read_table


def model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_replies")


def strip_sql_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each SQL reply as bare statement text: no code fences, no trailing semicolons."""
    r = model_replies(spark, tables_dir).where(F.col("kind") == "sql")
    return r.select("reply_id", text.strip_sql_fences(F.col("reply")).alias("sql_text"))


def text_to_latin1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reply mapped to Latin-1 text (typographic characters to ASCII, the rest dropped)."""
    return model_replies(spark, tables_dir).select("reply_id", text.to_latin1(F.col("reply")).alias("latin1"))


def strip_markdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reply without bold, italic and heading markers."""
    return model_replies(spark, tables_dir).select("reply_id", text.strip_markdown(F.col("reply")).alias("plain"))


def plain_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report body text of every non-SQL reply."""
    r = model_replies(spark, tables_dir).where(F.col("kind") != "sql")
    return r.select("reply_id", "kind", text.plain_text(F.col("reply")).alias("body"))


_OUTCOME = "sql_text string, status string, error string, result_schema string, n_rows bigint"


def _run_statement(spark: SparkSession, data: DataFrame, sql: str) -> tuple:
    """The outcome of running a statement to its end, every selected column included."""
    if not sql:
        return sql, "refused", "empty statement", None, None
    status, error, result = plan_sql(spark, data, sql)
    if result is None:
        return sql, status, error, None, None
    try:
        counted = Observation()
        (result.toDF(*(f"c{i}" for i in range(len(result.columns)))).observe(counted, F.count(F.lit(1)).alias("n_rows"))
         .write.format("noop").mode("overwrite").save())
        return sql, "ok", None, result.schema.simpleString(), counted.get["n_rows"]
    except Exception as e:  # a statement that plans but fails at run time is reported
        return sql, "error", f"{type(e).__name__}: {e}", None, None


def run_model_sql(spark: SparkSession, tables_dir: str, parallelism: int = 8) -> DataFrame:
    """Run every SQL reply over the cleaned ledger exposed as 'data'.

    Replies are reduced to statements and de-duplicated in Spark.  The Spark
    driver has to plan each distinct statement; it fetches them partition by
    partition, runs ``parallelism`` at once and writes their outcomes a few
    hundred at a time, so it never holds more.
    Result per reply: status 'ok', 'refused' (not a single query, or one that
    leaves 'data') or 'error' (does not analyse or fails), the whole error
    text, the result schema and row count.
    """
    data = cleaned_ledger(spark, tables_dir)
    stmts, outcomes = strip_sql_fences(spark, tables_dir), new_run_dir(spark, "run_model_sql")
    distinct = (row["sql_text"] for row in stmts.select("sql_text").distinct().toLocalIterator())
    spark.createDataFrame([], _OUTCOME).write.parquet(outcomes)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for some in batched(distinct, 50 * parallelism):
            rows = list(pool.map(lambda sql: _run_statement(spark, data, sql), some))
            spark.createDataFrame(rows, _OUTCOME).write.mode("append").parquet(outcomes)
    checked = spark.read.schema(_OUTCOME).parquet(outcomes)
    return stmts.join(checked, "sql_text", "left").select("reply_id", "sql_text", "status", "error", "result_schema", "n_rows")


_WS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Bare statements of the SQL replies in DuckDB SQL.
SQL_STATEMENTS_SQL = f"""
SELECT reply_id,
  trim(rtrim(trim(regexp_replace(coalesce(reply, ''), '```sql|```', '', 'g'), '{_WS}'), ';'), '{_WS}') AS sql_text
FROM model_replies WHERE kind = 'sql'
"""
