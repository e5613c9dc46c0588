"""One spelling per name in text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col
from tablelens.functions.text import WHITESPACE

# Spellings sent to every task at most; they take 100 to 200 bytes each in memory.
MAX_BROADCAST_SPELLINGS = 5_000_000


def _name(c: Column) -> Column:
    """What all spellings of a name share: lower case, and one space for every run of white space."""
    return F.lower(F.regexp_replace(c, f"[{WHITESPACE}]+", " "))


def replaced_spellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Spellings to replace: column_name, value, standard (its name's most frequent spelling) and n_rows.

    Ties go to the smallest spelling in binary order.  Rows are counted per spelling
    before names are formed, so a frequent name costs one row per spelling.
    """
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in columns]))
    counts = df.select(cells).where("value != ''").groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))
    spelling = F.struct((-F.col("n_rows")).alias("order"), "value", "n_rows")
    names = counts.groupBy("column_name", _name(F.col("value")).alias("name")).agg(F.array_sort(F.collect_list(spelling)).alias("spellings"))
    listed = names.where(F.size("spellings") > 1).select("column_name", F.col("spellings")[0]["value"].alias("standard"), F.explode("spellings").alias("s"))
    return listed.where("s.value != standard").select("column_name", "s.value", "standard", "s.n_rows")


def standardise(df: DataFrame, replaced: DataFrame, columns: list[str], max_broadcast: int = MAX_BROADCAST_SPELLINGS) -> DataFrame:
    """``df`` with the spellings in ``replaced`` (see ``replaced_spellings``; best stored) put right; all rows stay.

    Up to ``max_broadcast`` spellings are sent to the rows, which would else be shuffled once per column.
    """
    few = replaced.count() <= max_broadcast
    for c in columns:
        known = replaced.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("standard").alias("_standard"))
        df = df.join(F.broadcast(known) if few else known, col(c) == F.col("_value"), "left").withColumn(c, F.coalesce("_standard", col(c))).drop("_value", "_standard")
    return df
