"""Joins of rows with totals over them, safe for keys that hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_totals(rows: DataFrame, totals: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` with ``totals``, an aggregate by the same integer ``keys``.

    Spark splits the hot keys of a join only if both sides are shuffled for it,
    which it skips for a side aggregated by the join's keys.  So the first one is inverted.
    """
    inverted = lambda df: df.withColumn("inverse", F.bitwise_not(keys[0])).drop(keys[0])
    joined = inverted(rows).join(inverted(totals), ["inverse", *keys[1:]], how)
    return joined.withColumn(keys[0], F.bitwise_not("inverse")).drop("inverse")
