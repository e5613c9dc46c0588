"""Connected components of an edge table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.joins import join_totals
from tablelens.sources.tables import new_run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for every id in ``edges`` (columns a and b).

    Each round links the neighbours of an id to the smallest of them, first the
    larger ones, then the smaller ones, until every id hangs on its component's
    smallest one.  The number of rounds grows with the logarithm of the longest
    path.  An id with very many neighbours is split over tasks.  Rounds are written to the shared folder, so a lost executor costs one.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    turn, before = 0, None
    while True:
        path = f"{folder}/{turn}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, turn = state, turn + 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = join_totals(both.filter("b > a"), least, ["a"]).select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = join_totals(large, least, ["a"]).select("b", "m").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(least.select("a", F.col("m").alias("b"))).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(edges.select("b", "b").distinct())
