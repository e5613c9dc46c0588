"""Best-fit packing of token pieces into training sequences of one capacity.

Pieces are range-sorted by length over the cluster, so a piece's place in that
order names it.  Pieces of one length are interchangeable, and so are sequences
with equal gaps: each bulk round takes one length, longest first, finds the
successor gap (the smallest that holds it), gives the length's pieces to the
sequences with that gap by rank, and updates the gaps, until none is left.  The
rounds see one count per length, at most ``capacity`` of them for any corpus;
their outcome is a list of ranges of the order, which every task applies to
its own pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.sources.tables import new_run_dir


def best_fit(counts: list[tuple[int, int]], capacity: int) -> np.ndarray:
    """Ranges (position in the order, first sequence, offset) that place all pieces.

    ``counts``: pieces per length, longest first.  A range reaches up to the next
    one's position, and its pieces go to consecutive sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []

    def put(size: int, first: int, n: int) -> None:
        if size and n:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, n))

    placed, position, opened = [], 0, 0
    for length, left in counts:
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                n = max(1, left // (capacity // length))
                put(capacity, opened, n)
                opened += n
                continue
            size = sizes[at]
            first, n = gaps[size].pop()
            if not gaps[size]:
                del gaps[size], sizes[at]
            each = min(size // length, left)
            used = min(n, left // each)
            put(size, first + used, n - used)
            for k in range(each):
                placed.append((position, first, capacity - size + k * length))
                position += used
            put(size - each * length, first, used)
            left -= each * used
    return np.array(placed, np.int64).reshape(-1, 3)


def pack(pieces: DataFrame, capacity: int, length: str = "length", keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (both long) to every piece.

    The pieces of a sequence lie in it without gaps from offset 0 and never pass
    ``capacity`` tokens.  Other columns stay; ``keys`` only spread pieces of one
    length over tasks and may hold nulls or repeats.  A length that is null,
    below 1 or above the capacity fits nowhere and gets nulls.
    """
    spark = pieces.sparkSession
    path = new_run_dir(spark, "packing")
    fits = F.coalesce(F.col(length).between(1, capacity), F.lit(False))
    order = [F.when(fits, F.col(length)).desc_nulls_last(), *keys]
    taken = {c.lower() for c in pieces.columns}
    row = next(c for c in ("_row", *(f"_row{i}" for i in range(len(taken) + 1))) if c not in taken)
    pieces.write.parquet(f"{path}/pieces")  # sampling for the ranges would compute them once more
    (spark.read.parquet(f"{path}/pieces").repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn(row, F.monotonically_increasing_id()).write.parquet(f"{path}/sorted"))
    stored = spark.read.parquet(f"{path}/sorted")
    task = F.shiftright(row, 33)
    counted = (stored.filter(fits).groupBy(task.alias("task"), F.col(length).cast("int").alias("length")).count()
               .toPandas())  # sorted by length: a row per task and per length at most
    counts = counted.groupby("length")["count"].sum().sort_index(ascending=False)
    ranges = best_fit([(int(n), int(c)) for n, c in counts.items()], capacity)
    sizes = counted.groupby("task")["count"].sum().sort_index()
    tasks, bases = sizes.index.to_numpy(np.int64), np.concatenate([[0], np.cumsum(sizes.to_numpy(np.int64))])

    @F.pandas_udf("sequence_id long, offset long")
    def place(rows: pd.Series) -> pd.DataFrame:
        rows = rows.to_numpy(np.int64)
        position = bases[np.searchsorted(tasks, rows >> 33)] + (rows & (1 << 33) - 1)
        found = ranges[np.searchsorted(ranges[:, 0], position, "right") - 1]
        return pd.DataFrame({"sequence_id": found[:, 1] + position - found[:, 0], "offset": found[:, 2]})

    kept = [F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    if not len(ranges):
        none = F.lit(None).cast("long")
        return stored.select(*kept, none.alias("sequence_id"), none.alias("offset"))
    placed = stored.select(F.struct(*kept).alias("piece"), fits.alias("fits"), place(F.when(fits, F.col(row)).otherwise(int(tasks[0]) << 33)).alias("place"))
    return placed.select("piece.*", *(F.when(F.col("fits"), F.col(f"place.{c}")).alias(c) for c in ("sequence_id", "offset")))
