"""Centroid clustering over dictionaries of subvectors.

Vectors are stored once as codes: each block of dimensions has a dictionary of the
distinct subvectors in a chunk of rows, and a row keeps their numbers, without
loss.  In a round, the distance from a centroid's part to each distinct subvector
is computed once, and a row's distance is the sum of those of its codes.  Chunks are
independent, so their dictionaries stay small for any table, and no row is moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.vectors import scaled_vectors, summed, vector_column
from tablelens.sources.tables import new_run_dir

SCALE = 256
_LARGEST = 1 << 26
_BLOCK = 2
_CHUNK_ROWS = 1 << 15
_HALF = 1 << 30


@dataclass(frozen=True)
class Clusters:
    """``assigned``: a row per vector with key, cluster and distance.  The lists have one entry per cluster."""

    assigned: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def _encode(values: np.ndarray) -> tuple[bytes, bytes, list[int]]:
    """Codes (a row per block), the subvectors of all dictionaries in a row, and the size of each."""
    codes, entries, sizes = [], [], []
    for at in range(0, values.shape[1], _BLOCK):
        part = values[:, at:at + _BLOCK]
        packed = part @ (1 << 28) ** np.arange(part.shape[1])
        _, first, code = np.unique(packed, return_index=True, return_inverse=True)
        codes.append(code.astype("<u2"))
        entries.append(part[first].astype("<i4").ravel())
        sizes.append(len(first))
    return np.stack(codes).tobytes(), np.concatenate(entries).tobytes(), sizes


def encode_vectors(vectors: DataFrame, dims: int, key: str, column: str) -> DataFrame:
    """Chunks of whole vectors as dictionaries and codes, with their keys."""
    def chunk(keys: list[pa.Array], values: list[np.ndarray]) -> pa.RecordBatch:
        codes, entries, sizes = _encode(np.concatenate(values))
        return pa.RecordBatch.from_arrays([pa.array([pa.concat_arrays(keys).to_pylist()], pa.list_(pa.int64())), pa.array([codes]), pa.array([entries]),
                                           pa.array([sizes], pa.list_(pa.int32()))], ["keys", "codes", "entries", "sizes"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, held = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), _CHUNK_ROWS):
                some = batch.slice(at, _CHUNK_ROWS)
                rows, x = scaled_vectors(some.column(1), dims, SCALE, _LARGEST)
                if held and held + len(x) > _CHUNK_ROWS:
                    yield chunk(keys, values)
                    keys, values, held = [], [], 0
                if len(x):
                    keys.append(some.column(0).take(pa.array(rows)))
                    values.append(x)
                    held += len(x)
        if held:
            yield chunk(keys, values)

    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("key"), vector_column(column))
    return rows.mapInArrow(work, "keys array<long>, codes binary, entries binary, sizes array<int>")


def _nearest(codes: bytes, entries: bytes, sizes: list[int], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """Each row's nearest centroid (the first of equals) and its distance, and (subvectors, codes) of each block."""
    codes = np.frombuffer(codes, "<u2").reshape(len(sizes), -1)
    entries = np.frombuffer(entries, "<i4").astype(np.int64)
    total, blocks, at = np.zeros((codes.shape[1], len(centroids)), np.int64), [], 0
    for block, size in enumerate(sizes):
        part = centroids[:, block * _BLOCK:(block + 1) * _BLOCK]
        own = entries[at:at + size * part.shape[1]].reshape(size, -1)
        at += own.size
        total += sum(np.square(own[:, [d]] - part[:, d]) for d in range(part.shape[1]))[codes[block]]
        blocks.append((own, codes[block]))
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(total)), nearest], blocks


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, seed: str = "2",
                    key: str = "vec_id", column: str = "embedding") -> Clusters:
    """Cluster all whole vectors: those with ``dims`` entries, none null, NaN or infinite.

    Entries count as ``floor(256 * entry)``, held within 2**26.  The first centroids
    are the ``k`` vectors whose key has the smallest SHA-256 after ``seed``; with fewer
    vectors there are fewer clusters.  A round assigns every vector to the nearest
    centroid (of equals the first) and moves centroids to the floor of their vectors'
    mean; a centroid without vectors stays.  Vectors are then assigned once more.
    Rows without a key are clustered too, but only become first centroids when there
    are fewer than ``k`` others; repeated rows count repeatedly.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "clusters")
    encode_vectors(vectors, dims, key, column).write.parquet(folder)
    chunks = spark.read.parquet(folder)
    whole = F.expr(f"size(vector) = {dims} and forall(vector, e -> e is not null and not isnan(e) and abs(e) < double('infinity'))")
    drawn = (vectors.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(f"`{key}`").cast("long").cast("string")), 256).alias("drawn"), vector_column(column))
             .filter(whole).orderBy(F.asc_nulls_last("drawn"), "vector").limit(k).collect())
    centroids = scaled_vectors(pa.array([row["vector"] for row in drawn], pa.list_(pa.float64())), dims, SCALE, _LARGEST)[1]
    k = len(centroids)

    def totals(batch: pa.RecordBatch) -> np.ndarray:
        """Per cluster: number of vectors, summed distance, summed entries."""
        out = np.zeros((k, dims + 2), object)
        for codes, entries, sizes in zip(*(batch.column(c).to_pylist() for c in range(3))):
            nearest, distance, blocks = _nearest(codes, entries, sizes, centroids)
            add = lambda weights: np.bincount(nearest, weights, k).astype(np.int64).astype(object)
            out[:, 0] += add(None)
            out[:, 1] += add(distance // _HALF) * _HALF + add(distance % _HALF)
            for at, (own, code) in enumerate(blocks):
                for d in range(own.shape[1]):
                    out[:, 2 + at * _BLOCK + d] += add(own[code, d])
        return out.ravel()

    found = np.zeros((k, dims + 2), object)
    for turn in range(rounds + 1 if k else 0):
        found = np.array(summed(chunks.select("codes", "entries", "sizes"), k * (dims + 2), totals), object).reshape(k, -1)
        if turn < rounds:
            centroids = np.array([[s // row[0] for s in row[2:]] if row[0] else old.tolist() for row, old in zip(found, centroids)], np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, codes, entries, sizes in zip(*(batch.column(c).to_pylist() for c in range(4))):
                nearest, distance, _ = _nearest(codes, entries, sizes, centroids)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                                 ["key", "cluster", "distance"])

    assigned = chunks.mapInArrow(assign, "key long, cluster int, distance long").withColumnRenamed("key", key)
    return Clusters(assigned, centroids.tolist(), found[:, 1].tolist())
