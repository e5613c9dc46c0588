"""Whitening, clustering and window packing against plain computations over the same rows."""

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from tablelens.llm import centroids, whitening, windows
from tablelens.llm.encoding import tokenizer_path
from tokenizers import Tokenizer

NAN, INF = float("nan"), float("inf")


def made_vectors(spark, dims, n, partitions=5):
    """Random vectors, many equal ones, and rows that are not whole."""
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(n, dims)) @ rng.normal(size=(dims, dims)) / 8
    rows = [(i, v) for i, v in enumerate(mixed.tolist())] + [(n + i, mixed[0].tolist()) for i in range(n // 3)] + [(5, mixed[7].tolist()), (None, mixed[9].tolist())]
    bad = [(-1, None), (-2, []), (-3, [0.5] * (dims - 1)), (-4, [None] * dims), (-5, [NAN] * dims), (-6, [INF] + [0.0] * (dims - 1))]
    table = spark.createDataFrame([(k, v, "x", 1) for k, v in rows + bad], "vec_id long, embedding array<double>, key string, vector int")
    return rows, table.repartition(partitions)


def test_whitening_matches_exact_fractions(spark):
    rows, table = made_vectors(spark, 6, 200)
    model = whitening.fit_whitening(table, dims=6, components=4)
    x = [[math.floor(1024 * c) + 100_000 for c in v] for _, v in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    exact = [[float(sum((n * r[i] - sums[i]) * (n * r[j] - sums[j]) for r in x) / Fraction(n) ** 3) for j in range(6)] for i in range(6)]
    values, vectors = np.linalg.eigh(np.array(exact))
    assert model.n == n and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    white = (np.array(x, float) - np.array(sums) / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = whitening.whiten(table, model).collect()
    assert len(found) == n
    expected = {}
    for (key, _), own, w in zip(rows, x, white):
        expected[key] = (sum((n * c - s) ** 2 for c, s in zip(own, sums)), np.abs(w))
    for r in found:
        if r["vec_id"] != 5:
            far, w = expected[r["vec_id"]]
            assert int(r["deviation"]) == far and np.allclose(np.abs(r["whitened"]), w, atol=1e-8)


def test_whitening_of_huge_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    huge = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 1.0]), (3, [0.0, 2.0])], schema)
    model = whitening.fit_whitening(huge, dims=2)
    assert model.identity_error < 1e-4 and whitening.whiten(huge, model).count() == 3
    one = spark.createDataFrame([(1, [1.0, 2.0])], schema)
    model = whitening.fit_whitening(one, dims=2)
    assert model.explained == [] and [(r["whitened"], int(r["deviation"])) for r in whitening.whiten(one, model).collect()] == [([], 0)]
    none = one.limit(0)
    assert whitening.whiten(none, whitening.fit_whitening(none, dims=2)).count() == 0


def plain_clusters(rows, k, rounds):
    x = [[math.floor(256 * c) for c in v] for _, v in rows]
    drawn = sorted((hashlib.sha256(f"2:{key}".encode()).hexdigest(), v) for (key, _), v in zip(rows, x) if key is not None)
    centres = [v for _, v in drawn[:k]]
    for turn in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres)) for v in x]
        if turn < rounds:
            for j in range(k):
                own = [v for v, (_, c) in zip(x, near) if c == j]
                if own:
                    centres[j] = [sum(c) // len(own) for c in zip(*own)]
    return centres, near


def test_clusters_match_a_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(centroids, "_CHUNK_ROWS", 64)
    rows, table = made_vectors(spark, 5, 300)
    found = centroids.cluster_vectors(table, k=7, rounds=3, dims=5)
    centres, near = plain_clusters(rows, 7, 3)
    assert found.centroids == centres
    got = sorted(((r["vec_id"] is None, r["vec_id"] or 0, r["distance"], r["cluster"]) for r in found.assigned.collect()))
    assert got == sorted((key is None, key or 0, d, c) for (key, _), (d, c) in zip(rows, near))
    assert found.inertia == [sum(d for d, c in near if c == j) for j in range(7)]


def test_clusters_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = centroids.cluster_vectors(few, k=4, dims=2)
    assert len(found.centroids) == 2 and {r["cluster"] for r in found.assigned.collect()} == {0}
    assert centroids.cluster_vectors(few.limit(0), k=4, dims=2).assigned.count() == 0


@pytest.mark.parametrize("partitions", [1, 4])
def test_windows_hold_every_token_once_without_padding(spark, partitions):
    rng = random.Random(8)
    texts = [None, "", "word " * 900, "<|endoftext|> x"] + [" ".join(rng.choices(["ab", "cd", "Zürich", "42"], k=rng.choice([3, 3, 40, 150]))) for _ in range(300)]
    docs = spark.createDataFrame([(i if i else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(partitions)
    path, found = tokenizer_path("byte_bpe_50k.json"), {}
    sequences = {}
    for r in windows.pack_windows(docs, path, 1, 128).collect():
        found.setdefault(r["doc_id"] or 0, []).append((r["start"], r["ids"], r["doc_tokens"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        parts, at = sorted(found[i]), 0
        for start, part, size in parts:
            assert start == at and size == len(ids)
            at += len(part) // 4
        assert np.frombuffer(b"".join(p for _, p, _ in parts), "<u4").tolist() == ids
    short = 0
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        short += at < 128
        assert at <= 128 and at & at - 1 == 0
    assert short <= 7 * partitions
    assert windows.pack_windows(docs.limit(0), path, 1, 128).count() == 0


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(1)
    lengths = [rng.randrange(1, 101) for _ in range(2000)]
    gaps = []
    for n in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= n]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else 100) - n)
    packed = windows.best_fit_decreasing([(i, n) for i, n in enumerate(lengths)], 100)
    assert [room for room, _ in packed] == sorted(gaps)
