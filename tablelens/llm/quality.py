"""Text quality learned from trusted good documents and unlabelled web text.

Positive-unlabelled learning: only documents known to be good carry a label.
With prior p of good text, the risk of a scorer g under squared loss is
p R+(good) + max(0, R-(all) - p R-(good)); the maximum keeps the estimated risk
of bad text from turning negative.  Both parts are quadratic in the weights, so
one distributed pass over all documents that sums the products of their
features is all the data the minimiser needs.  The scorer estimates
2 P(good) - 1, hence a score between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.words import ngrams_by_text, runs, text_bytes, word_hashes
from tablelens.sources.tables import new_run_dir

_BYTE_KINDS = (("abcdefghijklmnopqrstuvwxyz", 1), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2), ("0123456789", 3), (" ", 4),
               ("\t\n\r\x0b\x0c", 5), (".,;:?'\"-()", 6), ("!", 7), ("#*$%&@^~", 8), ("|<>{}[]=+_/\\", 9))
_KIND = np.zeros(256, np.int64)
for _bytes, _kind in _BYTE_KINDS:
    _KIND[[ord(c) for c in _bytes]] = _kind
_KIND[128:] = 10
N_FEATURES = 16
_HIDDEN = 96
_RNG = np.random.Generator(np.random.PCG64(7))
_MIXING, _SHIFT = _RNG.normal(size=(N_FEATURES, _HIDDEN)) / 4, _RNG.normal(size=_HIDDEN)
_SMOOTHING, _BINS = 1e-3, 1000


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes per owner."""
    order = np.lexsort((hashes, owner))
    h, o = hashes[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    return np.bincount(o[new], minlength=n)


def text_features(texts: pa.Array) -> np.ndarray:
    """Shape of each whole text, a row per text: shares of byte kinds, length, word length, repetition."""
    out = [np.zeros((0, N_FEATURES))]
    for at, upto in runs(texts):
        part, n = texts[at:upto], upto - at
        data, offsets = text_bytes(part)
        owner = np.repeat(np.arange(n), np.diff(offsets))
        kinds = np.bincount(owner * 11 + _KIND[data], minlength=n * 11).reshape(n, 11).astype(float)
        words, first = word_hashes(part, fold_case=True)
        n_words = np.diff(first)
        owner = np.repeat(np.arange(n), n_words)
        grams, at_word = ngrams_by_text(words, first, 3)
        gram_owner = owner[at_word]
        many = np.maximum(n_words, 1)
        out.append(np.column_stack([
            kinds / np.maximum(kinds.sum(1), 1)[:, None],
            np.log1p(n_words) / 10,
            np.minimum(kinds[:, [1, 2, 3, 10]].sum(1) / many, 20) / 20,
            _distinct(words, owner, n) / many,
            _distinct(grams, gram_owner, n) / np.maximum(np.bincount(gram_owner, minlength=n), 1),
            np.minimum(kinds[:, 5] / many, 1)]))
    return np.vstack(out)


@dataclass(frozen=True)
class QualityModel:
    """Scores texts; picklable, a few kilobytes."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.centre) / self.scale, -6, 6)
        return np.column_stack([np.ones(len(z)), z / 3, np.tanh(z @ _MIXING + _SHIFT)])

    def score(self, features: np.ndarray) -> np.ndarray:
        return np.clip((1 + self.inputs(features) @ self.weights) / 2, 0, 1)

    def column(self, text: Column) -> Column:
        """Score of a text column (null: as an empty text), between 0 and 1."""
        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series(self.score(text_features(pa.array(texts, pa.string(), from_pandas=True))))
        return score(text)


def estimate_prior(good: np.ndarray, everything: np.ndarray) -> float:
    """Share of good text among all: the smallest ratio of the two tails of a score.

    ``good`` and ``everything`` count documents per score bin, rising.  Above any
    threshold, all text holds at least the share ``prior`` of what good text
    holds there; the ratio is smallest where bad text is absent.  Deviation
    bounds pick the threshold, so that thin tails don't decide.
    """
    g, e = (np.cumsum(x[::-1])[::-1] / max(x.sum(), 1) for x in (good, everything))
    slack_g, slack_e = (np.sqrt(np.log(100) / 2 / max(x.sum(), 1)) for x in (good, everything))
    usable = g > 0.2 + slack_g
    if not usable.any():
        return 0.5
    best = np.argmin((e[usable] + slack_e) / (g[usable] - slack_g))
    return float(np.clip(e[usable][best] / g[usable][best], 0.01, 1))


def minimise_risk(good: np.ndarray, everything: np.ndarray, prior: float) -> np.ndarray:
    """Weights with the smallest non-negative risk.

    Both inputs are mean products of the inputs, whose first one is constant 1.
    The maximum with zero is the largest value of m * negative risk for m from 0
    to 1; the best m is 1, or where the negative risk is zero.
    """
    ridge = _SMOOTHING * np.eye(len(good))
    risk = lambda w, a: (1 + 2 * a[0] @ w + w @ a @ w) / 4
    solve = lambda m: np.linalg.solve(m * everything + prior * (1 - m) * good + ridge, prior * (1 + m) * good[0] - m * everything[0])
    negative = lambda w: risk(w, everything) - prior * risk(w, good)
    if negative(solve(1.0)) >= 0:
        return solve(1.0)
    low, high = 0.0, 1.0
    for _ in range(40):
        m = (low + high) / 2
        low, high = (m, high) if negative(solve(m)) >= 0 else (low, m)
    return solve(low)


def fit_quality(docs: DataFrame, trusted: DataFrame) -> QualityModel:
    """Learn from all ``docs`` (doc_id, text) and the ``doc_id`` of trusted good ones.

    Ids in ``trusted`` may repeat, be null or name no document.  Without any
    trusted document in ``docs`` every text scores 0.5.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "quality")

    def shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_features(batch.column(1)).astype(np.float32)
            flat = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), N_FEATURES).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), flat], ["doc_id", "features"])

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(shape, "doc_id long, features array<float>").write.parquet(path))
    good = trusted.select(F.col("doc_id").cast("long")).dropna().distinct().withColumn("good", F.lit(True))
    rows = spark.read.parquet(path).join(good, "doc_id", "left").select("features", F.coalesce("good", F.lit(False)).alias("good"))
    columns = [F.element_at("features", i + 1) for i in range(N_FEATURES)]
    shape_of_all = rows.agg(F.count_if("good"), *(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in columns)).first()
    n_good, stats = shape_of_all[0], np.array(shape_of_all[1:], float)
    size = 1 + N_FEATURES + _HIDDEN
    if not n_good:
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(size), 0.5)
    model = QualityModel(stats[:N_FEATURES], stats[N_FEATURES:] + 0.02, np.zeros(size), 0.5)

    def values(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        x = model.inputs(batch.column(0).flatten().to_numpy().reshape(-1, N_FEATURES).astype(float))
        return x, batch.column(1).to_numpy(zero_copy_only=False)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size, size))
        for batch in batches:
            x, is_good = values(batch)
            total += np.stack([x[is_good].T @ x[is_good], x.T @ x])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    sums = rows.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value")).toPandas()
    sums = sums.sort_values("cell").iloc[:, 1].to_numpy().reshape(2, size, size)
    good_mean, all_mean = sums[0] / sums[0, 0, 0], sums[1] / sums[1, 0, 0]
    apart = np.linalg.solve(good_mean + all_mean + _SMOOTHING * np.eye(size), good_mean[0] - all_mean[0])

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _BINS), np.int64)
        for batch in batches:
            x, is_good = values(batch)
            at = np.clip((x @ apart + 1) / 2 * _BINS, 0, _BINS - 1).astype(np.int64)
            total += np.stack([np.bincount(at[is_good], minlength=_BINS), np.bincount(at, minlength=_BINS)])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    tails = rows.mapInArrow(bins, "cell long, value long").groupBy("cell").agg(F.sum("value")).toPandas()
    tails = tails.sort_values("cell").iloc[:, 1].to_numpy().reshape(2, _BINS)
    prior = estimate_prior(tails[0], tails[1])
    return QualityModel(model.centre, model.scale, minimise_risk(good_mean, all_mean, prior), prior)
