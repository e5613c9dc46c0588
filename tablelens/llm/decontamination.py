"""Benchmark passages in training text, also edited ones.

Each test item is looked for by all of its n-grams, so that an edited copy is found
by any that it keeps.  Where a document holds one, a bound from the words that the
item and the place have in common rules out chance meetings; Smith-Waterman alignment
of the words around it with the item scores the others, whatever was changed in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.words import ngrams_by_text, runs, word_hashes

SEED_WORDS = 4
BLOCK_ITEMS = 20_000
LEAKS = "doc_id long, item_id long, score double, first_word long, last_word long"


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word sequences: score, first and last word in ``passage``.

    An equal word counts 1, a changed, missing or added one -1.
    """
    n = len(passage)
    places = np.arange(n + 1)
    row, begin = np.zeros(n + 1, np.int64), places.copy()
    best = (0, 0, 0)
    for word in item:
        step = np.where(passage == word, 1, -1)
        score, start = np.zeros(n + 1, np.int64), places.copy()
        for other, origin in ((row[:-1] + step, begin[:-1]), (row[1:] - 1, begin[1:])):
            better = other > score[1:]
            score[1:][better], start[1:][better] = other[better], origin[better]
        reach = np.maximum.accumulate((score + places) * (n + 2) + places)  # a gap from the best place to the left
        source = reach % (n + 2)
        score, start = reach // (n + 2) - places, start[source]
        row, begin = score, start
        end = int(score.argmax())
        if score[end] > best[0]:
            best = (int(score[end]), int(start[end]), end - 1)
    return best


def score_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """A score that no local alignment of ``item`` with ``passage`` exceeds.

    Between the first and last aligned word of the item, each word that the passage
    lacks costs 1 and any other one brings at most 1.
    """
    known = np.sort(passage)
    held = known[np.minimum(np.searchsorted(known, item), len(known) - 1)] == item
    total = np.concatenate([[0], np.cumsum(np.where(held, 1, -1))])
    return int((total - np.minimum.accumulate(total)).max())


class _Items:
    """One block of test items: words, and n-grams by hash."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["item_id"].to_numpy()
        self.words, self.first = word_hashes(pa.array(rows["text"], pa.string()), letters=True)
        grams, self.at = ngrams_by_text(self.words, self.first, SEED_WORDS)
        item_of = np.searchsorted(self.first, self.at, "right") - 1
        order = np.argsort(grams, kind="stable")
        self.at, self.item_of = self.at[order], item_of[order]
        self.grams, starts = np.unique(grams[order], return_index=True)
        self.starts = np.append(starts, len(grams))

    def found(self, grams: np.ndarray) -> np.ndarray:
        """Place of each hash in ``self.grams``, or -1."""
        if not len(self.grams):
            return np.full(len(grams), -1)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.where(self.grams[at] == grams, at, -1)

    def leaks(self, words: np.ndarray, hits: np.ndarray, seeds: np.ndarray, min_score: float) -> Iterator[tuple]:
        """(item, score, first word, last word) for a document with ``seeds`` at the places ``hits``."""
        n = self.starts[seeds + 1] - self.starts[seeds]
        entry = np.repeat(self.starts[seeds], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        item = self.item_of[entry]
        shift = np.repeat(hits, n) - (self.at[entry] - self.first[item])  # where the item would begin
        order = np.lexsort((shift, item))
        item, shift = item[order], shift[order]
        size = self.first[item + 1] - self.first[item]
        new = np.ones(len(item), bool)  # places whose surroundings overlap are aligned together
        new[1:] = (np.diff(item) != 0) | (np.diff(shift) > 2 * size[1:])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(item)) - 1
        low = np.maximum(0, shift[begin] - size[begin] // 2)
        high = np.minimum(len(words), shift[end] + size[begin] + size[begin] // 2 + 1)
        for i, n, a, b in zip(item[begin].tolist(), size[begin].tolist(), low.tolist(), high.tolist()):
            own, passage = self.words[self.first[i]:self.first[i + 1]], words[a:b]
            if score_bound(own, passage) < min_score * n:
                continue
            score, first, last = align(own, passage)
            if score >= min_score * n:
                yield self.ids[i], score / n, a + first, a + last


def _blocks(items: DataFrame) -> Iterator[pd.DataFrame]:
    rows = []
    for row in items.select(F.col("item_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text")).dropna().distinct().toLocalIterator():
        rows.append(tuple(row))
        if len(rows) == BLOCK_ITEMS:
            yield pd.DataFrame(rows, columns=["item_id", "text"])
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=["item_id", "text"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(ids, words, first words, n-grams, their places) for runs of documents."""
    for batch in batches:
        for at, upto in runs(batch.column(1)):
            words, first = word_hashes(batch.column(1)[at:upto], letters=True)
            yield batch.column(0)[at:upto], words, first, *ngrams_by_text(words, first, SEED_WORDS)


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = 0.5) -> DataFrame:
    """One row per document and test item that it holds a copy of.

    ``score`` is the alignment's score per word of the item, 1 for an exact copy;
    ``first_word`` and ``last_word`` place it in the document's words (parts between
    white space and ASCII punctuation).  Case and punctuation don't matter.  Items
    come in blocks of BLOCK_ITEMS, each compared with all documents, so that what
    tasks hold stays bounded.  Null texts hold nothing; an item under four words
    can't be told from ordinary text and is left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text"))
    result = docs.sparkSession.createDataFrame([], LEAKS)
    for rows in _blocks(items):
        block = _Items(rows)

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for ids, words, first, grams, at in _texts(batches):
                found = block.found(grams)
                hit = np.flatnonzero(found >= 0)
                doc = np.searchsorted(first, at[hit], "right") - 1
                out = []
                for d in np.unique(doc).tolist():
                    own = hit[doc == d]
                    text = words[first[d]:first[d + 1]]
                    out += [(ids[d].as_py(), *leak) for leak in block.leaks(text, at[own] - first[d], found[own], min_score)]
                if out:
                    yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=["doc_id", "item_id", "score", "first_word", "last_word"]).astype({"doc_id": "Int64"}))

        result = result.union(docs.mapInArrow(search, LEAKS))
    best = F.max_by(F.struct("score", "first_word", "last_word"), F.struct("score", -F.col("first_word")))
    return result.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
