"""Documents whose sets of word n-grams overlap, joined exactly and grouped into components.

1. Documents with equal sets become one class, so copies are compared once.
2. Pairs of min-hash keys bring most near copies together; each class is compared with
   one other class of its key, which already joins large groups by few comparisons.
3. Two sets with similarity t share k n-grams among the rarest (1 - t) of either and k
   more.  Classes still apart that share such an n-gram are searched by a signature tree:
   nodes hold the union of their members' token bitmaps and their range of sizes,
   and a pair of nodes is opened only if sets in them could overlap enough.
4. What the tree leaves is compared exactly.

Steps 2 and 3 only propose pairs.  Step 3 misses none between classes apart, which
makes the components exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.components import connected_components
from tablelens.llm.words import mix, ngrams_by_text, runs, word_hashes
from tablelens.sources.tables import new_run_dir

_BUCKETS, _DEPTH = 512, 4
_KEYS = 4
_LEAF = 16
_COMMON = 200_000
_COMPARED_TOGETHER = 4096
_SHARED_PART = 50
_FILTER_BITS = 1 << 23
_OPENED_TOGETHER = 1 << 14


def text_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, in a row, and where each set starts.

    A text under ``n`` words has its whole word sequence as the only one, a text
    without words none.
    """
    words, first = word_hashes(texts, fold_case=True)
    grams, at = ngrams_by_text(words, first, n)
    owner = np.searchsorted(first, at, "right") - 1
    n_words = np.diff(first)
    for size in range(1, n):
        short = np.flatnonzero(n_words == size)
        if len(short):
            whole, at = ngrams_by_text(words, first, size)
            mine = np.isin(at, first[short])
            grams = np.concatenate([grams, whole[mine] ^ np.uint64(size)])
            owner = np.concatenate([owner, np.searchsorted(first, at[mine], "right") - 1])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _common_ngrams(docs: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that most documents share and their counts, sorted by hash.

    They only fix an order, rare before common, in which any error costs time but
    no result; so a task reports what recurs in a batch, and _COMMON are kept.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [text_sets(batch.column(1)[a:b], n)[0] for a, b in runs(batch.column(1))]
            grams, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *grams]), return_counts=True)
            seen = counts >= 4
            yield pa.RecordBatch.from_pydict({"gram": grams[seen].view(np.int64), "n": counts[seen]})

    common = (docs.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "gram").limit(_COMMON).toPandas())
    grams = common["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], common["n"].to_numpy(np.int64)[order]


def _describe(docs: DataFrame, n: int, threshold: float) -> DataFrame:
    """Per document: size and identity of its set, min-hash keys, bitmap and the rarest n-grams."""
    common, counts = _common_ngrams(docs, n)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch.column(1)):
                grams, first = text_sets(batch.column(1)[a:b], n)
                size = np.diff(first)
                full, starts = np.flatnonzero(size), first[:-1][size > 0]
                owner = np.repeat(np.arange(b - a), size)
                total, keys = np.zeros((2, b - a), np.uint64), np.zeros((b - a, _KEYS), np.uint64)
                bits = np.zeros((b - a, _BUCKETS, _DEPTH), bool)
                frequent = np.zeros(len(grams), np.int64)
                if len(grams):
                    total[0, full] = np.add.reduceat(grams, starts)
                    total[1, full] = np.add.reduceat(mix(grams + np.uint64(1)), starts)
                    for k in range(_KEYS):
                        keys[full, k] = np.minimum.reduceat(mix(grams + np.uint64(k + 2)), starts) + np.uint64(k)
                    bucket = (grams >> np.uint64(55)).astype(np.int64)
                    new = np.flatnonzero(np.diff(owner * _BUCKETS + bucket, prepend=-1))
                    nth = np.arange(len(grams)) - np.repeat(new, np.diff(np.append(new, len(grams))))
                    counted = nth < _DEPTH
                    bits[owner[counted], bucket[counted], nth[counted]] = True
                    if len(common):
                        place = np.minimum(np.searchsorted(common, grams), len(common) - 1)
                        frequent = np.where(common[place] == grams, counts[place], 0)
                order = np.lexsort((grams, frequent, owner))
                rarest = np.minimum(size, size - np.ceil(threshold * size - 1e-9).astype(np.int64) + _least_shared(size))
                mine = order[np.arange(len(grams)) - np.repeat(first[:-1], size) < np.repeat(rarest, size)]
                lists = lambda x, cuts: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.ascontiguousarray(x).view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b], pa.array(size), pa.array(total[0].view(np.int64)), pa.array(total[1].view(np.int64)),
                    lists(keys, np.arange(b - a + 1) * _KEYS), pa.array([x.tobytes() for x in np.packbits(bits.reshape(b - a, -1), axis=1)], pa.binary()),
                    lists(grams[mine], np.concatenate([[0], np.cumsum(rarest)]))],
                    ["doc_id", "n_shingles", "sum_a", "sum_b", "keys", "bits", "rarest"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, sum_a long, sum_b long, keys array<long>, bits binary, rarest array<long>")


def _least_shared(size: np.ndarray) -> np.ndarray:
    """How many of its rarest n-grams a set shares with any similar one; chance meetings share fewer."""
    return size // _SHARED_PART + 1


def _mentioned(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most of those that ``ids`` (column b) doesn't name: a filter of 1 MB for any number of ids."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(_FILTER_BITS))
    words = (ids.select(slot("b").alias("slot")).groupBy((F.col("slot") / 32).cast("int").alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot") % 32).cast("int"))).alias("bits")).toPandas())
    bits = np.zeros(_FILTER_BITS // 32, np.uint32)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)

    @F.pandas_udf("boolean")
    def named(slots: pd.Series) -> pd.Series:
        slots = slots.to_numpy(np.int64)
        return pd.Series(bits[slots >> 5] >> (slots & 31).astype(np.uint32) & 1 == 1)

    return docs.filter(named(slot("doc_id")))


def _links(pairs: DataFrame, docs: DataFrame, n: int, threshold: float) -> DataFrame:
    """The pairs (a, b) of documents whose exact similarity reaches ``threshold``.

    Texts travel to the pairs' first document; one with many partners is sent to
    several tasks.
    """
    many = pairs.groupBy("a").agg((F.count("*") / _COMPARED_TOGETHER).cast("int").alias("last_slot"))
    to_first = many.select("a", F.col("a").alias("b"), F.explode(F.sequence(F.lit(0), "last_slot")).alias("slot"))
    to_others = pairs.join(many, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("last_slot") + 1).cast("int").alias("slot"))
    wanted = to_first.union(to_others)
    rows = wanted.join(_mentioned(docs, wanted).withColumnRenamed("doc_id", "b"), "b")
    rows = rows.select("a", "b", "text", "slot").repartition("a", "slot").sortWithinPartitions("a", "slot", F.col("a") != F.col("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = np.zeros(0, np.uint64)
        for batch in batches:
            for start, end in runs(batch.column(2)):
                grams, first = text_sets(batch.column(2)[start:end], n)
                a, b = (batch.column(c)[start:end].to_numpy() for c in (0, 1))
                linked = np.zeros(end - start, bool)
                for k in range(end - start):
                    own = grams[first[k]:first[k + 1]]
                    if a[k] == b[k]:
                        mine = own
                    elif min(len(own), len(mine)) >= threshold * max(len(own), len(mine)) > 0:
                        place = np.minimum(np.searchsorted(mine, own), len(mine) - 1)
                        same = int((mine[place] == own).sum())
                        linked[k] = round(100 * same) >= round(100 * threshold) * (len(own) + len(mine) - same)
                yield pa.RecordBatch.from_pydict({"a": a[linked], "b": b[linked]})

    return rows.mapInArrow(compare, "a long, b long")


class SignatureTree:
    """Sets under nodes of two, each with the union of bitmaps and the range of sizes.

    A bitmap counts a set's tokens per bucket: n tokens set the bucket's first n bits.
    Two sets share at most their common bits plus the tokens that either has beyond
    a bucket's bits.
    """

    def __init__(self, bits: np.ndarray, size: np.ndarray, group: np.ndarray):
        spare = size - np.bitwise_count(bits).sum(1)
        starts = np.arange(0, len(size), _LEAF)
        level = [np.bitwise_or.reduceat(bits, starts), np.minimum.reduceat(size, starts), np.maximum.reduceat(size, starts),
                 np.maximum.reduceat(spare, starts), np.minimum.reduceat(group, starts), np.maximum.reduceat(group, starts)]
        self.members = (bits, size, size, spare, group, group)
        self.levels = [level]
        while len(level[1]) > 1:
            starts = np.arange(0, len(level[1]), 2)
            level = [f.reduceat(x, starts) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum, np.maximum), level)]
            self.levels.append(level)

    @staticmethod
    def _possible(nodes: tuple | list, a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
        """Whether sets of different groups below nodes ``a`` and ``b`` may reach the threshold."""
        bits, low, high, spare, first, last = nodes
        apart = (first[a] != last[b]) | (first[b] != last[a])
        close = (high[a] >= threshold * low[b]) & (high[b] >= threshold * low[a])
        shared = np.bitwise_count(bits[a] & bits[b]).sum(1) + np.minimum(spare[a], spare[b])
        return apart & close & (shared * (1 + threshold) >= threshold * (low[a] + low[b]) - 1e-6)

    def pairs(self, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Members of different groups that may be similar: the tree traversed against itself."""
        root = np.zeros(1, np.int64)
        open_pairs, found = [(len(self.levels) - 1, root, root)], [np.zeros((2, 0), np.int64)]
        while open_pairs:
            depth, a, b = open_pairs.pop()
            if len(a) > _OPENED_TOGETHER:
                half = len(a) // 2
                open_pairs += [(depth, a[:half], b[:half]), (depth, a[half:], b[half:])]
                continue
            keep = self._possible(self.levels[depth] if depth >= 0 else self.members, a, b, threshold)
            a, b = a[keep], b[keep]
            if depth < 0:
                found.append(np.stack([a, b]))
            elif len(a):
                width = 2 if depth else _LEAF
                i, j = (x.ravel() for x in np.indices((width, width)))
                a, b = (a[:, None] * width + i).ravel(), (b[:, None] * width + j).ravel()
                keep = (b < len(self.levels[depth - 1][1] if depth else self.members[1])) & (a <= b if depth else a < b)
                open_pairs.append((depth - 1, a[keep], b[keep]))
        return tuple(np.concatenate(found, axis=1))


def _candidates(classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs of classes in different components that share one of their rarest n-grams and may be similar."""
    rows = classes.select("doc_id", "component_id", F.explode("rarest").alias("gram"))
    same = Window.partitionBy("gram")
    rows = (rows.withColumn("least", F.min("component_id").over(same)).withColumn("most", F.max("component_id").over(same))
            .filter("least != most").select("doc_id", "gram"))
    rows = (rows.join(classes.select("doc_id", "component_id", "n_shingles", "bits"), "doc_id")
            .repartition("gram").sortWithinPartitions("gram", "component_id", "n_shingles"))

    def propose(rows: pa.Table) -> pa.RecordBatch:
        ids, gram, group, size = (rows[c].to_numpy() for c in ("doc_id", "gram", "component_id", "n_shingles"))
        bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(gram)) + 1, [len(gram)]])
        found = [np.zeros((3, 0), np.int64)]
        for s, e in zip(starts[:-1].tolist(), starts[1:].tolist()):
            a, b = SignatureTree(bits[s:e], size[s:e], group[s:e]).pairs(threshold)
            least = _least_shared(np.minimum(size[s:e][a], size[s:e][b]))
            found.append(np.stack([np.minimum(ids[s:e][a], ids[s:e][b]), np.maximum(ids[s:e][a], ids[s:e][b]), least]))
        (a, b, least), shared = np.unique(np.concatenate(found, axis=1), axis=1, return_counts=True)
        return pa.RecordBatch.from_pydict({"a": a, "b": b, "least": least, "shared": shared})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.concat_tables([*([rest] if rest else []), pa.Table.from_batches([batch])])
            gram = rows["gram"].to_numpy()
            whole = int(np.searchsorted(gram, gram[-1])) if len(gram) else 0  # the last n-gram may go on
            if whole:
                yield propose(rows.slice(0, whole))
            rest = rows.slice(whole)
        if rest:
            yield propose(rest)

    pairs = rows.mapInArrow(search, "a long, b long, least long, shared long")
    return pairs.groupBy("a", "b").agg(F.max("least").alias("least"), F.sum("shared").alias("shared")).filter("shared >= least").select("a", "b")


def similar_documents(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Every document with ``n_shingles``, the size of its set, and ``component_id``.

    Two documents link when their sets' intersection is at least ``threshold``
    (whole hundredths) of their union; ``component_id`` is the smallest doc_id
    reachable by links.  A-Z count as a-z.  Texts without words, null or empty, link
    with nothing.  Ids are unique: rows that share one are taken as linked and
    compared by one of their texts; rows without one stand alone, with a null
    component.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "similarity")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sets = stored(_describe(docs, n, threshold), "sets")
    known = sets.filter("n_shingles > 0 and doc_id is not null")
    first = stored(known.groupBy("sum_a", "sum_b").agg(F.min("doc_id").alias("class_id")), "classes")
    classes = known.join(first.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    two = [F.xxhash64(F.lit(k), F.get("keys", F.lit(i)), F.get("keys", F.lit(j))) for k, (i, j) in enumerate(combinations(range(_KEYS), 2))]
    keyed = classes.select("doc_id", F.explode(F.array(*two)).alias("key"))
    pivots = keyed.groupBy("key").agg(F.min("doc_id").alias("a"))
    pairs = keyed.join(pivots, "key").filter("a != doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    near = connected_components(_links(stored(pairs, "keyed"), docs, n, threshold))
    placed = classes.join(near.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    far = _links(stored(_candidates(placed, threshold), "candidates"), docs, n, threshold)
    joined = connected_components(near.select(F.col("id").alias("a"), F.col("component_id").alias("b")).union(far))
    return (sets.select("doc_id", "n_shingles", "sum_a", "sum_b")
            .join(first, ["sum_a", "sum_b"], "left").join(joined.withColumnRenamed("id", "class_id"), "class_id", "left")
            .select("doc_id", "n_shingles", F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.coalesce("component_id", "class_id")).otherwise(F.col("doc_id")).alias("component_id")))
