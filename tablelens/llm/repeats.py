"""Passages that occur more than once in the corpus, removed word by word.

A passage repeats where a window of ``length`` consecutive words also starts
elsewhere.  Comparing every document with an index of every other would grow with
the square of the corpus, so windows are first dealt out by their anchor, the word
n-gram with the smallest hash in them: equal windows have equal anchors.
Neighbouring windows mostly share theirs and travel as one passage.

1. Passages whose anchor occurs once can't repeat; equal passages repeat whole.
2. Different passages with one anchor may share some windows.  Each shard builds an
   FM-index of its passages and streams those in question through it; backward
   search tells which windows occur again.
3. Words under repeated windows are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.fm_index import FmIndex
from tablelens.llm.joins import join_totals
from tablelens.llm.words import mix, ngram_hashes, ngrams_by_text, runs, span_hashes, word_hashes
from tablelens.sources.tables import new_run_dir

ANCHOR_WORDS = 11
_SHARD_PASSAGES = 20_000
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_PASSAGE = "key long, start int, windows int"


def passages(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, number of windows, anchor, hash of the words."""
    at = ngrams_by_text(words, first, length)[1]
    if not len(at):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    value = ngram_hashes(words, min(ANCHOR_WORDS, length))
    grams, place, span = value, np.arange(len(value)), 1
    wide = length - min(ANCHOR_WORDS, length) + 1
    while span < wide:
        step = min(span, wide - span)
        other = value[step:] < value[:-step]
        value, place = np.where(other, value[step:], value[:-step]), np.where(other, place[step:], place[:-step])
        span += step
    anchor = place[at]
    begin = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(np.append(begin, len(at)))
    start = at[begin]
    return start, count, grams[anchor[begin]], mix(span_hashes(words, start, start + count + length - 1) + count.astype(np.uint64))


def _find_passages(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch.column(1)):
                words, first = word_hashes(batch.column(1)[a:b])
                start, count, anchor, content = passages(words, first, length)
                doc = np.searchsorted(first, start, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b].take(pa.array(doc)), pa.array((start - first[doc]).astype(np.int32)), pa.array(count.astype(np.int32)),
                    pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))], ["key", "start", "windows", "anchor", "content"])
    return docs.mapInArrow(find, _PASSAGE + ", anchor long, content long")


def _search(asked: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Repeated windows within ``asked``: passages (key, start, windows, anchor, once) that share an anchor with others."""
    spark = docs.sparkSession
    mine = asked.groupBy("key").agg(F.collect_list(F.struct("start", "windows", "anchor", "once")).alias("x"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch.column(1)):
                words, first = word_hashes(batch.column(1)[a:b])
                lists = batch.column(2)[a:b]
                doc = np.repeat(np.arange(b - a), np.diff(lists.offsets.to_numpy()))
                start, count, anchor, once = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
                begin = first[doc] + start
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b].take(pa.array(doc)), pa.array(start), pa.array(count), pa.array(anchor), pa.array(once),
                    pa.array([words[i:j].tobytes() for i, j in zip(begin.tolist(), (begin + count + length - 1).tolist())], pa.binary())],
                    ["key", "start", "windows", "anchor", "once", "words"])

    path = new_run_dir(spark, "repeats")
    docs.join(mine, "key").mapInArrow(cut, _PASSAGE + ", anchor long, once boolean, words binary").write.parquet(path)
    stored = spark.read.parquet(path)
    shards = max(1, stored.count() // _SHARD_PASSAGES)
    slots = (stored.groupBy("anchor").agg((F.count("*") / _SHARD_PASSAGES).cast("int").alias("last_slot")).filter("last_slot > 0"))
    # Slots of one anchor may share a shard: a passage visits each shard once, its own one as an indexed passage.
    shard_of = lambda slot: F.pmod(F.xxhash64("anchor", slot), F.lit(shards))
    own = shard_of(F.pmod(F.xxhash64("key", "start"), F.col("last_slot") + 1).cast("int"))
    visited = F.array_distinct(F.transform(F.sequence(F.lit(0), "last_slot"), shard_of))
    rows = (join_totals(stored, slots, ["anchor"], "left").fillna(0, ["last_slot"]).withColumn("own", own)
            .withColumn("shard", F.explode(visited)).withColumn("indexed", F.col("shard") == F.col("own")).filter("indexed or once"))
    rows = (rows.select("key", "start", "windows", "once", "words", "indexed", "shard")
            .repartition("shard").sortWithinPartitions("shard", F.desc("indexed")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, index = None, [], None
        for batch in batches:
            table = batch.to_pandas()
            for number, part in table.groupby("shard", sort=True):
                if number != shard:
                    if held:
                        yield from _ask(_index(held, length), held, length)
                    shard, held, index = number, [], None
                new, streamed = part[part["indexed"]], part[~part["indexed"]]
                if len(new):
                    held.append(new)
                if len(streamed):
                    index = index or _index(held, length)
                    yield from _ask(index, [streamed], length)
        if held:
            yield from _ask(_index(held, length), held, length)

    return rows.mapInArrow(search, _PASSAGE)


def _index(parts: list[pd.DataFrame], length: int) -> FmIndex:
    words = [w for part in parts for w in part["words"]]
    sizes = np.array([len(w) // 8 for w in words])
    return FmIndex(np.frombuffer(b"".join(words), np.uint64), np.cumsum(sizes) - sizes, length)


def _ask(index: FmIndex, parts: list[pd.DataFrame], length: int) -> Iterator[pa.RecordBatch]:
    for part in parts:
        part = part[part["once"]]
        if not len(part):
            continue
        count = part["windows"].to_numpy(np.int64)
        sizes = count + length - 1
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        least = np.repeat(np.where(part["indexed"], 2, 1), count)  # an indexed passage finds itself
        found = index.occurs(np.frombuffer(b"".join(part["words"]), np.uint64), np.repeat(np.cumsum(sizes) - sizes, count) + within, length, least)
        yield pa.RecordBatch.from_pydict({
            "key": np.repeat(part["key"].to_numpy(), count)[found],
            "start": (np.repeat(part["start"].to_numpy(), count) + within)[found].astype(np.int32),
            "windows": np.ones(int(found.sum()), np.int32)})


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """doc_id, text (the words left, one space apart), n_words (before) and n_removed of every document.

    A word goes if it lies in a run of ``length`` words that also starts anywhere
    else, in this document too; runs are judged on the input.  So every copy of a
    long passage goes, and repeated rows remove each other.  Null texts are empty.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "repeats")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.xxhash64("doc_id", text).alias("key"), text.alias("text"), F.col("doc_id").cast("long"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # A common passage puts a large share of all rows under one anchor: aggregates combine
    # before the shuffle, and Spark can split the joins.
    found = stored(_find_passages(docs.select("key", "text"), length), "passages")
    anchors = (found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
               .filter("n > 1").select("anchor", "mixed"))
    shared = stored(join_totals(found, anchors, ["anchor"]), "shared")
    place = F.xxhash64("key", "start")
    equal = shared.groupBy("anchor", "content").agg(F.count("*").alias("equal"), F.min(place).alias("one")).filter("equal > 1")
    found = stored(join_totals(shared, equal, ["anchor", "content"], "left").filter("mixed or equal > 1"), "repeated")
    asked = found.filter(F.col("mixed") & (F.col("one").isNull() | (F.col("one") == place))).withColumn("once", F.col("one").isNull())
    partly = _search(asked, docs.select("key", "text").dropDuplicates(["key"]), length)
    marks = found.filter("equal > 1").select("key", "start", "windows").union(partly)
    marks = marks.groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("marks"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch.column(1)):
                out = []
                for doc_id, text, marked in zip(*(batch.column(c)[a:b].to_pylist() for c in range(3))):
                    words = left = _WORD.findall(text)
                    if marked:
                        ends = np.zeros(len(words) + 1, np.int64)
                        start, count = np.array([(m["start"], m["windows"]) for m in marked]).T
                        np.add.at(ends, start, 1)
                        np.add.at(ends, start + count + length - 1, -1)
                        left = [w for w, covered in zip(words, np.cumsum(ends).tolist()) if not covered]
                    out.append((doc_id, " ".join(left), len(words), len(words) - len(left)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                                                 ["doc_id", "text", "n_words", "n_removed"])

    return (docs.join(marks, "key", "left").select("doc_id", "text", "marks")
            .mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long"))
