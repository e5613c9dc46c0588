"""Token ids as flat binary files with document offsets, written and read in parallel.

A part holds the documents of one range of ``doc_id``: ``<part>.ids`` has their
ids in a row as little-endian unsigned integers, by default of the smallest type
that holds the vocabulary, ``<part>.index`` has two 64-bit
integers per document, its id and where its tokens end in the part.  A part's
base, the tokens of all parts before it, comes from a prefix sum over the parts.
Files have no header, so any reader can map them into memory.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.encoding import binaries, encoded, id_type, text_encoder

_NO_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class TokenFiles:
    """Parts in document order: path without suffix, documents, tokens, tokens before."""

    parts: list[tuple[str, int, int, int]]
    dtype: str


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, dtype: str | None = None,
                      special_as_text: bool = False) -> TokenFiles:
    """Encode ``text`` (null: empty) plus ``end_id`` of each document into ``folder``, by ascending ``doc_id``.

    Rows without an id come first; rows with equal ids stay apart, in text order.
    ``folder`` must be reachable by all executors.  A task that runs again writes
    files of its own, and only those of the attempt that succeeded are listed.
    """
    dtype = dtype or id_type(tokenizer_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, index, tokens = text_encoder(tokenizer_file, special_as_text), [np.zeros((0, 2), np.int64)], 0
        part = TaskContext.get().partitionId()
        store, path = _store(f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}")
        store.create_dir(path.rpartition("/")[0], recursive=True)
        with store.open_output_stream(f"{path}.ids") as out:
            for batch in batches:
                for doc_ids, ids, starts in encoded(batch, encoder, end_id):
                    out.write(ids.astype(dtype).tobytes())
                    index.append(np.stack([doc_ids.fill_null(_NO_ID).to_numpy(), tokens + starts[1:]], axis=1))
                    tokens += len(ids)
        index = np.concatenate(index)
        with store.open_output_stream(f"{path}.index") as out:
            out.write(index.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path.rpartition("/")[2]], "docs": [len(index)], "tokens": [tokens]})

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    listed = ordered.mapInArrow(write, "part long, path string, docs long, tokens long").collect()
    parts, base = [], 0
    for row in sorted(listed):
        if row["docs"]:
            parts.append((f"{folder}/{row['path']}", row["docs"], row["tokens"], base))
            base += row["tokens"]
    return TokenFiles(parts, dtype)


def read_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """One row per document: doc_id, start (tokens of all documents before it), n_tokens, ids (little-endian unsigned 32-bit)."""
    parts, size = files.parts, np.dtype(files.dtype).itemsize
    names = ["doc_id", "start", "n_tokens", "ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column(0).to_pylist():
                path, _, _, base = parts[k]
                store, path = _store(path)
                with store.open_input_stream(f"{path}.index") as index:
                    index = np.frombuffer(index.read(), "<i8").reshape(-1, 2)
                mapped = pa.memory_map(f"{path}.ids") if isinstance(store, fs.LocalFileSystem) else store.open_input_file(f"{path}.ids")
                with mapped:
                    for at in range(0, len(index), 512):
                        ends = index[at:at + 512, 1]
                        starts = np.concatenate([[index[at - 1, 1] if at else 0], ends[:-1]])
                        ids = np.frombuffer(mapped.read_at(int(ends[-1] - starts[0]) * size, int(starts[0]) * size), files.dtype)
                        docs = index[at:at + 512, 0]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(docs, mask=docs == _NO_ID), pa.array(starts + base), pa.array(ends - starts),
                            binaries(ids.astype("<u4"), starts - starts[0])], names)

    schema = "doc_id long, start long, n_tokens long, ids binary"
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.range(0, len(parts), 1, len(parts)).mapInArrow(read, schema)
