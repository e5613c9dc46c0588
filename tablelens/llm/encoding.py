"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Texts repeat their words, so each distinct word (with the white space before
it) is encoded once and its ids are copied to wherever it stands.  No token
reaches over the border between a word and the white space after it, which makes
this equal to encoding the text at once; texts with white space outside ASCII are
encoded at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablelens.llm.words import SPACES, runs, text_bytes

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_KNOWN_UNITS, _KNOWN_IDS = 600_000, 6_000_000
_TOGETHER, _ENCODED_TOGETHER = 1 << 21, 4096
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[ord(c) for c in SPACES]] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_type(tokenizer_file: str) -> str:
    """The smallest little-endian unsigned type that holds every id of the tokenizer."""
    return "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"


def copied(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` that begin at ``starts``, one behind the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class TextEncoder:
    """Encodes texts without special tokens around them, and remembers the words it has seen.

    The tokenizer's special tokens that stand in a text get their own ids, or those
    of ordinary text if ``special_as_text`` is set.
    """

    def __init__(self, tokenizer_file: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = special_as_text
        self._slots: dict[bytes, int] = {}
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self._whole, self._uses = np.zeros(0, bool), np.zeros(0, np.int32)

    def _forget(self) -> None:
        """Drop the words met in one block of texts only, and more if that is not enough."""
        least = 2
        while (kept := np.flatnonzero(self._uses >= least)).size > _KNOWN_UNITS // 2:
            least *= 2
        units, lengths = list(self._slots), np.diff(self._ends)[kept]
        if lengths.sum() > _KNOWN_IDS // 2:
            kept, lengths = kept[:0], lengths[:0]
        self._slots = {units[k]: slot for slot, k in enumerate(kept.tolist())}
        self._ids = copied(self._ids, self._ends[kept], lengths)
        self._ends = np.concatenate([[0], np.cumsum(lengths)])
        self._whole, self._uses = self._whole[kept], self._uses[kept]

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; the library's results are large, so few are held at once."""
        return [e.ids for some in batched(texts, _ENCODED_TOGETHER) for e in self._tokenizer.encode_batch_fast(some, add_special_tokens=False)]

    def _learn(self, units: list[bytes]) -> None:
        texts = [unit.decode() for unit in units]
        ids = self._encoded(texts)
        self._slots.update(zip(units, range(len(self._slots), len(self._slots) + len(units))))
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([len(x) for x in ids])])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
        self._uses = np.concatenate([self._uses, np.zeros(len(units), np.int32)])
        self._whole = np.concatenate([self._whole, [_OTHER_SPACE.search(text) is not None for text in texts]])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row (null: none), and where each text starts."""
        if len(self._slots) > _KNOWN_UNITS or len(self._ids) > _KNOWN_IDS:
            self._forget()
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        border = _IS_SPACE[data]
        border[1:] &= ~border[:-1]
        border[offsets[:-1][offsets[:-1] < len(data)]] = True
        at = np.flatnonzero(border)
        units = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(np.append(at, len(data))), pa.py_buffer(data)])
        units = units.dictionary_encode()
        distinct = units.dictionary.to_pylist()
        new = [unit for unit in distinct if unit not in self._slots]
        if new:
            self._learn(new)
        slots = np.fromiter(map(self._slots.__getitem__, distinct), np.int64, len(distinct))
        self._uses[slots] += 1
        slots = slots[units.indices.to_numpy()]
        first, lengths = np.searchsorted(at, offsets), np.diff(self._ends)[slots]
        ids = copied(self._ids, self._ends[slots], lengths)
        starts = np.concatenate([[0], np.cumsum(lengths)])[first]
        whole = np.unique(np.searchsorted(first, np.flatnonzero(self._whole[slots]), "right") - 1)
        if not len(whole):
            return ids, starts
        parts = np.split(ids, starts[1:-1])
        for k, own in zip(whole.tolist(), self._encoded(texts.take(pa.array(whole)).to_pylist())):
            parts[k] = np.array(own, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str, special_as_text: bool = False) -> TextEncoder:
    """The encoder that all tasks of this process share."""
    return TextEncoder(tokenizer_file, special_as_text)


def encoded(batch: pa.RecordBatch, encoder: TextEncoder, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Some rows of a batch of ids and texts at a time: row ids, token ids in a row, where each text starts.

    Every text (null: empty) ends with ``end_id``.
    """
    for at, upto in runs(batch.column(1), _TOGETHER):
        ids, starts = encoder.encode(batch.column(1)[at:upto])
        yield batch.column(0)[at:upto], np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))


def binaries(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """``values`` as one binary per range; the ranges follow one another up to the end."""
    offsets = np.append(starts, len(values)).astype(np.int32) * values.itemsize
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int, dtype: str = "<u4",
                 special_as_text: bool = False) -> DataFrame:
    """Encode each document, append ``end_id`` and cut it into pieces of ``max_length`` tokens.

    Reads ``doc_id`` and ``text`` (null: empty) and no other column.  One row
    per piece: doc_id, piece (from 0), start (the document's ids before it),
    length, ids (of type ``dtype``).  Repeated rows give repeated pieces; an empty
    table gives none.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file, special_as_text)
        for batch in batches:
            for doc_ids, ids, starts in encoded(batch, encoder, end_id):
                lengths = np.diff(starts)
                n = -(-lengths // max_length)
                doc = np.repeat(np.arange(len(n)), n)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
                start = piece * max_length
                yield pa.RecordBatch.from_arrays([
                    doc_ids.take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(np.minimum(lengths[doc] - start, max_length)),
                    binaries(ids.astype(dtype), starts[:-1][doc] + start)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)
