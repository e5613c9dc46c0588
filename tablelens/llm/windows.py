"""Token sequences of one length by best-fit decreasing, with next to no padding.

Documents longer than a window are first cut into full windows.  What remains of
them, longest first, goes to the open window with the least room that still holds
it, found in a segment tree over remaining room.  Windows that stay open are then
filled up with cuts from the emptiest ones, so only a task's last window may stay
open; it is dealt to sequences whose lengths are powers of two, which need no
padding either.  A task packs its documents block by block as they are encoded:
memory is bounded, and neither texts nor tokens are shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.encoding import binaries, copied, encoded, text_encoder

Piece = tuple[int, int]  # place of the first token, length


class OpenWindows:
    """Windows by remaining room: a segment tree counts the windows below each node."""

    def __init__(self, capacity: int):
        self._leaf = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaf)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaf
        while node:
            self._count[node] += by
            node >>= 1

    def put(self, window: list[Piece], room: int) -> None:
        self._windows[room].append(window)
        self._change(room, 1)

    def take(self, length: int) -> tuple[list[Piece], int] | None:
        """The window with the least room of at least ``length``, and its room."""
        node, count = length + self._leaf, self._count
        if not count[node]:
            while node & 1 or not count[node + 1]:  # up to the next node on the right that holds a window
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self._leaf:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self._leaf
        self._change(room, -1)
        return self._windows[room].pop(), room

    def by_room(self) -> list[tuple[int, list[Piece]]]:
        """All windows with their room, the fullest first."""
        return [(room, window) for room, windows in enumerate(self._windows) for window in windows]


def best_fit_decreasing(pieces: list[Piece], capacity: int) -> list[tuple[int, list[Piece]]]:
    """Pieces of at most ``capacity`` tokens in windows, each with the room left in it, the fullest first."""
    windows = OpenWindows(capacity)
    for piece in sorted(pieces, key=lambda p: -p[1]):
        window, room = windows.take(piece[1]) or ([], capacity)
        window.append(piece)
        windows.put(window, room - piece[1])
    return windows.by_room()


def fill_up(windows: list[tuple[int, list[Piece]]]) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows, and the pieces that are left for less than one: the emptiest are cut to fill the fullest."""
    full, spare, last = [], [], len(windows)
    for k, (room, window) in enumerate(windows):
        if k >= last:
            break
        while room:
            if not spare:
                last -= 1
                if last <= k:
                    return full, window
                spare = windows[last][1][::-1]
            start, length = spare.pop()
            used = min(room, length)
            window.append((start, used))
            room -= used
            if used < length:
                spare.append((start + used, length - used))
        full.append(window)
    return full, spare


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """The pieces dealt to sequences whose lengths are different powers of two, the longest first."""
    left, out = sum(length for _, length in pieces), []
    pieces = pieces[::-1]
    while left:
        room, window = 1 << left.bit_length() - 1, []
        left -= room
        while room:
            start, length = pieces.pop()
            used = min(room, length)
            window.append((start, used))
            room -= used
            if used < length:
                pieces.append((start + used, length - used))
        out.append(window)
    return out


def pack_windows(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, special_as_text: bool = False) -> DataFrame:
    """Encode each document, append ``end_id`` and pack all tokens into sequences of ``capacity``.

    One row per piece of a document: doc_id, start (its document's tokens before it),
    length, doc_tokens, sequence_id, offset (in the sequence) and ids (little-endian
    unsigned 32-bit).  Reads ``doc_id`` and ``text`` (null: empty) and no other
    column; null ids stay, repeated rows are packed repeatedly, and an empty table
    gives no rows.  Sequences shorter than ``capacity`` have a power of two of tokens.
    """
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file, special_as_text)
        sequences = TaskContext.get().partitionId() << 33
        # The pool: tokens in a row; where each part of a document begins there, its id, its place in and the size of the document.
        held = (pa.array([], pa.int64()), np.zeros(0, np.uint32), np.zeros(1, np.int64), *np.zeros((2, 0), np.int64))

        def rows(pool: tuple, windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequences
            doc_ids, ids, starts, before, sizes = pool
            at, length = np.array([piece for window in windows for piece in window], np.int64).reshape(-1, 2).T
            n = np.array([len(window) for window in windows], np.int64)
            ends = np.cumsum(length)
            first = np.repeat((ends - length)[np.cumsum(n) - n], n)
            part = np.searchsorted(starts, at, "right") - 1
            number = sequences + np.repeat(np.arange(len(n)), n)
            sequences += len(n)
            return pa.RecordBatch.from_arrays([
                doc_ids.take(pa.array(part)), pa.array(before[part] + at - starts[part]), pa.array(length), pa.array(sizes[part]), pa.array(number),
                pa.array(ends - length - first), binaries(copied(ids, at, length), ends - length)], names)

        for batch in batches:
            for doc_ids, ids, starts in encoded(batch, encoder, end_id):
                sizes = np.diff(starts)
                pool = (pa.concat_arrays([held[0], doc_ids]), np.concatenate([held[1], ids]), np.concatenate([held[2][:-1], starts + held[2][-1]]),
                        np.concatenate([held[3], np.zeros(len(sizes), np.int64)]), np.concatenate([held[4], sizes]))
                starts, lengths = pool[2][:-1], np.diff(pool[2])
                whole = lengths // capacity
                cut = np.repeat(starts, whole) + capacity * (np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole))
                rest = lengths % capacity > 0
                pieces = list(zip((starts + whole * capacity)[rest].tolist(), (lengths % capacity)[rest].tolist()))
                full, left = fill_up(best_fit_decreasing(pieces, capacity))
                full += [[(at, capacity)] for at in cut.tolist()]
                if full:
                    yield rows(pool, full)
                at, length = np.array(left, np.int64).reshape(-1, 2).T
                part = np.searchsorted(pool[2], at, "right") - 1
                held = (pool[0].take(pa.array(part)), copied(pool[1], at, length), np.concatenate([[0], np.cumsum(length)]),
                        pool[3][part] + at - pool[2][part], pool[4][part])
        if len(held[1]):
            yield rows(held, powers_of_two(list(zip(held[2][:-1].tolist(), np.diff(held[2]).tolist()))))

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, schema)
