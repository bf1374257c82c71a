"""Packing of tokenised documents into training sequences of a fixed length.

Best-fit decreasing: documents longer than a sequence are first cut into full
windows; what is left of them and all shorter documents go, longest first, into
the open window with the least room that still holds them.  A segment tree over
the remaining room finds that window.

Every task packs the documents that it reads, so nothing is shuffled.  At most
the last few windows of a task stay partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from taskspark.llm.tokens import default_tokenizer, encode_texts

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENS_PER_ROUND = 4_000_000
ROWS_OUT = 2_000

PIECES = ("doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class OpenWindows:
    """Windows by remaining room, with the tightest fit found through a segment tree."""

    def __init__(self, room: int):
        self._leaves = 1 << room.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(room + 1)]

    def add(self, room: int, window: int) -> None:
        self._windows[room].append(window)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``need``."""
        count, node = self._count, need + self._leaves
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return room, self._windows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each piece, and the number of windows used."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    still_open, used = OpenWindows(room), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        left, at = still_open.take(length) or (room, used)
        used += at == used
        window[i], offset[i] = at, room - left
        if left > length:
            still_open.add(left - length, at)
    return window, offset, used


def pack_documents(docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   tokenizer: str | None = None) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) and their places in sequences.

    Each document is its ids followed by ``end_id``.  Each id lies in exactly
    one piece: ids ``start`` .. ``start + length`` of its document, held in
    ``token_ids`` as little-endian unsigned 32-bit integers.  Pieces of one
    ``sequence_id`` fill it from offset 0 without gaps.

    A null or empty text is packed as its end id alone.  Repeated rows and
    repeated or null ids are packed row by row.  Other columns are ignored.  No
    rows give no pieces.
    """
    path = tokenizer or default_tokenizer()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        ids, found, tokens = [], [], 0

        def rounds():
            nonlocal ids, found, tokens
            for batch in batches:
                names = batch.column(0).to_pylist()
                texts = (x.as_py() for x in batch.column(1))
                for doc_id, encoded in zip(names, encode_texts(texts, path, end_id)):
                    ids.append(doc_id)
                    found.append(encoded)
                    tokens += len(encoded) // 4
                    if tokens >= TOKENS_PER_ROUND:
                        yield ids, found
                        ids, found, tokens = [], [], 0
            if ids:
                yield ids, found

        for doc_ids, encoded in rounds():
            size = np.array([len(x) // 4 for x in encoded])
            pieces = -(-size // sequence_tokens)
            doc = np.repeat(np.arange(len(size)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * sequence_tokens
            length = np.minimum(size[doc] - start, sequence_tokens)
            window, offset, used = best_fit(length, sequence_tokens)
            order = np.lexsort((offset, window))
            for at in range(0, len(order), ROWS_OUT):
                rows = order[at:at + ROWS_OUT]
                ranges = zip(doc[rows].tolist(), start[rows].tolist(), length[rows].tolist())
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc_ids[d] for d in doc[rows]], pa.int64()), pa.array(start[rows]),
                    pa.array(length[rows]), pa.array([encoded[d][4 * s:4 * (s + n)] for d, s, n in ranges], pa.binary()),
                    pa.array(size[doc[rows]]), pa.array(window[rows] + first), pa.array(offset[rows])],
                    ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])
            first += used

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(pack, PIECES)
