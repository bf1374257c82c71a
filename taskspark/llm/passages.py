"""Passages of documents that an earlier document already holds.

A passage is a window of ``window_words`` consecutive words; it repeats when a
document with a smaller doc_id holds the same words.  Hashing every window would
move eight bytes for each word of the corpus.  Instead, windows of half the
length are hashed at the places of a difference cover: places modulo 7 in
{1, 2, 4}, whose differences give every shift.  Two equal passages, however they
are aligned, share such an anchor at the same distance from their starts.  Only
passages around an anchor that occurs twice are extended to their full length
and compared, by digests of 128 bits.

Documents are dealt into blocks by ranges of doc_id.  A block sends each anchor
or passage once, however often its documents repeat it, so that a passage found
in a large part of the corpus stays as small as the number of blocks.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

WINDOW_WORDS = 13
PERIOD, COVER = 7, (1, 2, 4)
BLOCK_BYTES = 4_000_000
RANGES = 1_000

SENT = "bucket bigint, block bigint, hashes binary"


def _factors(n: int) -> np.ndarray:
    """Odd 64-bit factors, one for each place of a window."""
    return np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(n)], np.uint64)


def _window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on; the places must leave room for them."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(_factors(size)):
        total += words[i:i + n] * factor
    return _mixed(total, 32)


def _mixed(values: np.ndarray, shift: int) -> np.ndarray:
    return (values ^ values >> np.uint64(shift)) * np.uint64(0x9E3779B97F4A7C15)


def _first_equal(rows: np.ndarray) -> np.ndarray:
    """For each row, the place of the first one that equals it."""
    order = np.lexsort(rows.T)
    rows = rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    first = np.empty(len(rows), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    return first


class Block:
    """The words of a block's documents, in order of doc_id, and their window hashes."""

    def __init__(self, docs: pa.Table, window: int):
        self.table = docs.sort_by("doc_id").combine_chunks()
        self.window = window
        self.words = [(x.as_py() or b"").split() for x in self.table["text"].cast(pa.binary())]
        self.size = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.end = np.cumsum(self.size)
        flat = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(self.words)), np.uint64, int(self.size.sum()))
        self.doc = np.repeat(np.arange(len(self.size)), self.size)
        place = np.arange(len(flat))
        self.left = self.end[self.doc] - place
        self.starts = np.flatnonzero(self.left >= window)
        self.flat = flat
        self.hashes = _window_hashes(flat, window)[self.starts]
        short = window - PERIOD + 1
        within = (place - (self.end - self.size)[self.doc]) % PERIOD
        self.anchors = np.flatnonzero((self.left >= short) & np.isin(within, COVER))
        self.anchor_hashes = _window_hashes(flat, short)[self.anchors]

    def digests(self, which: np.ndarray) -> np.ndarray:
        """128-bit digests of the chosen windows: their hashes, and others made of remixed words."""
        others = _window_hashes(_mixed(self.flat, 29), self.window)[self.starts[which]]
        return np.stack([self.hashes[which], others], axis=1)

    def candidates(self, shared: np.ndarray) -> np.ndarray:
        """Digests of the windows around an anchor in ``shared`` or held twice in this block."""
        values, count = np.unique(self.anchor_hashes, return_counts=True)
        live = np.isin(self.anchor_hashes, np.union1d(values[count > 1], shared))
        seen = np.zeros(len(self.doc) + self.window + 1, np.int64)
        seen[self.anchors[live] + 1] = 1
        seen = np.cumsum(seen)
        return self.digests(np.flatnonzero(seen[self.starts + PERIOD] > seen[self.starts]))

    def repeated(self, earlier: np.ndarray) -> np.ndarray:
        """Which words lie in a window that is in ``earlier`` or in an earlier document of this block."""
        values, count = np.unique(self.hashes, return_counts=True)
        live = np.flatnonzero(np.isin(self.hashes, np.union1d(values[count > 1], earlier[:, 0])))
        first = _first_equal(np.concatenate([earlier, self.digests(live)]))[len(earlier):] - len(earlier)
        own = self.table["doc_id"].to_numpy()[self.doc[self.starts[live]]]
        repeats = live[(first < 0) | (own[np.maximum(first, 0)] < own)]
        edge = np.zeros(len(self.doc) + 1, np.int64)
        np.add.at(edge, self.starts[repeats], 1)
        np.add.at(edge, self.starts[repeats] + self.window, -1)
        return np.cumsum(edge)[:-1] > 0


def _unpacked(hashes: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Rows of ``width`` 64-bit numbers from each value."""
    return [np.frombuffer(x.as_py(), np.uint64).reshape(-1, width) for x in hashes]


def _received(replies: pa.Table, width: int) -> np.ndarray:
    return np.concatenate([np.zeros((0, width), np.uint64), *_unpacked(replies["hashes"], width)])


def _send(block: int, hashes: np.ndarray, buckets: int) -> pa.Table:
    """One row for each bucket of hashes, each hash once."""
    hashes = hashes[_first_equal(hashes) == np.arange(len(hashes))]
    bucket = hashes[:, 0] % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    hashes, bucket = hashes[order], bucket[order]
    to, at = np.unique(bucket, return_index=True)
    return pa.table({"bucket": pa.array(to.astype(np.int64)), "block": pa.array(np.full(len(to), block, np.int64)),
                     "hashes": pa.array([x.tobytes() for x in np.split(hashes, at[1:])] if len(to) else [], pa.binary())})


def _reply(sent: pa.Table, width: int, later_only: bool) -> pa.Table:
    """For each block, which of its hashes another block (or only a lower one) also sent."""
    sent = sent.sort_by("block")
    parts = _unpacked(sent["hashes"], width)
    hashes = np.concatenate(parts)
    owner = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
    first = _first_equal(hashes)
    tell = first < np.arange(len(hashes)) if later_only else np.bincount(first)[first] > 1
    edge = np.searchsorted(owner[tell], np.arange(1, len(parts)))
    return pa.table({"block": sent["block"], "hashes": pa.array([x.tobytes() for x in np.split(hashes[tell], edge)], pa.binary())})


def _with_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """``docs`` with a block number that rises with doc_id, and the number of blocks.

    Quantiles of doc_id bound up to RANGES ranges; beyond, each range is cut evenly.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    blocks = -(-size // block_bytes) or 1
    ranges = min(blocks, RANGES)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(ranges + 1)], 20 * RANGES)).first()[0] or [0]
    edges, inner = F.array(*[F.lit(x) for x in cuts]), -(-blocks // ranges)
    at = F.greatest(F.size(F.filter(edges, lambda x: x <= F.col("doc_id"))), F.lit(1))
    low, high = F.element_at(edges, at), F.element_at(edges, F.least(at + 1, F.size(edges)))
    part = F.least(F.greatest(F.floor((F.col("doc_id") - low) / (high - low + 1) * inner), F.lit(0)), F.lit(inner - 1))
    alone = -1 - F.pmod(F.xxhash64("text"), F.lit(blocks))  # without doc_id nothing is earlier or later
    return docs.withColumn("block", F.when(F.col("doc_id").isNull(), alone).otherwise(at * inner + part).cast("long")), blocks


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS, keep: tuple[str, ...] = (),
                             block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, text, n_words, n_removed) of each row of ``docs``, and its columns ``keep``.

    Each word that lies in a window of ``window_words`` words which also starts
    in a document with a smaller doc_id is removed.  Windows are judged on the
    input.  A text that loses words becomes its other words joined by single
    spaces; all others stay as they are.

    Words are split at ASCII white space.  Null texts have no words and stay
    null.  Rows with a null doc_id stay whole and remove nothing.  Rows that
    share a doc_id do not remove each other's words.  ``keep`` may not name one
    of the result's own columns.
    """
    if window_words < PERIOD + 1:
        raise ValueError(f"a window needs {PERIOD + 1} words or more")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                       F.struct(F.lit(0).alias("_"), *keep).alias("kept"))
    rows, blocks = _with_blocks(rows, block_bytes)
    by_block = rows.groupBy("block")

    def anchors(key, table):
        block = key[0].as_py()
        found = Block(table, window_words).anchor_hashes if block >= 0 else np.zeros(0, np.uint64)
        return _send(block, found[:, None], blocks)

    def windows(key, table, shared):
        block = key[0].as_py()
        if block < 0 or not table.num_rows:
            return _send(block, np.zeros((0, 2), np.uint64), blocks)
        return _send(block, Block(table, window_words).candidates(_received(shared, 1)[:, 0]), blocks)

    def remove(key, table, earlier):
        found = Block(table, window_words)
        gone = found.repeated(_received(earlier, 2)) if key[0].as_py() >= 0 else np.zeros(len(found.doc), bool)
        total = np.append(0, np.cumsum(gone))
        removed = total[found.end] - total[found.end - found.size]
        texts = found.table["text"].to_pylist()
        for i in np.flatnonzero(removed).tolist():
            stay = ~gone[found.end[i] - found.size[i]:found.end[i]]
            texts[i] = b" ".join([w for w, s in zip(found.words[i], stay.tolist()) if s]).decode()
        return pa.table({"doc_id": found.table["doc_id"], "text": pa.array(texts, pa.string()),
                         "n_words": pa.array(found.size), "n_removed": pa.array(removed), "kept": found.table["kept"]})

    reply = "block bigint, hashes binary"
    shared = (by_block.applyInArrow(anchors, SENT).groupBy("bucket")
              .applyInArrow(lambda sent: _reply(sent, 1, later_only=False), reply))
    earlier = (by_block.cogroup(shared.groupBy("block")).applyInArrow(windows, SENT).groupBy("bucket")
               .applyInArrow(lambda sent: _reply(sent, 2, later_only=True), reply))
    result = StructType([rows.schema["doc_id"], rows.schema["text"]]).add("n_words", "long").add("n_removed", "long")
    done = by_block.cogroup(earlier.groupBy("block")).applyInArrow(
        remove, StructType(result.fields + [StructField("kept", rows.schema["kept"].dataType)]))
    return done.select("doc_id", "text", "n_words", "n_removed", *[F.col("kept")[c].alias(c) for c in keep])
