"""Byte strings that occur more than once in a corpus, found by sorting suffixes across tasks.

A string of ``window`` bytes repeats if two suffixes of the corpus begin with it, so
suffixes are sorted by their first ``window`` bytes and compared with their neighbours.
Splitters taken from a sample cut the sorted order into buckets by leading bytes.  Each
bucket is sorted by itself, word after word, and only ties look at the next word.  The
words are the leading eight bytes and a 128-bit digest of the whole window.  Splitters
are such words too.  So a very common beginning is cut further, while equal suffixes
always meet in one bucket and no match can hide across a boundary.

Sending every suffix would take many times the size of the corpus, so those that need no
sorting are settled first.  Each window has an anchor: the place in it where the following
``ANCHOR_SHARE`` of a window has the smallest hash.  Equal windows have equal anchors, so
windows whose anchor text occurs once in the corpus cannot repeat.  Neighbouring windows
share an anchor, and if all the text that they cover occurs elsewhere, each of them does.
Only windows around the ends of repeated text are left, and these are sorted.

Documents are dealt into blocks, and a block sends each key once, however often its
documents hold it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WINDOW_BYTES = 200
ANCHOR_SHARE = 0.65
BLOCK_BYTES = 2_000_000
SPLITTERS = 1_000
SAMPLE_BYTES = 2_000_000

KEYS = "bucket bigint, block bigint, keys binary"
FLAGS = "block bigint, step int, bucket bigint, flags binary"
ELSEWHERE, OTHER_TEXT, SPEAKER = 1, 2, 4
HALF, LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


@lru_cache(maxsize=4)
def _factors(seed: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value, and powers of an odd factor and of its inverse."""
    random = np.random.default_rng(seed)
    values = random.integers(0, 1 << 64, 256, dtype=np.uint64)
    factor = int(random.integers(0, 1 << 62)) * 4 + 3
    powers = [np.cumprod(np.full(length, f, np.uint64)) for f in (factor, pow(factor, -1, 1 << 64))]
    return values, *powers


class Digests:
    """64-bit digests of any piece of a text, from running sums."""

    def __init__(self, text: np.ndarray, seed: int):
        length = 1 << max(16, len(text).bit_length())
        values, powers, self.inverse = _factors(seed, length)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(values[text] * powers[:len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.inverse[start]
        found ^= found >> HALF
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> HALF)


def multikey_order(keys: np.ndarray) -> np.ndarray:
    """Order of the rows of ``keys`` by their words, where only ties look at the next word."""
    order = np.argsort(keys[:, 0], kind="stable")
    ties = np.zeros(len(keys), np.int64)  # number of the run of equal rows
    for word in range(1, keys.shape[1]):
        before = keys[order, word - 1]
        new = np.append(True, (before[1:] != before[:-1]) | (ties[1:] != ties[:-1]))[:len(keys)]
        ties = np.cumsum(new) - 1
        tied = np.flatnonzero(np.bincount(ties, minlength=1)[ties] > 1)
        if not len(tied):
            break
        rows = order[tied]
        order[tied] = rows[np.lexsort((keys[rows, word], ties[tied]))]
    return order


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct rows of ``keys``, the place of each row among them, and how often each occurs."""
    order = multikey_order(keys)
    found = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (found[1:] != found[:-1]).any(axis=1)
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return found[new], place, np.bincount(place, minlength=int(new.sum()))


def _spread(firsts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` places lie in any of the ranges."""
    edge = np.zeros(length + 1, np.int32)
    np.add.at(edge, firsts, 1)
    np.add.at(edge, ends, -1)
    return np.cumsum(edge)[:-1] > 0


class Block:
    """The texts of a block of documents, and the runs of windows that share an anchor."""

    def __init__(self, docs: pa.Table, window: int):
        self.table, self.window = docs, window
        texts = [x.as_py() or b"" for x in docs["text"].cast(pa.binary())]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.size = np.fromiter(map(len, texts), np.int64, len(texts))
        self.end = np.cumsum(self.size)
        self.digests = [Digests(self.text, seed) for seed in (1, 2)]
        anchor = max(1, int(window * ANCHOR_SHARE))
        place = np.arange(max(0, len(self.text) - anchor + 1), dtype=np.uint64)
        least = self.digests[0].of(place.view(np.int64), place.view(np.int64) + anchor)
        least = least & ~LOW | place
        places, width = window - anchor + 1, 1
        while width < places:  # least of the ``width`` values from each place on
            step = min(width, places - width)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            width += step
        room = np.repeat(self.end, self.size) - np.arange(len(self.text))
        self.starts = np.flatnonzero(room[:len(least)] >= window)
        least = least[self.starts]
        new = np.append(True, (least[1:] != least[:-1]) | (np.diff(self.starts) > 1))[:len(least)]
        self.run = np.cumsum(new) - 1
        first = self.starts[new]
        end = self.starts[np.append(np.flatnonzero(new)[1:], len(least))[:len(first)] - 1] + window
        at = (least[new] & LOW).view(np.int64)
        self.runs, self.run_place, self.run_count = distinct_keys(np.stack(
            [self.digests[0].of(at, at + anchor), *[d.of(first, end) for d in self.digests]], axis=1))

    def windows(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, key) of each window of the marked distinct ``runs``."""
        start = self.starts[runs[self.run_place][self.run]]
        lead = np.zeros(len(start), np.uint64)
        for i in range(min(8, self.window)):
            lead = lead << np.uint64(8) | self.text[start + i]
        return start, np.stack([lead, *[d.of(start, start + self.window) for d in self.digests]], axis=1)


def _send(block: int, keys: np.ndarray, bucket: np.ndarray) -> pa.Table:
    """One row for each bucket of distinct keys."""
    order = np.argsort(bucket, kind="stable")
    to, at = np.unique(bucket[order], return_index=True)
    parts = [x.tobytes() for x in np.split(keys[order], at[1:])] if len(to) else []
    return pa.table({"bucket": pa.array(to.astype(np.int64)), "block": pa.array(np.full(len(to), block, np.int64)),
                     "keys": pa.array(parts, pa.binary())})


def _received(replies: pa.Table, step: int, bucket: np.ndarray) -> np.ndarray:
    """The flags of distinct keys that were sent to ``bucket``."""
    replies = replies.filter(pa.array(np.asarray(replies["step"]) == step)).sort_by("bucket")
    flags = np.zeros(len(bucket), np.uint8)
    flags[np.argsort(bucket, kind="stable")] = np.frombuffer(b"".join(x.as_py() for x in replies["flags"]), np.uint8)
    return flags


def _compare(sent: pa.Table, step: int) -> pa.Table:
    """Flags for the keys of each block.

    They tell whether another block sent the key too, whether its anchor has other text
    around it somewhere, and whether this block is the first of those that sent it.
    """
    sent = sent.sort_by("block")
    parts = [np.frombuffer(x.as_py(), np.uint64).reshape(-1, 3) for x in sent["keys"]]
    keys, place, count = distinct_keys(np.concatenate(parts))
    flags = np.where(count > 1, ELSEWHERE, 0)
    if step == 0:
        _, anchor, texts = np.unique(keys[:, 0], return_inverse=True, return_counts=True)
        flags |= np.where(texts[anchor] > 1, OTHER_TEXT, 0)
    flags = flags[place]
    flags[np.unique(place, return_index=True)[1]] |= SPEAKER
    back = np.split(flags.astype(np.uint8), np.cumsum([len(x) for x in parts])[:-1])
    return pa.table({"block": sent["block"], "step": pa.array(np.full(len(parts), step, np.int32)), "bucket": sent["bucket"],
                     "flags": pa.array([x.tobytes() for x in back], pa.binary())})


def _share(digest: np.ndarray, parts: int) -> np.ndarray:
    """An even share out of ``parts`` for each digest."""
    return ((digest >> HALF) * np.uint64(parts) >> HALF).astype(np.int64)


def _splitters(sample: pa.Table, window: int, parts: int) -> np.ndarray:
    """Keys that cut the suffixes that are likely to be sorted into ``parts`` of equal size."""
    block = Block(sample, window)
    anchors, at, texts = np.unique(block.runs[:, 0], return_inverse=True, return_counts=True)
    likely = texts[at] > 1
    _, keys = block.windows(likely if likely.any() else np.ones(len(at), bool))
    keys, _, _ = distinct_keys(keys)
    return keys[np.arange(1, parts) * len(keys) // parts] if len(keys) else keys


def _bucket(keys: np.ndarray, splitters: np.ndarray, parts: int) -> np.ndarray:
    """Bucket of each of the sorted ``keys``: its range between splitters, each dealt into ``parts``."""
    cut = np.zeros(len(keys) + 1, np.int64)
    leads, digests = keys[:, 0].copy(), keys[:, 1].copy()
    for lead, digest, _ in splitters:
        low, high = np.searchsorted(leads, lead), np.searchsorted(leads, lead, "right")
        cut[low + np.searchsorted(digests[low:high], digest)] += 1
    return np.cumsum(cut)[:-1] * parts + _share(keys[:, 2], parts)


def remove_repeated_bytes(docs: DataFrame, window_bytes: int = WINDOW_BYTES, keep: tuple[str, ...] = (),
                          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) of each row of ``docs``, and its columns ``keep``.

    Texts count as UTF-8 bytes, null ones as empty.  Each byte in a string of
    ``window_bytes`` bytes that also starts anywhere else is removed, be it in the same
    text, where the two may overlap.  Matches do not cross texts and are judged on
    the input, so all occurrences go, the first one too.  ``kept`` has the other bytes;
    it can cut through a character.  ``n_spans`` counts the runs of removed bytes.

    Rows that repeat a doc_id, or have none, are texts of their own.  ``keep`` may not
    name one of the result's own columns.  A text must fit into a task's memory about
    60 times.
    """
    rows = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *keep).alias("kept_columns"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    blocks = -(-size // block_bytes) or 1
    digest = F.xxhash64("doc_id", "text")
    # The sample sets the sizes of buckets, not what is found; one giant text could overflow it.
    sample = rows.where(F.pmod(digest, F.lit(-(-size // SAMPLE_BYTES) or 1)) == 0).where(F.octet_length("text") < SAMPLE_BYTES)
    ranges = min(blocks, SPLITTERS)
    splitters = _splitters(sample.select("text").toArrow(), window_bytes, ranges)
    parts = -(-blocks // ranges)
    by_block = rows.withColumn("block", F.pmod(F.shiftright(digest, 20), F.lit(blocks))).groupBy("block")

    def anchors(key, table):
        block = Block(table, window_bytes)
        return _send(key[0].as_py(), block.runs, _share(block.runs[:, 0], blocks))

    def settled(block, replies):
        flags = _received(replies, 0, _share(block.runs[:, 0], blocks))
        repeated = (flags & ELSEWHERE > 0) | (block.run_count > 1)
        # Of the blocks that hold the same text around an anchor, one shows it to the others.
        start, keys = block.windows((flags & OTHER_TEXT > 0) & (~repeated | (flags & SPEAKER > 0)))
        return repeated, start, *distinct_keys(keys)

    def suffixes(key, table, replies):
        _, _, keys, _, _ = settled(Block(table, window_bytes), replies)
        return _send(key[0].as_py(), keys, _bucket(keys, splitters, parts))

    def remove(key, table, replies):
        block = Block(table, window_bytes)
        repeated, start, keys, place, count = settled(block, replies)
        again = (_received(replies, 1, _bucket(keys, splitters, parts)) & ELSEWHERE > 0) | (count > 1)
        found = np.append(block.starts[repeated[block.run_place][block.run]], start[again[place]])
        gone = _spread(found, found + window_bytes, len(block.text))
        begin = block.end - block.size
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        opens[begin[block.size > 0]] = gone[begin[block.size > 0]]
        removed, spans = (np.append(0, np.cumsum(x))[np.stack([begin, block.end])] for x in (gone, opens))
        kept = [block.text[a:b][~gone[a:b]].tobytes() for a, b in zip(begin.tolist(), block.end.tolist())]
        return pa.table({"doc_id": table["doc_id"], "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(block.size),
                         "n_removed": pa.array(removed[1] - removed[0]), "n_spans": pa.array(spans[1] - spans[0]),
                         "kept_columns": table["kept_columns"]})

    first = by_block.applyInArrow(anchors, KEYS).groupBy("bucket").applyInArrow(lambda sent: _compare(sent, 0), FLAGS)
    second = (by_block.cogroup(first.groupBy("block")).applyInArrow(suffixes, KEYS)
              .groupBy("bucket").applyInArrow(lambda sent: _compare(sent, 1), FLAGS))
    result = StructType([rows.schema["doc_id"]]).add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    result = StructType(result.fields + [rows.schema["kept_columns"]])
    done = by_block.cogroup(first.union(second).groupBy("block")).applyInArrow(remove, result)
    return done.select("doc_id", "kept", "n_bytes", "n_removed", "n_spans", *[F.col("kept_columns")[c].alias(c) for c in keep])
