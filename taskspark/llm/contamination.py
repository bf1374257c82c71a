"""Benchmark passages in training documents.

A document holds a benchmark window (``window_words`` consecutive words of an
item) exactly when it holds all words of the window, in order.  The search is a
prefix-filtered set join: the words of each window are ordered by how rare they
are in the corpus, and as nothing but full containment counts, the rarest word
alone is the window's prefix.  Documents meet windows on that word; its place in
both gives the only possible start, which must leave room for the whole window;
then all words are compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspark.llm.columns import with_text_columns
from taskspark.session import stored

WINDOW_WORDS = 10
BLOCK_CHARS = 16_000_000

# Words are runs of a-z, 0-9 and all bytes from 0x80 on, after A-Z became a-z.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

FOUND = "n_words bigint, hits array<struct<start: bigint, end: bigint>>, items array<bigint>"


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def _word_counts(docs: DataFrame, words: frozenset[bytes]) -> Counter:
    """How often each of ``words`` stands in all texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                total.update(filter(words.__contains__, plain_words(text.as_py() or b"")))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())],
                                         ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n"))
    return Counter({bytes(word): n for word, n in counted.collect()})


def _windows(items: list[tuple], size: int) -> dict[bytes, set]:
    """Ids of the items that hold each window; a shorter item is one window."""
    held = defaultdict(set)
    for item_id, text in items:
        words = plain_words((text or "").encode())
        for i in range(max(1, len(words) - size + 1) if words else 0):
            held[b" ".join(words[i:i + size])].add(item_id)
    return dict(held)


def _prefix_index(windows: dict[bytes, set], counts: Counter) -> dict[bytes, list[tuple[int, int]]]:
    """For the rarest word of each window: its places in windows, with their lengths."""
    places = defaultdict(set)
    for window in windows:
        words = window.split()
        at = min(range(len(words)), key=lambda i: (counts[words[i]], words[i]))
        places[words[at]].add((at, len(words)))
    return {word: sorted(found) for word, found in places.items()}


def _search(words: list[bytes], prefixes: dict, windows: dict) -> tuple[list[tuple[int, int]], set]:
    """Merged stretches of ``words`` that windows cover, and the items they come from."""
    covered, items = set(), set()
    for at, word in enumerate(words):
        if word in prefixes:
            for before, length in prefixes[word]:
                start = at - before
                if start >= 0 and start + length <= len(words):
                    found = windows.get(b" ".join(words[start:start + length]))
                    if found:
                        covered.add((start, start + length))
                        items |= found
    merged: list[tuple[int, int]] = []
    for start, end in sorted(covered):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged, items - {None}


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """Items in blocks of at most about BLOCK_CHARS characters."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                            keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` (all by default) with ``n_words``, ``hits`` and ``items``.

    ``hits`` are the stretches of words (start, end) that lie in an occurrence
    of any window of ``benchmark`` (item_id, text), ``items`` the ids of the
    items whose windows occur, in order.  Documents are searched whole, against
    one bounded block of items after the other.  What a block finds is written
    before the next one is sent out, so that tasks never hold more than one.

    Null and empty texts have no words and no hits; null and empty items have no
    windows.  An item without id marks words but is not listed.  Items that
    repeat are found alike.  Columns of the added names are replaced.
    """
    spark = docs.sparkSession
    found, keep = docs, docs.columns if keep is None else keep
    carried = [*keep, *[c for c in ["text"] if c not in keep]]  # each block searches the texts again
    blocks = 0
    for items in _item_blocks(benchmark):
        if blocks:
            found = stored(found, "benchmark-passages")
            index.destroy()
        windows = _windows(items, window_words)
        counts = _word_counts(docs, frozenset(w for window in windows for w in window.split())) if windows else Counter()
        index = spark.sparkContext.broadcast((_prefix_index(windows, counts), windows))
        found = _mark(found, index, carried, earlier=blocks > 0)
        blocks += 1
    if not blocks:
        found = _mark(docs, spark.sparkContext.broadcast(({}, {})), keep, earlier=False)
    return found.select(*[c for c in keep if c not in ("n_words", "hits", "items")], "n_words", "hits", "items")


def _mark(docs: DataFrame, index, keep: list[str], earlier: bool) -> DataFrame:
    """``docs`` with what one block of items finds, joined with what earlier blocks found."""
    def search(texts: Iterator[bytes]) -> list[pa.Array]:
        prefixes, windows = index.value
        count, hits, items = [], [], []
        for text in texts:
            words = plain_words(text)
            stretches, ids = _search(words, prefixes, windows)
            count.append(len(words))
            hits.append([{"start": a, "end": b} for a, b in stretches])
            items.append(sorted(ids))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return [pa.array(count, pa.int64()), pa.array(hits, pa.list_(span)), pa.array(items, pa.list_(pa.int64()))]

    if not earlier:
        return with_text_columns(docs, FOUND, search, keep)
    before = docs.withColumnsRenamed({"hits": "_hits", "items": "_items"})
    both = with_text_columns(before, FOUND, search)
    return both.select(
        *[c for c in both.columns if c not in ("hits", "items", "_hits", "_items")],
        _merged(F.concat("_hits", "hits")).alias("hits"),
        F.array_sort(F.array_union("_items", "items")).alias("items"))


def _merged(hits):
    """Overlapping and touching stretches joined."""
    span = "array<struct<start: bigint, end: bigint>>"
    def add(done, x):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (x["start"] <= F.try_element_at(done, F.lit(-1))["end"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(x)))
    return F.aggregate(F.array_sort(hits), F.array().cast(span), add)
