"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found by pigeonring filtering.  The 64
bits form a ring of five segments.  If two fingerprints differ in at most four
bits, then from some segment on every chain of l consecutive segments differs in
at most l * 4 / 5 bits: none in the first, one in the first two, and so on.
Fingerprints meet on the first segment and on two thirds of the second, of which
one third may differ; pairs that break a chain's budget are dropped before all
bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspark.llm.components import deal_out, merge_roots, whole_runs
from taskspark.plans.components import connected_components
from taskspark.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = MAX_BITS + 1
PARTS = 3
BUCKET_ROWS = 4096
HASHES_PER_ROUND = 100_000
LINKS_PER_ROUND = 500_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half of the hashes of a text's word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, shingles)), np.uint64)
    count = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_PER_ROUND):
        part = hashes[at:at + HASHES_PER_ROUND]
        count += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of each row, the 64 bits held in a signed BIGINT."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = np.array([fingerprint(x.as_py() or b"", shingle_words) for x in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(each, "doc_id bigint, fingerprint bigint")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _ring(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    edge = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edge, edge[1:])]


def _meeting_masks(max_bits: int) -> list[tuple[int, int]]:
    """(first segment, mask) of the bits on which two close fingerprints meet."""
    ring = _ring(max_bits)
    masks = []
    for i, (at, width) in enumerate(ring):
        first = ((1 << width) - 1) << at
        at, width = ring[(i + 1) % len(ring)]
        cut = [at + width * p // PARTS for p in range(PARTS + 1)]
        parts = [((1 << (b - a)) - 1) << a for a, b in zip(cut, cut[1:])]
        masks += [(i, _signed(first | (sum(parts) - out))) for out in parts]
    return masks


def _within_budgets(diff: np.ndarray, start: np.ndarray, max_bits: int) -> np.ndarray:
    """Positions in ``diff`` where every chain from segment ``start`` keeps to its budget."""
    ring = _ring(max_bits)
    masks = np.array([((1 << width) - 1) << at for at, width in ring], np.uint64)
    left, total = np.arange(len(diff)), np.zeros(len(diff), np.uint8)
    for chain in range(1, len(ring) + 1):
        total = total + np.bitwise_count(diff[left] & masks[(start[left] + chain - 1) % len(ring)])
        keep = total <= chain * max_bits // len(ring)
        left, total = left[keep], total[keep]
    return left


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all rows of ``prints`` (node, fingerprint) at most ``max_bits`` apart.

    Fingerprints must be distinct.  Each bucket returns links from its members
    to the smallest member they are connected with, not all pairs.  A bucket of
    more than BUCKET_ROWS rows is dealt out as pairs of smaller chunks, so that
    every two members still meet.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("start"), F.lit(n).alias("table"),
                               F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                      for n, (i, mask) in enumerate(_meeting_masks(max_bits))])
    keyed = (prints.select("node", "fingerprint", F.explode(masks).alias("m"))
             .select("node", "fingerprint", "m.start", F.xxhash64("m.table", "m.bits").alias("meet")))
    dealt = deal_out(keyed, "meet", "fingerprint", BUCKET_ROWS).select("bucket", "node", "fingerprint", "start")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "bucket"):
            key, node, start = (np.asarray(table[c]) for c in ("bucket", "node", "start"))
            bits = np.asarray(table["fingerprint"]).view(np.uint64)
            end = np.searchsorted(key, key, side="right")
            root, links, waiting = np.arange(len(key)), [], 0
            ahead, at = 1, np.flatnonzero(end - np.arange(len(key)) > 1)
            while len(at):
                close = at[_within_budgets(bits[at] ^ bits[at + ahead], start[at], max_bits)]
                close = close[root[close] != root[close + ahead]]
                links.append((close, close + ahead))
                waiting += len(close)
                ahead += 1
                at = at[at + ahead < end[at]]
                if waiting > LINKS_PER_ROUND or not len(at):
                    root = merge_roots(root, *map(np.concatenate, zip(*links)))
                    links, waiting = [], 0
            linked = np.flatnonzero(root != np.arange(len(key)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    return dealt.mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable through fingerprints that
    differ in at most ``max_bits`` bits; equal fingerprints count once, whatever
    their number.  Texts without words, null or empty, have fingerprint 0.  Rows
    with a null doc_id link nothing and get a null component.  Rows that repeat
    a doc_id are compared each; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    groups = (prints.where("doc_id is not null").groupBy("fingerprint")
              .agg(F.min("doc_id").alias("node"))).checkpoint()
    found = connected_components(close_fingerprints(groups, max_bits))
    groups = groups.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component"))
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"))
