"""Token ids of a corpus in compact binary files.

A file is a row of segments, each followed by a newline byte, so that Spark's
text writer can commit the files to any store.  A segment holds whole documents:

    header       magic, number of documents, ids, words, blocks, escaped ids
    documents    doc_id (int64), null flag (byte), end of its ids (int64)
    blocks       first word of each 1,024 ids (uint32), to decode any part alone
    words        ids in Simple-8b words (uint64)
    escaped      ids of over 60 bits (uint64), in order

A Simple-8b word has a selector in its top four bits that says how many ids, of
how many bits, fill the other sixty.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskspark.llm.tokens import default_tokenizer, encode_texts

END_ID = 2
FILE_BYTES = 24_000_000
SEGMENT_IDS = 250_000
BLOCK_IDS = 1024

# How many ids of how many bits a word holds, by selector; the last one marks an escaped id.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
BITS = np.array([60 // n for n in COUNTS[:-1]] + [0])
ESCAPE = len(COUNTS) - 1

HEADER = struct.Struct("<4sIQQII")
MAGIC = b"TKS8"


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, first word of each block, escaped ids) of unsigned 64-bit ids."""
    place = np.arange(len(ids), dtype=np.int32)
    block_end = np.minimum((place // BLOCK_IDS + 1) * BLOCK_IDS, len(ids)).astype(np.int32)
    choice = np.full(len(ids), ESCAPE, np.int8)
    for selector in range(ESCAPE - 1, -1, -1):  # the one that holds most ids wins
        too_wide = np.where(ids >> np.uint64(BITS[selector]) != 0, place, block_end)
        run = np.minimum.accumulate(too_wide[::-1])[::-1]
        fits = np.minimum(run, block_end) - place >= COUNTS[selector]
        if not fits.any():
            break
        choice[fits] = selector
    blocks = np.arange(0, len(ids), BLOCK_IDS)
    at, starts = blocks, [np.zeros(0, np.int64)]
    while len(at):  # one word of every block at a time
        starts.append(at)
        following = at + COUNTS[choice[at]]
        at = following[following < block_end[at]]
    start = np.sort(np.concatenate(starts))
    selected = choice[start]
    words = selected.astype(np.uint64) << np.uint64(60)
    for selector in range(ESCAPE):
        own = np.flatnonzero(selected == selector)
        if len(own):
            lane = np.arange(COUNTS[selector])
            shifted = ids[start[own][:, None] + lane] << (lane * BITS[selector]).astype(np.uint64)
            words[own] |= np.bitwise_or.reduce(shifted, axis=1)
    return words, np.searchsorted(start, blocks).astype(np.uint32), ids[start[selected == ESCAPE]]


def decode_ids(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The ids that whole blocks of ``words`` hold."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    end = np.cumsum(COUNTS[selector])
    ids = np.zeros(int(end[-1]) if len(end) else 0, np.uint64)
    for kind in np.unique(selector).tolist():
        own = np.flatnonzero(selector == kind)
        at = end[own] - COUNTS[kind]
        if kind == ESCAPE:
            ids[at] = escaped
            continue
        lane = np.arange(COUNTS[kind])
        ids[at[:, None] + lane] = (words[own][:, None] >> (lane * BITS[kind]).astype(np.uint64)) & np.uint64((1 << int(BITS[kind])) - 1)
    return ids


def pack_segment(doc_ids: list[int | None], encoded: list[bytes]) -> bytes:
    """A segment of documents, each given by its ids as little-endian unsigned 32-bit integers."""
    ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.uint64)
    words, blocks, escaped = encode_ids(ids)
    ends = np.cumsum([len(x) // 4 for x in encoded], dtype=np.int64)
    return b"".join([
        HEADER.pack(MAGIC, len(doc_ids), len(ids), len(words), len(blocks), len(escaped)),
        np.array([x or 0 for x in doc_ids], "<i8").tobytes(), bytes(x is None for x in doc_ids), ends.tobytes(),
        blocks.tobytes(), words.tobytes(), escaped.tobytes()])


def segments(content: memoryview) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """(doc_ids, end of each document's ids, ids) of each segment of a file."""
    at = 0
    while at < len(content):
        magic, docs, _, n_words, blocks, n_escaped = HEADER.unpack_from(content, at)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at += HEADER.size
        parts = []
        for kind, count in (("<i8", docs), ("u1", docs), ("<i8", docs), ("<u4", blocks), ("<u8", n_words), ("<u8", n_escaped)):
            parts.append(np.frombuffer(content, kind, count, at))
            at += parts[-1].nbytes
        names, null, ends, _, words, escaped = parts
        yield [None if z else x for x, z in zip(names.tolist(), null.tolist())], ends, decode_ids(words, escaped)
        at += 1


def count_ids(content: memoryview) -> int:
    """Number of ids in a file, from its headers alone."""
    at = total = 0
    while at < len(content):
        _, docs, ids, words, blocks, escaped = HEADER.unpack_from(content, at)
        total += ids
        at += HEADER.size + 17 * docs + 4 * blocks + 8 * (words + escaped) + 1
    return total


def write_token_files(docs: DataFrame, path: str, end_id: int = END_ID, tokenizer: str | None = None) -> None:
    """Write the ids of ``docs`` (doc_id, text), each followed by ``end_id``, in order of doc_id.

    Files follow each other by name.  Null texts count as empty, null doc_ids
    come first, rows that repeat a doc_id follow each other.  No rows give no
    documents.
    """
    tokenizer = tokenizer or default_tokenizer()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, found, tokens = [], [], 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pack_segment(names, found)], pa.binary())], ["segment"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode_texts((x.as_py() for x in batch["text"]), tokenizer, end_id)):
                names.append(doc_id)
                found.append(ids)
                tokens += len(ids) // 4
                if tokens >= SEGMENT_IDS:
                    yield segment()
                    names, found, tokens = [], [], 0
        if names:
            yield segment()

    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
     .repartitionByRange(1 + size // FILE_BYTES, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "segment binary").select(F.col("segment").cast("string"))
     .write.option("lineSep", "\n").text(path))


def read_token_files(spark: SparkSession, path: str, columns: tuple[str | Column, ...] = ("token_ids",)) -> DataFrame:
    """(doc_id, start, *columns) of each document in the files below ``path``.

    ``start`` counts the ids of all documents before it, ``token_ids`` holds its
    own as little-endian unsigned 32-bit integers.  ``columns`` are computed from
    them before a shuffle, which then need not move the ids of the whole corpus.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = [count_ids(memoryview(content.as_buffer())) for content in batch["content"]]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(count, pa.int64())], ["path", "ids"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                before = 0
                for doc_ids, ends, ids in segments(memoryview(content.as_buffer())):
                    ids, edge = ids.astype("<u4"), [0, *ends.tolist()]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([name] * len(doc_ids), pa.string()), pa.array(doc_ids, pa.int64()),
                        pa.array([before + x for x in edge[:-1]], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(edge, edge[1:])], pa.binary())],
                        ["path", "doc_id", "at", "token_ids"])
                    before += edge[-1]

    number = F.regexp_extract("path", r"/part-(\d+)[^/]*\z", 1).cast("bigint")  # names do not sort beyond 100,000 files
    earlier = Window.orderBy(number, "path").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    begins = files.mapInArrow(totals, "path string, ids bigint").select(
        "path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("begin"))
    docs = files.mapInArrow(decode, "path string, doc_id bigint, at bigint, token_ids binary").select(
        "path", "at", "doc_id", *columns)
    return docs.join(begins, "path").select(
        "doc_id", (F.col("begin") + F.col("at")).alias("start"), *docs.columns[3:])
