"""Rows that meet by a key in groups of bounded size, and components of links inside one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def deal_out(rows: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """``rows`` with a ``bucket`` in which all rows of a ``key`` meet, at most about ``most`` in each.

    A key with more rows is cut into chunks by a hash of ``member``, and each two
    chunks meet in a bucket of their own; ``chunk`` is a row's own chunk, and
    ``mixed`` marks the buckets of two different chunks.
    """
    crowded = (rows.groupBy(key).count().where(F.col("count") > most)
               .select(key, F.ceil(F.col("count") / (most // 2)).alias("_chunks")))
    own = F.coalesce(F.pmod(F.xxhash64(member), "_chunks"), F.lit(0))
    others = F.sequence(F.lit(0).cast("long"), F.coalesce("_chunks", F.lit(1)) - 1)
    dealt = (rows.join(crowded, key, "left")
             .select(*rows.columns, own.alias("chunk"), F.explode(others).alias("_other")))
    bucket = F.xxhash64(key, F.least("chunk", "_other"), F.greatest("chunk", "_other"))
    return (dealt.withColumns({"bucket": bucket, "mixed": F.col("chunk") != F.col("_other")}).drop("_other")
            .repartition("bucket").sortWithinPartitions("bucket"))


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each index, with the links a[i]-b[i] added to ``root``."""
    while True:
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while (root[root] != root).any():
            root = root[root]


def whole_runs(batches: Iterator[pa.RecordBatch], key: str, rows: int = 200_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows of a partition sorted by ``key``, cut only where the key changes."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(x.num_rows for x in waiting) >= rows:
            table = pa.Table.from_batches(waiting)
            keys = np.asarray(table[key])
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield table.slice(0, last)
            waiting = table.slice(last).combine_chunks().to_batches()
    if waiting and sum(x.num_rows for x in waiting):
        yield pa.Table.from_batches(waiting)
