"""Chunked prefix scans: "the latest / greatest / total over earlier rows".

Logs are applied in ``seq`` order, and several jobs need, for every command,
something about the commands before it on the same key.  A window
partitioned by the key alone would put a hot key (one task takes a tenth of
the task log) into a single task.  Instead the order column is cut into
chunks of about equal size, so a window partition is ``(key, chunk)``:

1. inside each ``(key, chunk)`` a running window gives the value over the
   earlier rows of the same chunk;
2. a partial aggregation summarises each ``(key, chunk)`` to one row;
3. a window over those summaries (one row per chunk, so small even for the
   hot key) carries the value in from earlier chunks;
4. an equi-join on ``(key, chunk)`` brings the carry back to the rows.

Chunk bounds come from one aggregate (approximate quantiles) and are fixed
literals afterwards, so recomputing a lost partition gives the same chunks.

Only few keys have so many rows.  ``split_busy`` treats the others whole: one shuffle
by key serves all windows over them, and there is nothing to carry.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

LAST, MAX, SUM = "last", "max", "sum"
FIRST = -(1 << 62)  # a place before every command

DEFAULT_ROWS_PER_CHUNK = 1_000_000
BUSY_ROWS = 50_000
ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class Chunking:
    """Cuts an integral order column at fixed bounds.

    ``busy`` lists the keys that need it, where that is known, and ``rows`` counts all rows.
    """

    bounds: tuple[int, ...] = ()
    busy: tuple[int, ...] | None = None
    rows: int = 0

    def chunk(self, order: Column) -> Column:
        if not self.bounds:
            return F.lit(0).cast("bigint")
        steps = [1 << i for i in reversed(range(len(self.bounds).bit_length()))]
        bounds = F.lit(list(self.bounds))
        # How many bounds are not above the value, by binary search.
        return F.aggregate(F.lit(steps), F.lit(0), lambda n, step: F.when(
            F.get(bounds, n + step - 1) <= order, n + step).otherwise(n)).cast("bigint")

    def settled(self, df: DataFrame) -> DataFrame:
        """``df``, stored if it is scanned in chunks, since that reads it twice."""
        return stored(df, "scanned-rows") if self.bounds else df

    def scaled(self, factor: int) -> Chunking:
        """The same chunks for the order column times ``factor``."""
        return Chunking(tuple(sorted(b * factor for b in self.bounds)))


def plan_chunks(df: DataFrame, order: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                min_chunks: int | None = None) -> Chunking:
    """Choose bounds from approximate quantiles, so that bursts and stray values leave chunks even."""
    o = F.col(order).cast("bigint")
    if min_chunks is None:
        min_chunks = df.sparkSession.sparkContext.defaultParallelism
    chunks = max(int(min_chunks), math.ceil(df.agg(F.count(o)).first()[0] / max(1, rows_per_chunk)), 1)
    marks = df.agg(F.percentile_approx(o, [i / chunks for i in range(1, chunks)], 20 * chunks)).first()[0] if chunks > 1 else None
    return Chunking(tuple(sorted(set(marks or ()))))


def plan_keys(df: DataFrame, key: str, order: str, busy_rows: int = BUSY_ROWS) -> Chunking:
    """Find the keys with more than ``busy_rows`` rows, and bounds for their rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    found = counts.agg(F.sum("n").alias("rows"), F.collect_list(F.when(F.col("n") > busy_rows, F.col(key))).alias("busy")).first()
    busy = tuple(sorted(found["busy"]))
    bounds = plan_chunks(df.where(F.col(key).isin(*busy)), order, busy_rows).bounds if busy else ()
    return Chunking(bounds, busy, found["rows"] or 0)


def split_busy(df: DataFrame, key: str, chunking: Chunking, work: Callable[[DataFrame, Chunking], DataFrame]) -> DataFrame:
    """``work(rows, chunking)`` over all rows: in chunks for busy keys, without for the others.

    ``work`` must treat each key on its own.  Rows of the other keys come partitioned by key.
    """
    if chunking.busy is None:
        return work(df, chunking)
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(chunking.rows / ROWS_PER_PARTITION))
    if not chunking.busy:
        return work(df.repartition(parts, key), Chunking())
    busy = F.coalesce(F.col(key).isin(*chunking.busy), F.lit(False))
    return work(df.where(~busy).repartition(parts, key), Chunking()).unionByName(
        work(stored(df.where(busy), "busy-keys"), Chunking(chunking.bounds)))


def _within(kind: str, v: Column, w) -> Column:
    if kind == LAST:
        return F.last(v, ignorenulls=True).over(w)
    if kind == MAX:
        return F.max(v).over(w)
    return F.sum(v).over(w)


def _combine(kind: str, inside: Column, carry: Column) -> Column:
    if kind == LAST:
        return F.coalesce(inside, carry)
    if kind == MAX:
        return F.greatest(inside, carry)
    return F.coalesce(inside, F.lit(0)) + F.coalesce(carry, F.lit(0))


def prefix_scan(df: DataFrame, keys: list[str], order: str, values: dict[str, Column],
                kind: str = LAST, chunking: Chunking | None = None, null_keys: bool = False) -> DataFrame:
    """Add one column per entry of ``values``: its scan over strictly earlier rows.

    ``kind`` is ``last`` (the value of the latest earlier row where it is not
    NULL), ``max`` or ``sum``.  Rows are ordered by ``order`` (unique per key
    for ``last``).  With ``null_keys`` a NULL key is a group of its own;
    without it (the default, for keys that are never NULL) the carry join is
    a plain equi-join that reuses the window's partitioning.
    """
    if chunking is None:
        chunking = plan_chunks(df, order)
    if not chunking.bounds:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns({n: _combine(kind, _within(kind, v, earlier), F.lit(None)) for n, v in values.items()})
    chunk = "_scan_chunk"
    tmp = {name: f"_scan_v_{i}" for i, name in enumerate(values)}
    rows = df.withColumn(chunk, chunking.chunk(F.col(order).cast("bigint")))
    rows = rows.withColumns({tmp[n]: v for n, v in values.items()})

    part = [F.col(k) for k in keys] + [F.col(chunk)]
    before = Window.partitionBy(*part).orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumns({f"{t}_in": _within(kind, F.col(t), before) for t in tmp.values()})

    if kind == LAST:
        summary_aggs = [F.max(F.when(F.col(t).isNotNull(), F.struct(F.col(order).alias("o"), F.col(t).alias("v"))))
                        ["v"].alias(t) for t in tmp.values()]
    elif kind == MAX:
        summary_aggs = [F.max(F.col(t)).alias(t) for t in tmp.values()]
    else:
        summary_aggs = [F.sum(F.col(t)).alias(t) for t in tmp.values()]
    # Summarise the windowed rows: they are already hash-partitioned by
    # (keys, chunk), so this aggregation and the join below reuse the
    # window's shuffle instead of recomputing the input.
    summary = inside.groupBy(*keys, chunk).agg(*summary_aggs)
    earlier = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(chunk)).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = summary.select(*keys, chunk, *[_within(kind, F.col(t), earlier).alias(f"{t}_carry")
                                           for t in tmp.values()])

    c = carry.alias("_carry")
    i = inside.alias("_rows")
    if null_keys:
        cond = [F.col(f"_rows.{k}").eqNullSafe(F.col(f"_carry.{k}")) for k in keys + [chunk]]
    else:
        cond = [F.col(f"_rows.{k}") == F.col(f"_carry.{k}") for k in keys + [chunk]]
    joined = i.join(c, cond, "left")
    out_cols = [F.col(f"_rows.{name}") for name in df.columns]
    out_cols += [_combine(kind, F.col(f"_rows.{t}_in"), F.col(f"_carry.{t}_carry")).alias(name)
                 for name, t in tmp.items()]
    return joined.select(*out_cols)
