"""Stored tables of which each run replaces only the buckets that it touches.

Rows are dealt into buckets by a key.  A run writes its buckets to folders of its own,
and one small marker publishes them all at once: it names, for every bucket, the run
that wrote it last.  Until then readers see the state before, and a run that is
repeated after a crash starts from that state again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import sinks

BUCKETS = 64
MARKER = "run bigint, upto bigint, written array<struct<bucket:int, run:bigint>>"


@dataclass(frozen=True)
class State:
    """Which run wrote each bucket last, and up to which command."""

    run: int = -1
    upto: int | None = None
    written: dict[int, int] = field(default_factory=dict)


class BucketedTables:
    """One or more tables below ``path`` that are published together."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, key: str) -> list[int]:
        """The buckets that ``rows`` fall into."""
        return [r.bucket for r in rows.select(self.bucket(key).alias("bucket")).distinct().collect()]

    def state(self, run: int | str = "*") -> State:
        """The state that ``run`` left, by default the latest; an empty one if nothing was published."""
        try:
            m = self.spark.read.schema(MARKER).json(f"{self.path}/_commits/{run}").orderBy(F.desc("run")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            m = None
        return State() if m is None else State(m.run, m.upto, {w.bucket: w.run for w in m.written})

    def read(self, table: str, schema: StructType, state: State, only: list[int] | None = None) -> DataFrame:
        """Rows of ``table`` as of ``state``, those of some buckets only if ``only`` is given."""
        wanted = {b: r for b, r in state.written.items() if only is None or b in only}
        if not wanted:
            return self.spark.createDataFrame([], schema)
        full = StructType([*schema]).add("run", "long").add("bucket", "integer")
        folders = [f"{self.path}/{table}/run={r}" for r in sorted(set(wanted.values()))]
        current = F.create_map(*[F.lit(x).cast("bigint") for pair in wanted.items() for x in pair])
        rows = self.spark.read.schema(full).option("basePath", f"{self.path}/{table}").parquet(*folders)
        return rows.where(current[F.col("bucket").cast("bigint")] == F.col("run")).select(*schema.names)

    def write(self, table: str, rows: DataFrame, key: str, run: int) -> None:
        rows = rows.withColumn("bucket", self.bucket(key)).repartition("bucket")
        sinks.write_table(rows, f"{self.path}/{table}/run={run}", partition_by=["bucket"])

    def publish(self, run: int, before: State, touched: list[int], upto: int | None = None) -> State:
        """Make what ``run`` wrote visible; it must have written every touched bucket whole."""
        state = State(run, upto, {**before.written, **{b: run for b in touched}})
        marker = self.spark.createDataFrame([(run, upto, list(state.written.items()))], MARKER)
        marker.coalesce(1).write.mode("overwrite").json(f"{self.path}/_commits/{run}")
        return state
