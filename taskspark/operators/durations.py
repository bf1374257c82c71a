"""How long tasks wait and are worked on, from their versions under the command log.

A task's clock never runs back: a version begins when its command was sent, or with the
version before if that is later.  Time in a status needs no look at the next version:
leaving a status at a moment adds that moment, entering it takes it away, and the moment
when the clock stops closes the last one.  So all figures are sums, and the hottest task
is summed up in parts like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import equals_folded
from ..plans.scan import MAX, Chunking, plan_keys, prefix_scan, split_busy
from .replay import changes_task

DONE = "completada"
TIMED = {"pendiente_s": "pendiente", "en_progreso_s": "en progreso"}


def _is(column: str, status: str) -> Column:
    return F.coalesce(equals_folded(column, status), F.lit(False))


def _micros(moment) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), moment)


def time_in_status(tasks: DataFrame, log: DataFrame, decided: DataFrame, chunking: Chunking | None = None) -> DataFrame:
    """Seconds each task waited and was worked on, when it was first done, and how often it was reopened.

    Returns ``(id, pendiente_s, en_progreso_s, done_at, reopened, createdAt, stopped_at)``, where
    the last is the moment at which the task's clock stops.
    """
    start = tasks.select(F.col("id").alias("taskId"), "createdAt")
    versions = decided.where(changes_task()).select("taskId", "seq", "ts", "op", "status_before", "status_after")
    versions = split_busy(versions, "taskId", chunking or plan_keys(log, "taskId", "seq"),
                          lambda rows, chunks: prefix_scan(rows, ["taskId"], "seq", {"_earlier": F.col("ts")}, MAX, chunks)).join(start, "taskId")
    versions = versions.withColumn("moment", F.greatest("createdAt", "ts", "_earlier"))

    def moved(status: str) -> Column:
        return (F.when(_is("status_before", status), 1).otherwise(0) - F.when(_is("status_after", status), 1).otherwise(0)) * _micros(F.col("moment"))
    sums = versions.groupBy(F.col("taskId").alias("id")).agg(
        F.max(F.struct("seq", F.col("status_after").alias("status"))).alias("_last"), F.max("moment").alias("_moment"),
        F.max(F.col("op") == "delete").alias("_deleted"), F.min(F.when(_is("status_after", DONE), F.col("moment"))).alias("_done"),
        F.count_if(_is("status_before", DONE) & ~_is("status_after", DONE)).alias("_reopened"),
        *[F.sum(moved(s)).alias(f"_{name}") for name, s in TIMED.items()])
    latest = log.agg(F.max("ts")).first()[0]
    t = tasks.select("id", "status", "createdAt").join(sums, "id", "left")
    stopped = F.when(F.col("_deleted"), F.col("_moment")).otherwise(F.greatest("createdAt", "_moment", F.lit(latest).cast("timestamp_ntz")))
    t = t.withColumns({"stopped_at": stopped, "_final": F.when(F.col("_last").isNull(), F.col("status")).otherwise(F.col("_last.status"))})

    def seconds(name: str, status: str) -> Column:
        total = (F.coalesce(f"_{name}", F.lit(0)) + F.when(_is("_final", status), _micros(F.col("stopped_at"))).otherwise(0)
                 - F.when(_is("status", status), _micros(F.col("createdAt"))).otherwise(0))
        return F.floor(total / 1_000_000).alias(name)
    return t.select("id", *[seconds(name, s) for name, s in TIMED.items()],
                    F.when(_is("status", DONE), F.col("createdAt")).otherwise(F.col("_done")).alias("done_at"),
                    F.coalesce("_reopened", F.lit(0)).alias("reopened"), "createdAt", "stopped_at")


def completion_time_curve(times: DataFrame) -> DataFrame:
    """The share of tasks done within each number of days, by the product-limit estimate.

    Tasks that are still open, or were deleted, count among those at risk as long as
    they were watched.  The windows run over one row per day, however many tasks there are.
    """
    ended = F.coalesce("done_at", "stopped_at")
    days = F.floor(F.timestamp_diff("MICROSECOND", F.col("createdAt"), ended) / F.lit(86_400_000_000)).alias("days")
    per_day = times.groupBy(days).agg(F.count(F.lit(1)).alias("tasks"), F.count("done_at").alias("done"))
    per_day = per_day.withColumn("at_risk", F.sum("tasks").over(Window.orderBy(F.desc("days")))).where("done > 0")
    still_open = F.collect_list(1 - F.col("done") / F.col("at_risk")).over(Window.orderBy("days"))
    return per_day.select("days", "at_risk", "done", (1 - F.aggregate(still_open, F.lit(1.0), lambda a, b: a * b)).alias("share_done"))
