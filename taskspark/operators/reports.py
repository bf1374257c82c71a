"""Reports over the tables and logs: workloads, rankings, copies, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import OPEN_TASK_STATUSES, TASK_STATUSES, equals_folded, in_domain
from ..plans.scan import MAX, Chunking, plan_chunks, prefix_scan
from ..sources.schema import TASK_COLUMNS
from .replay import distinct_commands

# Jackson writes \u00XX escapes with upper-case hex; the route's serialiser
# (JSON.stringify) uses lower case.  These are the escapes that contain letters.
_UPPER_HEX_ESCAPES = ("0B", "0E", "0F", "1A", "1B", "1C", "1D", "1E", "1F")


def task_json_lines(tasks: DataFrame) -> DataFrame:
    """``(id, json)``: each task as compact JSON, keys in table order, NULLs kept.

    ``createdAt`` is written as ``YYYY-MM-DDTHH:MM:SS.mmmZ`` (UTC); strings
    escape only the quote, the backslash and control characters.
    """
    opts = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    j = F.to_json(F.struct(*[F.col(c) for c in TASK_COLUMNS]), opts)
    for h in _UPPER_HEX_ESCAPES:
        j = F.regexp_replace(j, r"(?<!\\)((?:\\\\)*)\\u00" + h, r"$1\\u00" + h.lower())
    return tasks.select("id", j.alias("json"))


def stale_open_tasks(replayed: DataFrame, log: DataFrame, days: int = 30) -> DataFrame:
    """Open tasks (after the log) untouched for more than ``days`` before the log's last ts."""
    ref = log.agg(F.max("ts")).first()[0]
    open_ = replayed.where(F.coalesce(in_domain("status", OPEN_TASK_STATUSES), F.lit(False)))
    touch = log.groupBy(F.col("taskId").alias("_tid")).agg(F.max("ts").alias("last_touch"))
    j = open_.join(touch, open_["id"] == touch["_tid"], "left")
    if ref is None:
        return j.select("id", "status", "userId", "last_touch")
    limit = F.lit(ref).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    return (j.where(F.col("last_touch").isNull() | (F.col("last_touch") < limit))
            .select("id", "status", "userId", "last_touch"))


def user_task_breakdown(users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per person, their tasks by status (collated); people without tasks get zeros."""
    def n(status):
        return F.count_if(F.coalesce(equals_folded("status", status), F.lit(False)))
    counts = (tasks.where(F.col("userId").isNotNull()).groupBy(F.col("userId").alias("_uid"))
              .agg(n("pendiente").alias("pendientes"), n("en progreso").alias("en_progreso"),
                   n("completada").alias("completadas"),
                   F.count_if(~F.coalesce(in_domain("status", TASK_STATUSES), F.lit(False))).alias("sin_estado")))
    j = users.select("id").join(counts, F.col("id") == F.col("_uid"), "left")
    cols = ["pendientes", "en_progreso", "completadas", "sin_estado"]
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in cols}
    return j.select("id", (z["pendientes"] + z["en_progreso"] + z["completadas"] + z["sin_estado"]).alias("total"),
                    *[z[c].alias(c) for c in cols])


def _ranked(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """Top ``k`` rows by ``value`` desc then ``key`` asc, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of k rows
    per partition, so the ranking window only ever sees k rows.
    """
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def owner_workload_topk(tasks: DataFrame, k: int = 10) -> DataFrame:
    open_ = tasks.where(F.coalesce(in_domain("status", OPEN_TASK_STATUSES), F.lit(False))
                        & F.col("userId").isNotNull() & (F.col("userId") != 0))
    counts = open_.groupBy("userId").agg(F.count(F.lit(1)).alias("open_tasks"))
    return _ranked(counts, "open_tasks", "userId", k).select("rank", "userId", "open_tasks")


def busiest_tasks_topk(log: DataFrame, k: int = 20) -> DataFrame:
    counts = (distinct_commands(log.select("seq", "ts", "taskId")).groupBy("taskId")
              .agg(F.count(F.lit(1)).alias("commands"), F.max("ts").alias("last_ts")))
    return _ranked(counts, "commands", "taskId", k).select("rank", "taskId", "commands", "last_ts")


def task_copy_groups(tasks: DataFrame) -> DataFrame:
    """Groups of two or more tasks with equal title, description and createdAt (NULL = NULL)."""
    return (tasks.groupBy("title", "description", "createdAt")
            .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("userId").alias("owners"))
            .where(F.col("copies") >= 2)
            .select("first_id", "title", "description", "createdAt", "copies", "owners"))


def approx_description_length_quantiles(tasks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Row count and approximate p50, p90, p99 of description length in code points."""
    lengths = tasks.where(F.col("description").isNotNull()).select(F.char_length("description").alias("L"))
    q = F.percentile_approx("L", [0.5, 0.9, 0.99], accuracy)
    return lengths.agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "rows", *[F.get("_q", i).cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def late_commands(log: DataFrame, limit_s: float = 60.0, chunking: Chunking | None = None) -> DataFrame:
    """Commands whose ts lies more than ``limit_s`` behind the latest ts that arrived before them."""
    rows = distinct_commands(log.select("seq", "ts"))
    if chunking is None:
        chunking = plan_chunks(rows, "seq")
    marked = prefix_scan(rows, [], "seq", {"mark": F.col("ts")}, MAX, chunking)
    lag = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("mark")) / F.lit(1_000_000.0)
    return (marked.withColumn("lag_s", lag.cast("double"))
            .where(F.col("lag_s") > F.lit(float(limit_s)))
            .select("seq", "ts", "mark", "lag_s"))


# DuckDB statements of what the jobs above return, over views named after the tables;
# lower(strip_accents(x)) stands in for the case- and accent-insensitive collation.

TASK_COPY_GROUPS_SQL = """
SELECT min(id) AS first_id, title, description, createdAt, count(*) AS copies,
  count(DISTINCT userId) AS owners
FROM tasks GROUP BY title, description, createdAt HAVING count(*) >= 2
"""

BUSIEST_TASKS_SQL = """
WITH c AS (SELECT DISTINCT seq, ts, taskId FROM task_commands),
g AS (SELECT taskId, count(*) AS commands, max(ts) AS last_ts FROM c GROUP BY taskId)
SELECT CAST(row_number() OVER (ORDER BY commands DESC, taskId) AS INTEGER) AS rank, taskId, commands, last_ts
FROM g ORDER BY commands DESC, taskId LIMIT 20
"""
