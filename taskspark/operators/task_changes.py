"""Bulk forms of the single task routes: each takes one kind of command.

Each returns ``(new_tasks, outcomes)``.  Commands are checked against the
stored table; the last accepted command per task wins (``max`` of a struct
led by ``seq``), so every step is an aggregation by task id and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import TASK_STATUSES, canonical
from ..sources.schema import DESCRIPTION_MAX_BYTES, TASK_COLUMNS, TITLE_MAX
from .replay import distinct_commands, known_user_ids, status_valid, update_valid


def _commands(log: DataFrame, op: str) -> DataFrame:
    return distinct_commands(log.where(F.col("op") == op))


def _with_existence(cmds: DataFrame, tasks: DataFrame) -> DataFrame:
    ids = tasks.select(F.col("id").alias("_tid")).distinct()
    return (cmds.join(ids, cmds["taskId"] == ids["_tid"], "left")
            .withColumn("_exists", F.col("_tid").isNotNull()).drop("_tid"))


def update_tasks(tasks: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Titles and descriptions from the last valid update per task (NULL description overwrites)."""
    c = _with_existence(_commands(log, "update"), tasks).withColumn("_ok", update_valid())
    outcomes = c.select("seq", "taskId", F.when(~F.col("_exists"), 404).when(~F.col("_ok"), 500)
                        .otherwise(200).cast("int").alias("code"))
    last = (c.where(F.col("_exists") & F.col("_ok")).groupBy("taskId")
            .agg(F.max(F.struct("seq", "title", "description")).alias("_u")))
    t = tasks.join(last, tasks["id"] == last["taskId"], "left")
    new = t.select("id",
                   F.when(F.col("_u").isNotNull(), F.col("_u.title")).otherwise(tasks["title"]).alias("title"),
                   F.when(F.col("_u").isNotNull(), F.col("_u.description")).otherwise(tasks["description"])
                   .alias("description"),
                   "status", "userId", "createdAt")
    return new, outcomes


def set_task_status(tasks: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Statuses from the last valid status command per task, canonical spelling; no state machine."""
    c = _with_existence(_commands(log, "set_status"), tasks).withColumn("_ok", status_valid())
    outcomes = c.select("seq", "taskId", F.when(~F.col("_exists"), 404).when(~F.col("_ok"), 500)
                        .otherwise(200).cast("int").alias("code"))
    last = (c.where(F.col("_exists") & F.col("_ok")).groupBy("taskId")
            .agg(F.max(F.struct(F.col("seq"), canonical("status", TASK_STATUSES).alias("status"))).alias("_s")))
    t = tasks.join(last, tasks["id"] == last["taskId"], "left")
    new = t.select("id", "title", "description",
                   F.when(F.col("_s").isNotNull(), F.col("_s.status")).otherwise(tasks["status"]).alias("status"),
                   "userId", "createdAt")
    return new, outcomes


def delete_tasks(tasks: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hard delete: the first delete of a stored task gets 200, repeats and misses 404."""
    c = _with_existence(_commands(log, "delete"), tasks)
    first = c.where("_exists").groupBy("taskId").agg(F.min("seq").alias("_first"))
    j = c.join(first, "taskId", "left")
    outcomes = j.select("seq", "taskId", F.when(F.col("seq") == F.col("_first"), 200).otherwise(404)
                        .cast("int").alias("code"))
    new = tasks.join(first, tasks["id"] == first["taskId"], "left_anti").select(*TASK_COLUMNS)
    return new, outcomes


def assign_tasks(tasks: DataFrame, users: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Owner = first listed user of the last accepted assign (the user must exist)."""
    c = _with_existence(_commands(log, "assign"), tasks)
    known = known_user_ids(users)
    c = (c.join(known, c["userId"] == known["_known_uid"], "left")
         .withColumn("_known", F.col("_known_uid").isNotNull()).drop("_known_uid"))
    outcomes = c.select("seq", "taskId", F.when(F.col("_exists") & F.col("userId").isNotNull() & ~F.col("_known"), 500)
                        .otherwise(200).cast("int").alias("code"))
    last = (c.where(F.col("_exists") & F.col("_known")).groupBy("taskId")
            .agg(F.max(F.struct("seq", "userId")).alias("_a")))
    t = tasks.join(last, tasks["id"] == last["taskId"], "left")
    new = t.select("id", "title", "description", "status",
                   F.when(F.col("_a").isNotNull(), F.col("_a.userId")).otherwise(tasks["userId"]).alias("userId"),
                   "createdAt")
    return new, outcomes


def unassign_tasks(tasks: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clear the owner when some unassign names the task with its stored owner; always 200."""
    c = _commands(log, "unassign")
    outcomes = c.select("seq", "taskId", F.lit(200).alias("code"))
    pairs = (c.where(F.col("userId").isNotNull()).select(F.col("taskId").alias("_t"), F.col("userId").alias("_u"))
             .distinct().withColumn("_hit", F.lit(True)))
    t = tasks.join(pairs, (tasks["id"] == pairs["_t"]) & (tasks["userId"] == pairs["_u"]), "left")
    new = t.select("id", "title", "description", "status",
                   F.when(F.col("_hit"), F.lit(None).cast("bigint")).otherwise(tasks["userId"]).alias("userId"),
                   "createdAt")
    return new, outcomes


def command_shape_reason():
    """The first failed shape check of a task command, NULL when it is well formed.

    Checks, in order: unknown op, non-positive task id, update title,
    update description, status value, and the user id of assign/unassign.
    Existence of tasks and users is not checked here.
    """
    op = F.col("op")
    known = F.coalesce(op.isin("update", "set_status", "delete", "assign", "unassign"), F.lit(False))
    bad_title = F.col("title").isNull() | (F.char_length("title") > TITLE_MAX)
    bad_desc = F.octet_length("description") > DESCRIPTION_MAX_BYTES
    bad_status = F.col("status").isNotNull() & canonical("status", TASK_STATUSES).isNull()
    bad_user = (((op == "unassign") & F.col("userId").isNull())
                | (op.isin("assign", "unassign") & (F.col("userId") <= 0)))
    return (F.when(~known, F.lit("unknown_op"))
            .when(~(F.col("taskId") > 0), F.lit("bad_task"))
            .when((op == "update") & bad_title, F.lit("title"))
            .when((op == "update") & F.coalesce(bad_desc, F.lit(False)), F.lit("description"))
            .when((op == "set_status") & bad_status, F.lit("status"))
            .when(F.coalesce(bad_user, F.lit(False)), F.lit("bad_user")))


def check_task_commands(log: DataFrame) -> DataFrame:
    """Every distinct command with ``reason`` (NULL for a well-formed one)."""
    return distinct_commands(log).withColumn("reason", command_shape_reason())
