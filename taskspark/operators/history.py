"""Stored histories of tasks and people that grow with their command logs.

The last version of each row is all that later commands build on.  So new commands are
decided against the last versions, and the versions they open are numbered onwards from
there.  Only buckets with a closed or added version are written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from ..plans.scan import plan_keys
from ..session import stored
from ..sources.buckets import BucketedTables
from . import replay, user_changes

TASK_HISTORY = ("id bigint, version int, from_seq bigint, to_seq bigint, title string, description string, status string, "
                "userId bigint, deleted boolean")
USER_HISTORY = ("id bigint, version int, from_seq bigint, to_seq bigint, name string, email string, document string, "
                "role string, status string")


def merge_task_history(tables: BucketedTables, tasks: DataFrame, users: DataFrame, log: DataFrame) -> DataFrame:
    """Merge the commands of ``log`` that are new to the stored history; returns what changed.

    The first merge stores version 0 of ``tasks``.  Each returned version has an
    ``action``: ``closed`` for a stored one that ended, ``added`` for a new one.
    Commands up to the last one merged count as delivered before.
    """
    def grow(last: DataFrame, fresh: DataFrame) -> DataFrame:
        now, chunking = last.where("not deleted"), plan_keys(fresh, "taskId", "seq")
        return replay.task_history(now, fresh, replay.decide_task_commands(now, users, fresh, chunking), chunking)
    return _merge(tables, TASK_HISTORY, tasks.withColumn("deleted", F.lit(False)), log, grow)


def merge_user_history(tables: BucketedTables, users: DataFrame, log: DataFrame) -> DataFrame:
    """The same for people, with those whom the log creates."""
    def grow(last: DataFrame, fresh: DataFrame) -> DataFrame:
        return user_changes.user_history(last, user_changes.decide_user_commands(last, fresh))
    return _merge(tables, USER_HISTORY, users, log, grow)


def _merge(tables: BucketedTables, columns: str, rows: DataFrame, log: DataFrame,
           grow: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Merge ``log`` into the history ``columns``; ``grow`` gives the versions from given last ones on."""
    schema = _parse_datatype_string(columns)
    before = tables.state()
    none = F.lit(None).cast("bigint")
    first = not before.written
    held = tables.read("history", schema, before)
    if first:
        held = rows.withColumns({"version": F.lit(0), "from_seq": none, "to_seq": none}).select(*schema.names)
    last = held.where("to_seq is null")
    fresh = log if before.upto is None else log.where(F.col("seq") > before.upto)
    grown = grow(last, fresh).select(*schema.names)
    top = fresh.agg(F.max("seq")).first()[0]
    upto = before.upto if top is None else top
    old = F.col("from_seq").isNull() if before.upto is None else F.coalesce(F.col("from_seq") <= before.upto, F.lit(True))

    def changed(rows: DataFrame) -> DataFrame:
        return rows.where(~old | F.col("to_seq").isNotNull()).select(F.when(old, "closed").otherwise("added").alias("action"), *schema.names)
    if first:  # every version is new to the table, so it is written as it comes
        tables.write("history", grown, "id", 0)
        return changed(tables.read("history", schema, tables.publish(0, before, list(range(tables.buckets)), upto)))

    changes = stored(changed(grown), "history-changes")
    touched = tables.touched(changes, "id")
    held = tables.read("history", schema, before, touched)
    closed = changes.where("action = 'closed'").select("id", "version")
    tables.write("history", held.join(closed, ["id", "version"], "left_anti").unionByName(changes.drop("action")), "id", before.run + 1)
    tables.publish(before.run + 1, before, touched, upto)
    return changes


def read_history(tables: BucketedTables, columns: str) -> DataFrame:
    """The whole stored history."""
    return tables.read("history", _parse_datatype_string(columns), tables.state())
