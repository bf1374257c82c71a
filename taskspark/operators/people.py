"""Accounts that belong to one person, and fair shares of open work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import OPEN_TASK_STATUSES, equals_folded, folded, in_domain
from ..plans.components import connected_components
from ..plans.scan import SUM, prefix_scan
from ..session import stored
from ..sources.schema import TASK_COLUMNS, USER_COLUMNS
from .reads import active_students


def duplicate_people(users: DataFrame) -> DataFrame:
    """``(id, person_id)``: accounts that share an e-mail or document, directly or over others, get one person.

    Outer spaces do not count, nor do leading zeros of documents, case and accents.
    Every account is linked to the smallest one with the same value, so a value that
    very many accounts share gives one link each.
    """
    document = F.regexp_replace(F.trim("document"), "^0+", "")
    keys = users.select("id", F.explode(F.array(F.struct(F.lit("email").alias("kind"), F.trim("email").alias("value")),
                                                F.struct(F.lit("document").alias("kind"), document.alias("value")))).alias("key"))
    keys = keys.where("key.value != ''").select("id", F.col("key.kind").alias("kind"), folded("key.value").alias("value"))
    lowest = keys.groupBy("kind", "value").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = keys.join(lowest, ["kind", "value"]).select(F.col("id").alias("a"), F.col("low").alias("b"))
    groups = connected_components(links).select(F.col("node").alias("id"), "component")
    return users.select("id").join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("person_id"))


def merge_people(users: DataFrame, tasks: DataFrame, people: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(report, users, tasks): tasks per account, one account per person, and tasks under that account."""
    counts = tasks.groupBy(F.col("userId").alias("id")).agg(F.count(F.lit(1)).alias("tasks"))
    report = people.join(counts, "id", "left").select("id", "person_id", F.coalesce("tasks", F.lit(0)).alias("tasks"))
    kept = users.join(people.where("id = person_id").select("id"), "id", "left_semi").select(*USER_COLUMNS)
    owners = people.where("id != person_id").select(F.col("id").alias("userId"), "person_id")
    moved = tasks.join(owners, "userId", "left").withColumn("userId", F.coalesce("person_id", "userId"))
    return report, kept, moved.select(*TASK_COLUMNS)


def reassign_stranded_tasks(tasks: DataFrame, users: DataFrame) -> DataFrame:
    """``(id, old_owner, new_owner)`` of each open task that no active person can work on.

    The tasks go out in order of id, each to the active student with the least open
    work.  That fills the loads level by level like water.  So each student offers one
    place on every level from their own load up to the highest level needed, places are
    numbered by level and student, and the n-th task takes the n-th place.
    """
    open_tasks = tasks.where(F.coalesce(in_domain("status", OPEN_TASK_STATUSES), F.lit(False))).select("id", "userId")
    inactive = F.coalesce(equals_folded("status", "inactivo"), F.lit(False))
    working = users.where(~inactive & (F.col("id") != 0)).select(F.col("id").alias("userId"))
    stranded = open_tasks.join(working, "userId", "left_anti").select("id", F.col("userId").alias("old_owner"))
    stranded = stored(prefix_scan(stranded, [], "id", {"place": F.lit(1)}, SUM), "stranded-tasks")

    loads = open_tasks.groupBy(F.col("userId").alias("id")).agg(F.count(F.lit(1)).alias("load"))
    receivers = stored(active_students(users).where("id != 0").select("id").join(loads, "id", "left").select(
        "id", F.coalesce("load", F.lit(0)).alias("load")), "receivers")
    # With all loads up to a given one, a level holds (people * level - their work) more tasks.
    levels = prefix_scan(receivers.groupBy("load").agg(F.count(F.lit(1)).alias("people")), [], "load",
                         {"before": F.col("people"), "work": F.col("people") * F.col("load")}, SUM)
    people, work = F.col("before") + F.col("people"), F.col("work") + F.col("people") * F.col("load")
    top = levels.agg(F.min(F.ceil((F.lit(stranded.count()) + work) / people))).first()[0] or 0
    offers = stored(receivers.where(F.col("load") < top).select(
        F.col("id").alias("new_owner"), F.explode(F.sequence("load", F.lit(top) - 1)).alias("level")), "places")
    lower = prefix_scan(offers.groupBy("level").agg(F.count(F.lit(1)).alias("n")), [], "level", {"lower": F.col("n")}, SUM)
    offers = prefix_scan(offers, ["level"], "new_owner", {"at": F.lit(1)}, SUM).join(lower.select("level", "lower"), "level")
    offers = offers.select("new_owner", (F.col("at") + F.col("lower")).alias("place"))
    return stranded.join(offers, "place", "left").select("id", "old_owner", "new_owner")


def with_new_owners(tasks: DataFrame, reassigned: DataFrame) -> DataFrame:
    """The task table after ``reassign_stranded_tasks``."""
    moved = reassigned.where("new_owner is not null").select("id", "new_owner")
    return (tasks.join(moved, "id", "left").withColumn("userId", F.coalesce("new_owner", "userId")).select(*TASK_COLUMNS))
