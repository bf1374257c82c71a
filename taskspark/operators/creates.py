"""Create-task request bodies: parsing and bulk creation.

A body is parsed once into a variant, so field types can be told apart (a
list, a quoted id, a number) without a second parse.  Creation makes one
pending copy per listed user, or one unassigned task, and rejects the whole
command when any element does not name a user.  New ids continue from the
largest stored id in (seq, list position) order: a prefix sum of the task
counts of accepted commands, computed with the chunked scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.scan import SUM, Chunking, plan_chunks, prefix_scan
from ..sources.schema import TITLE_MAX
from .replay import exists_at, known_user_ids
from ..functions import bodies
from ..functions.text import description_fits, text_fits


def parse_task_creates(creates: DataFrame) -> DataFrame:
    """Typed fields of every body; ``ok`` is false for bodies that cannot be used."""
    bodies.allow_repeated_keys(creates.sparkSession)
    parsed = creates.select("seq", "ts", bodies.json_value("body").alias("_v"))
    ids = bodies.json_field(F.col("_v"), "userIds")
    ok = bodies.is_object("_v") & (ids.isNull() | (bodies.kind(ids) == "VOID") | bodies.is_list(ids))
    user_ids = bodies.json_ids(ids)
    return parsed.select(
        "seq", "ts",
        ok.alias("ok"),
        F.when(ok, bodies.json_text(F.col("_v"), "title")).alias("title"),
        F.when(ok, bodies.json_text(F.col("_v"), "description")).alias("description"),
        F.when(ok, F.coalesce(F.size(user_ids) > 0, F.lit(False))).alias("has_list"),
        F.when(ok, user_ids).alias("user_ids"),
    )


PARSED_COLUMNS = ["seq", "ok", "title", "description", "has_list", "user_ids"]


def bulk_create_tasks(parsed: DataFrame, tasks: DataFrame, users: DataFrame,
                      first_free_id: int | None = None,
                      chunking: Chunking | None = None) -> tuple[DataFrame, DataFrame]:
    """Decide every parsed body and build the new task rows.

    Returns ``(outcomes, new_tasks)``: outcomes ``(seq, code, created,
    first_id)`` and new rows ``(seq, pos, id, title, description, status,
    userId, createdAt)``.  ``first_free_id`` defaults to ``max(tasks.id) + 1``.
    ``users`` may have a column ``born``: the command that created the person.
    """
    known = known_user_ids(users)
    listed = parsed.where(F.col("ok") & F.col("has_list")).select(
        "seq", F.posexplode("user_ids").alias("_pos", "_uid"))
    checked = (listed.join(known, listed["_uid"] == known["_known_uid"], "left")
               .groupBy("seq").agg(F.count(F.lit(1)).alias("_n"),
                                   F.count_if(F.col("_user") & exists_at("_user_born")).alias("_n_known")))
    j = parsed.join(checked, "seq", "left")
    fields_ok = F.col("title").isNotNull() & text_fits("title", TITLE_MAX) & description_fits("description")
    users_ok = ~F.col("has_list") | (F.col("_n") == F.col("_n_known"))
    code = (F.when(~F.col("ok"), F.lit(400))
            .when(fields_ok & users_ok, F.lit(201)).otherwise(F.lit(500)))
    j = j.withColumn("code", code.cast("int"))
    j = j.withColumn("created", F.when(F.col("code") == 201, F.when(F.col("has_list"), F.col("_n"))
                                       .otherwise(F.lit(1))).otherwise(F.lit(0)).cast("int"))
    if first_free_id is None:
        top = tasks.agg(F.max("id")).first()[0]
        first_free_id = (top or 0) + 1
    if chunking is None:
        chunking = plan_chunks(j, "seq")
    j = prefix_scan(j, [], "seq", {"_before": F.col("created").cast("bigint")}, SUM, chunking)
    j = j.withColumn("first_id", F.when(F.col("code") == 201, F.lit(first_free_id) + F.col("_before")))
    outcomes = j.select("seq", "code", "created", "first_id")

    accepted = j.where(F.col("code") == 201)
    rows = accepted.select("seq", "ts", "title", "description", "first_id",
                           F.posexplode_outer("user_ids").alias("_pos", "userId"))
    new_tasks = rows.select(
        "seq", (F.coalesce(F.col("_pos"), F.lit(0)) + 1).cast("int").alias("pos"),
        (F.col("first_id") + F.coalesce(F.col("_pos"), F.lit(0))).alias("id"),
        "title", "description", F.lit("pendiente").alias("status"),
        F.col("userId").cast("bigint").alias("userId"), F.col("ts").alias("createdAt"))
    return outcomes, new_tasks


def double_submits(parsed: DataFrame, outcomes: DataFrame, seconds: float = 10) -> DataFrame:
    """Accepted create commands that repeat an alike one sent at most ``seconds`` before or after.

    Returns ``(seq, kept_seq, first_id, created)``.  Commands are alike if they make
    tasks with the same texts for the same owners in the same order.  ``kept_seq`` is the last alike
    command that is not a double itself.
    """
    owners = F.when(F.col("has_list"), F.col("user_ids"))
    made = outcomes.where("code = 201").join(parsed, "seq").select(
        "seq", "ts", "first_id", "created", F.sha2(F.to_json(F.struct("title", "description", owners.alias("owners"))), 256).alias("form"))
    made = prefix_scan(made, ["form"], "seq", {"before": F.col("ts")})
    near = F.abs(F.timestamp_diff("MICROSECOND", F.col("before"), F.col("ts"))) <= int(seconds * 1_000_000)
    made = made.withColumn("double", F.coalesce(near, F.lit(False)))
    made = prefix_scan(made, ["form"], "seq", {"kept_seq": F.when(~F.col("double"), F.col("seq"))})
    return made.where("double").select("seq", "kept_seq", "first_id", "created")
