"""Replay of the task command log, set at a time.

The routes apply ``update``, ``set_status``, ``delete``, ``assign`` and
``unassign`` one request at a time in ``seq`` order.  Only existence and the
owner depend on earlier commands, so the log folds into per-task aggregates:

* a delete of a stored task removes it (later commands find nothing);
* title and description come from the last valid update, status from the
  last valid status change (wrapped in a struct so "set to NULL" differs
  from "never set");
* the owner is the last valid assignee, or the stored owner, and becomes
  NULL when a later unassign names exactly that user.

Every step is an aggregation keyed by task (or by task and user) followed by
joins on the task id, so a hot task is pre-aggregated map-side and never
lands whole in one task.  Per-command outcomes, which need the state just
before each command, use the chunked prefix scans of ``plans.scan``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import TASK_STATUSES, canonical, description_fits, text_fits
from ..plans.scan import FIRST, LAST, SUM, Chunking, plan_keys, prefix_scan, split_busy
from ..sources.schema import TASK_COLUMNS, TITLE_MAX

TASK_OPS = ("update", "set_status", "delete", "assign", "unassign")


def distinct_commands(log: DataFrame) -> DataFrame:
    """One row per seq; repeated deliveries are exact copies."""
    return log.dropDuplicates(["seq"])


def update_valid() -> Column:
    return F.col("title").isNotNull() & text_fits("title", TITLE_MAX) & description_fits("description")


def status_valid() -> Column:
    return F.col("status").isNull() | canonical("status", TASK_STATUSES).isNotNull()


def _born(table: DataFrame) -> Column:
    return F.col("born") if "born" in table.columns else F.lit(None).cast("bigint")


def exists_at(born: str) -> Column:
    """Whether a row is there for command ``seq``: stored, or created earlier."""
    return F.col(born).isNull() | (F.col(born) < F.col("seq"))


def known_user_ids(users: DataFrame) -> DataFrame:
    """``(_known_uid, _user, _user_born)`` of each person; the last is NULL for stored ones."""
    return users.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_known_uid"), F.lit(True).alias("_user"), _born(users).alias("_user_born")).distinct()


def _on_existing_tasks(log: DataFrame, tasks: DataFrame) -> DataFrame:
    """``log`` without commands that name a task before another command creates it."""
    if "born" not in tasks.columns:
        return log
    born = tasks.where(F.col("born").isNotNull()).select(F.col("id").alias("taskId"), "born")
    return log.join(born, "taskId", "left").where(exists_at("born")).drop("born")


# ---------------------------------------------------------------- final state

FACTS = ("taskId bigint, userId bigint, text struct<seq:bigint, title:string, description:string>, "
         "status struct<seq:bigint, status:string>, deleted bigint, assigned bigint, unassigned bigint")


def command_facts(log: DataFrame) -> DataFrame:
    """All that commands leave behind, one row per task, or per task and user for assigns and unassigns.

    That is the last valid text and status, the first delete, and the last assign and
    unassign of each user.  Rows are FACTS.
    """
    op = F.col("op")
    names_user = op.isin("assign", "unassign")
    facts = log.where(op.isin(*TASK_OPS) & (~names_user | F.col("userId").isNotNull())).select(
        "taskId", F.when(names_user, F.col("userId")).alias("userId"),
        F.when((op == "update") & update_valid(), F.struct("seq", "title", "description")).alias("text"),
        F.when((op == "set_status") & status_valid(), F.struct("seq", canonical("status", TASK_STATUSES).alias("status"))).alias("status"),
        *[F.when(op == o, F.col("seq")).alias(name) for o, name in (("delete", "deleted"), ("assign", "assigned"), ("unassign", "unassigned"))])
    return merge_facts(facts)


def merge_facts(facts: DataFrame) -> DataFrame:
    """One row per key.  Every fact is a greatest or a least one, so order and repeats do not matter."""
    return facts.groupBy("taskId", "userId").agg(
        F.max("text").alias("text"), F.max("status").alias("status"), F.min("deleted").alias("deleted"),
        F.max("assigned").alias("assigned"), F.max("unassigned").alias("unassigned"))


def replay_task_commands(tasks: DataFrame, users: DataFrame, log: DataFrame) -> DataFrame:
    """The task table after the whole log, applied in seq order.

    ``tasks`` and ``users`` may have a column ``born``, as in ``decide_task_commands``.
    """
    return apply_facts(tasks, users, command_facts(_on_existing_tasks(log, tasks)))


def apply_facts(tasks: DataFrame, users: DataFrame, facts: DataFrame) -> DataFrame:
    """The task table that ``facts`` lead to."""
    per_task = facts.where("userId is null").select(
        F.col("taskId").alias("id"), F.col("text").alias("_text"), F.col("status").alias("_status"), "deleted")
    assigns = facts.where("assigned is not null").select("taskId", "userId", F.col("assigned").alias("seq"))
    known = known_user_ids(users)
    last_assign = (assigns.join(known, (assigns["userId"] == known["_known_uid"]) & exists_at("_user_born"), "left_semi")
                   .groupBy(F.col("taskId").alias("id")).agg(F.max(F.struct("seq", "userId")).alias("_asg")))
    unassigns = facts.where("unassigned is not null").select(
        F.col("taskId").alias("id"), F.col("userId").alias("_base"), "unassigned")

    t = (tasks.select(*TASK_COLUMNS).join(per_task, "id", "left").where("deleted is null").join(last_assign, "id", "left"))
    t = t.withColumn("_base", F.when(F.col("_asg").isNotNull(), F.col("_asg.userId")).otherwise(F.col("userId")))
    t = t.join(unassigns, ["id", "_base"], "left")
    cleared = F.col("unassigned").isNotNull() & (F.col("_asg").isNull() | (F.col("unassigned") > F.col("_asg.seq")))
    text = {c: F.when(F.col("_text").isNotNull(), F.col("_text")[c]).otherwise(F.col(c)).alias(c) for c in ("title", "description")}
    return t.select(
        "id", text["title"], text["description"],
        F.when(F.col("_status").isNotNull(), F.col("_status")["status"]).otherwise(F.col("status")).alias("status"),
        F.when(~cleared, F.col("_base")).alias("userId"), "createdAt")


# ---------------------------------------------------------- per-command state

def _digest(column: str) -> Column:
    """Stands in for a text that is only compared: 128 bits of its SHA-256."""
    return F.unhex(F.substring(F.sha2(column, 256), 1, 32)).alias(column)


def decide_task_commands(tasks: DataFrame, users: DataFrame, log: DataFrame,
                         chunking: Chunking | None = None) -> DataFrame:
    """Every distinct command with what the routes would see and do at its turn.

    Returns ``(seq, ts, taskId, op, code, accepted, affected)``, the status and the
    owner before and after the command, whether it changes title and description,
    and ``text_seq``: the command that the texts before it come from, NULL for
    the stored ones.  Texts themselves are not carried along.

    ``tasks`` and ``users`` may have a column ``born``: the command that created
    the row, which does not exist for earlier ones.

    A stored task stands before its commands like one more of them, which sets all of its
    values.  So the state at each command is the last value set before, without any join.
    """
    op = F.col("op")
    names_user = F.coalesce((op == "assign") & F.col("userId").isNotNull(), F.lit(False))
    other = log.where(~names_user).select(
        "taskId", F.col("seq").alias("_at"), "ts", "op", "userId", canonical("status", TASK_STATUSES).alias("_status"),
        F.coalesce((op == "set_status") & status_valid(), F.lit(False)).alias("_status_ok"),
        F.when((op == "update") & update_valid(), F.struct(_digest("title"), _digest("description"))).alias("_text"))
    assigns = (log.where(names_user).select("taskId", "seq", "ts", "op", "userId")
               .join(known_user_ids(users).withColumnRenamed("_known_uid", "userId"), "userId", "left")
               .select("taskId", F.col("seq").alias("_at"), "ts", "op", "userId",
                       (F.coalesce("_user", F.lit(False)) & exists_at("_user_born")).alias("_user_ok")))
    held = tasks.where(F.col("id").isNotNull()).select(
        F.col("id").alias("taskId"), F.coalesce(_born(tasks), F.lit(FIRST)).alias("_at"), "userId", F.col("status").alias("_status"),
        F.struct(_digest("title"), _digest("description")).alias("_text"), F.lit(True).alias("_held"))
    events = other.unionByName(assigns, allowMissingColumns=True).unionByName(held, allowMissingColumns=True)
    return split_busy(events, "taskId", chunking or plan_keys(log, "taskId", "seq"), _decide)


def _decide(events: DataFrame, chunking: Chunking) -> DataFrame:
    op, held = F.col("op"), F.col("_held").isNotNull()
    user_ok, status_ok = F.coalesce("_user_ok", F.lit(False)), F.coalesce("_status_ok", F.lit(False))
    seq = F.when(~held, F.col("_at"))
    c = prefix_scan(events, ["taskId"], "_at", {
        "_twin": F.col("_at"),
        "_gone": F.when(held, F.lit(False)).when(op == "delete", F.lit(True)),
        "_owner": F.when(held | user_ok, F.struct(F.col("_at").alias("since"), "userId")),
        "_old_text": F.when(F.col("_text").isNotNull(), F.struct(seq.alias("seq"), "_text.*")),
        "_old_status": F.when(held | status_ok, F.struct(F.col("_status").alias("status"))),
    }, LAST, chunking)
    # Repeated deliveries stand side by side; the first one counts.
    c = c.where(F.col("_held").isNull() & ~F.coalesce(F.col("_twin") == F.col("_at"), F.lit(False)))
    exists = F.coalesce(~F.col("_gone"), F.lit(False))
    names_owner = exists & (op == "unassign") & (F.col("userId") == F.col("_owner.userId"))

    # Between two assigns the first unassign that names the owner clears it.
    c = c.withColumns({"_exists": exists, "_clears": F.coalesce(names_owner, F.lit(False))})
    c = prefix_scan(chunking.settled(c), ["taskId"], "_at", {"_cleared": F.when(F.col("_clears"), F.col("_owner.since"))}, LAST, chunking)
    cleared = F.coalesce(F.col("_cleared") == F.col("_owner.since"), F.lit(False))
    owner = F.when(~cleared, F.col("_owner.userId"))
    hit, on_task, text_ok = F.col("_clears") & ~cleared, F.col("_exists"), F.col("_text").isNotNull()
    accepted = F.coalesce(on_task & (text_ok | status_ok | (op == "delete") | user_ok | hit), F.lit(False))
    code = (F.when(~F.coalesce(op.isin(*TASK_OPS), F.lit(False)), F.lit(400))
            .when(~on_task, F.when(op.isin("assign", "unassign"), F.lit(200)).otherwise(F.lit(404)))
            .when(accepted | (op == "unassign") | ((op == "assign") & F.col("userId").isNull()), F.lit(200))
            .otherwise(F.lit(500)))
    return c.select(
        F.col("_at").alias("seq"), "ts", "taskId", "op", code.cast("int").alias("code"), accepted.alias("accepted"),
        accepted.cast("int").alias("affected"), F.col("_old_text.seq").alias("text_seq"),
        *[(accepted & text_ok & ~F.col("_text")[t].eqNullSafe(F.col("_old_text")[t])).alias(f"{t}_changed") for t in ("title", "description")],
        F.col("_old_status.status").alias("status_before"),
        F.when(accepted & status_ok, F.col("_status")).otherwise(F.col("_old_status.status")).alias("status_after"),
        owner.alias("owner_before"), F.when(accepted & user_ok, F.col("userId")).when(~hit, owner).alias("owner_after"))


OUTCOME_COLUMNS = ["seq", "op", "taskId", "code", "affected"]


def change_summary(decided: DataFrame) -> DataFrame:
    """Commands and affected rows per operation (as logged) and status code."""
    return decided.groupBy("op", "code").agg(F.count(F.lit(1)).alias("commands"),
                                            F.sum("affected").cast("bigint").alias("affected"))


def status_transitions(decided: DataFrame) -> DataFrame:
    """(from, to) status pairs of accepted status changes; NULL is a value of its own."""
    moves = decided.where(F.col("accepted") & (F.col("op") == "set_status"))
    return (moves.groupBy(F.col("status_before").alias("from_status"), F.col("status_after").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def changes_task() -> Column:
    """Whether a decided command deletes its task or changes any value of it."""
    return F.col("accepted") & (
        (F.col("op") == "delete") | F.col("title_changed") | F.col("description_changed")
        | ~F.col("status_after").eqNullSafe(F.col("status_before")) | ~F.col("owner_after").eqNullSafe(F.col("owner_before")))


def task_history(tasks: DataFrame, log: DataFrame, decided: DataFrame, chunking: Chunking | None = None) -> DataFrame:
    """Every version of every task: the stored row, then one per changing command of ``log``.

    ``decided`` tells what each command did.  Texts are looked up last, by the
    command that set them.  ``tasks`` may have the columns ``version`` and ``from_seq``
    of versions to go on from.
    """
    versions = decided.where(changes_task()).select(
        F.col("taskId").alias("id"), F.col("seq").alias("_at"), F.col("seq").alias("from_seq"), F.lit(1).alias("_step"),
        F.when(F.col("op") == "update", F.col("seq")).otherwise(F.col("text_seq")).alias("text_seq"),
        F.col("status_after").alias("status"), F.col("owner_after").alias("userId"), (F.col("op") == "delete").alias("deleted"))
    none, known = F.lit(None).cast("bigint"), "version" in tasks.columns
    start = tasks.select("id", F.lit(FIRST).alias("_at"), (F.col("from_seq") if known else none).alias("from_seq"),
                         (F.col("version") if known else F.lit(0)).alias("_step"), none.alias("text_seq"), "status", "userId",
                         F.lit(False).alias("deleted"))

    def number(rows: DataFrame, chunking: Chunking) -> DataFrame:
        rows = prefix_scan(chunking.settled(rows), ["id"], "_at", {"_n": F.col("_step")}, SUM, chunking)
        rows = rows.withColumns({"version": (F.col("_n") + F.col("_step")).cast("int"), "_back": -F.col("_at")})
        return prefix_scan(chunking.settled(rows), ["id"], "_back", {"to_seq": F.col("from_seq")}, LAST, chunking.scaled(-1))
    allv = split_busy(start.unionByName(versions), "id", chunking or plan_keys(log, "taskId", "seq"), number)
    return with_texts(allv, tasks, log).select(
        "id", "version", "from_seq", "to_seq", "title", "description", "status", "userId", "deleted")


def with_texts(rows: DataFrame, tasks: DataFrame, log: DataFrame) -> DataFrame:
    """Add title and description: those that command ``text_seq`` set, or the stored ones of task ``id`` where it is NULL."""
    sent = log.where(F.col("op") == "update").select(F.lit(True).alias("_sent"), F.col("seq").alias("_source"), "title", "description")
    held = tasks.select(F.lit(False).alias("_sent"), F.col("id").alias("_source"), "title", "description")
    texts = sent.unionByName(held).dropDuplicates(["_sent", "_source"])
    rows = rows.withColumns({"_sent": F.col("text_seq").isNotNull(), "_source": F.coalesce("text_seq", "id")})
    return rows.join(texts, ["_sent", "_source"]).drop("_sent", "_source")


def compact_task_log(tasks: DataFrame, final: DataFrame) -> DataFrame:
    """The few commands that turn ``tasks`` into ``final``, in any order; rows of the command log without seq and ts."""
    new = final.select("id", F.struct("title", "description", "status", "userId").alias("new"))
    t = tasks.join(new, "id", "left")
    text, none = F.col("new").isNotNull(), F.lit(None)
    differs = lambda c: text & ~F.col(c).eqNullSafe(F.col("new")[c])

    def command(op: str, title=none, description=none, status=none, user=none) -> Column:
        return F.struct(F.lit(op).alias("op"), title.cast("string").alias("title"), description.cast("string").alias("description"),
                        status.cast("string").alias("status"), user.cast("bigint").alias("userId"))
    owner = F.col("new.userId")
    needed = F.array(
        F.when(~text, command("delete")),
        F.when(differs("title") | differs("description"), command("update", F.col("new.title"), F.col("new.description"))),
        F.when(differs("status"), command("set_status", status=F.col("new.status"))),
        F.when(differs("userId"), F.when(owner.isNull(), command("unassign", user=F.col("userId"))).otherwise(command("assign", user=owner))))
    return t.select(F.col("id").alias("taskId"), F.explode(F.filter(needed, lambda c: c.isNotNull())).alias("c")).select("taskId", "c.*")


# ----------------------------------------------------------------- day by day

def daily_status_counts(tasks: DataFrame, log: DataFrame) -> DataFrame:
    """Task counts by status at the end of every day that has commands.

    The state after "commands with ts before D + 1, in seq order" only needs,
    per task, whether a delete has arrived and the valid status change with
    the highest seq so far.  Per task and day those fold into one row; a
    running max over a task's days (at most one row per day, even for a hot
    task) gives the state, and a running sum of per-day deltas gives counts.
    """
    op = F.col("op")
    day = F.to_date("ts")
    st = F.when((op == "set_status") & status_valid(),
                F.struct(F.col("seq"), canonical("status", TASK_STATUSES).alias("status")))
    stored = tasks.select(F.col("id").alias("taskId"), F.col("status").alias("_t_status"))
    per_day = (log.where(op.isin("set_status", "delete"))
               .groupBy("taskId", day.alias("day"))
               .agg(F.max(st).alias("_st"), F.max(op == "delete").alias("_del"))
               .join(stored, "taskId", "inner"))
    w = Window.partitionBy("taskId").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    per_day = per_day.withColumns({"_st_run": F.max("_st").over(w), "_del_run": F.max("_del").over(w)})
    status_now = F.when(F.col("_st_run").isNotNull(), F.col("_st_run.status")).otherwise(F.col("_t_status"))
    per_day = per_day.withColumn("_bucket", F.when(F.col("_del_run"), F.lit("gone")).otherwise(_bucket(status_now)))
    prev = F.lag("_bucket").over(Window.partitionBy("taskId").orderBy("day"))
    per_day = per_day.withColumn("_prev", F.coalesce(prev, _bucket(F.col("_t_status"))))
    moved = per_day.where(F.col("_prev") != F.col("_bucket"))
    buckets = ["pendientes", "enProgreso", "completadas", "sin_estado"]

    def delta(name):
        return (F.when(F.col("_bucket") == name, 1).otherwise(0)
                - F.when(F.col("_prev") == name, 1).otherwise(0))
    deltas = moved.groupBy("day").agg(
        (-F.count_if(F.col("_bucket") == "gone")).alias("tasks"),
        *[F.sum(delta(b)).alias(b) for b in buckets])
    days = log.select(day.alias("day")).distinct()
    start = tasks.agg(F.count(F.lit(1)).alias("tasks"),
                      *[F.count_if(_bucket(F.col("status")) == b).alias(b) for b in buckets]).first()
    daily = days.join(deltas, "day", "left")
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cols = ["tasks"] + buckets
    return daily.select("day", *[(F.lit(start[c]) + F.coalesce(F.sum(c).over(run), F.lit(0))).cast("bigint").alias(c)
                                 for c in cols])


def _bucket(status: Column) -> Column:
    return (F.when(status == "pendiente", F.lit("pendientes"))
            .when(status == "en progreso", F.lit("enProgreso"))
            .when(status == "completada", F.lit("completadas"))
            .otherwise(F.lit("sin_estado")))
