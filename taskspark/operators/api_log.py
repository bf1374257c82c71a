"""Captured API requests: typed commands, and the tables they lead to.

The back end answers one request at a time, and later requests can name people and
tasks that earlier ones created.  What a request can see is settled in layers, each a
set-at-a-time job over the whole log:

1. people, who depend on no task;
2. created tasks, which need the people there at that moment and get their ids;
3. all other changes to tasks, stored or created.

Rows that the log creates carry the request that created them in ``born``, and no
earlier request finds them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import bodies
from ..functions.routes import path_segment, with_access_verdict
from ..functions.text import folded
from ..plans.scan import SUM, prefix_scan
from ..session import stored
from ..sources.schema import TASK_COLUMNS
from . import creates, replay, user_changes

# Table and operation of each route that changes something.
CHANGES = {
    "POST /api/users": ("users", "create"),
    "PUT /api/users/:x": ("users", "update"),
    "PATCH /api/users/:x/status": ("users", "set_status"),
    "DELETE /api/users/:x": ("users", "deactivate"),
    "POST /api/tasks": ("tasks", "create"),
    "PUT /api/tasks/:x": ("tasks", "update"),
    "PATCH /api/tasks/:x/status": ("tasks", "set_status"),
    "DELETE /api/tasks/:x": ("tasks", "delete"),
    "POST /api/tasks/:x/assign": ("tasks", "assign"),
    "DELETE /api/tasks/:x/users/:x": ("tasks", "unassign"),
}
LOGIN = "POST /api/auth/login"
WITHOUT_BODY = ("deactivate", "delete", "unassign")
FIELDS = ("title", "description", "name", "email", "document", "role", "status")
COMMAND_COLUMNS = ["request_id", "ts", "tbl", "op", "id", "other_id", "error", *FIELDS, "user_ids"]
NO_PERSON = -(1 << 63)  # an id that cannot be given to anyone


def parse_calls(calls: DataFrame, key: str) -> DataFrame:
    """One row per request: the guards' verdict, the caller, and the body's fields.

    ``tbl`` and ``op`` are NULL unless the route changes something.  ``error`` is the
    answer to a request whose body cannot be used, whatever the tables hold.
    """
    bodies.allow_repeated_keys(calls.sparkSession)
    c = calls.dropDuplicates(["request_id"])
    c = with_access_verdict(c, "method", "path", "authorization", "ts", key)
    media = bodies.media_type("content_type")
    c = c.withColumns({"_json": F.coalesce(media == bodies.JSON_TYPE, F.lit(False)) & F.col("body").isNotNull(),
                       "_form": F.coalesce(media == bodies.FORM_TYPE, F.lit(False)) & F.col("body").isNotNull()})
    c = c.withColumns({"_v": F.when(F.col("_json"), bodies.json_value("body")),
                       "_f": F.when(F.col("_form"), bodies.form_fields("body"))})
    listed = bodies.json_field(F.col("_v"), "userIds")
    c = c.withColumns({
        "tbl": _by_route(0), "op": _by_route(1),
        "bad_json": F.col("_json") & ~bodies.is_object("_v"),
        "user_ids": F.coalesce(bodies.json_ids(listed), bodies.form_ids("_f", "userIds")),
        "_sent_ids": F.coalesce(bodies.kind(listed) != "VOID", F.exists("_f", lambda f: f["name"] == "userIds"), F.lit(False)),
    })
    task_list = (F.col("tbl") == "tasks") & F.col("op").isin("create", "assign")
    needs_body = F.col("op").isNotNull() & ~F.col("op").isin(*WITHOUT_BODY) | (F.col("route") == LOGIN)
    error = (F.when(F.col("bad_json"), F.lit(400))
             .when(needs_body & ~F.col("_json") & ~F.col("_form"), F.lit(500))
             .when(task_list & F.col("_sent_ids") & F.col("user_ids").isNull(), F.lit(400)))
    c = c.withColumn("error", error)
    usable = F.col("error").isNull()
    return c.select(
        "request_id", "ts", "route", "code", F.when(F.col("tok.code") == 200, F.col("tok.id")).alias("caller"),
        "bad_json", "tbl", "op", bodies.digits_id(path_segment("norm_path", 2)).alias("id"),
        bodies.digits_id(path_segment("norm_path", 4)).alias("other_id"), "error",
        *[F.when(usable, F.coalesce(bodies.json_text(F.col("_v"), f), bodies.form_text("_f", f))).alias(f) for f in FIELDS],
        F.when(usable, F.col("user_ids")).alias("user_ids"))


def _by_route(part: int) -> Column:
    found = None
    for route, names in CHANGES.items():
        this = F.col("route") == route
        found = F.when(this, names[part]) if found is None else found.when(this, names[part])
    return found


def api_log_commands(parsed: DataFrame) -> DataFrame:
    """The changes that the guards let through, with ``error`` where the body cannot be used."""
    return parsed.where((F.col("code") == 200) & F.col("tbl").isNotNull()).select(*COMMAND_COLUMNS)


@dataclass
class ApiReplay:
    """What a captured log did: people, created tasks and the other task commands."""

    users: DataFrame
    tasks: DataFrame
    people: DataFrame  # decided people commands
    known: DataFrame  # (id, born) of everyone who ever existed
    create_outcomes: DataFrame
    created: DataFrame  # tasks made by the log, with seq and pos
    all_tasks: DataFrame  # stored and created tasks, with born
    task_log: DataFrame  # commands on existing tasks

    def final_users(self) -> DataFrame:
        return user_changes.final_users(self.users, self.people)

    def final_tasks(self) -> DataFrame:
        return replay.replay_task_commands(self.all_tasks, self.known, self.task_log)

    def decided_tasks(self) -> DataFrame:
        return stored(replay.decide_task_commands(self.all_tasks, self.known, self.task_log), "api-decisions")


def replay_api_log(users: DataFrame, tasks: DataFrame, commands: DataFrame) -> ApiReplay:
    """Run the usable ``commands`` over people and tasks in request order."""
    usable = commands.where("error is null").withColumnRenamed("request_id", "seq")
    people = user_changes.decide_user_commands(users, usable.where("tbl = 'users'").select(
        "seq", "ts", "op", "id", "name", "email", "document", "role", "status"))
    known = users.select("id", F.lit(None).cast("bigint").alias("born")).unionByName(
        people.where("accepted and op = 'create'").select(F.col("target").alias("id"), F.col("seq").alias("born")))

    forms = usable.where("tbl = 'tasks' and op = 'create'").select(
        "seq", "ts", F.lit(True).alias("ok"), "title", "description",
        F.coalesce(F.size("user_ids") > 0, F.lit(False)).alias("has_list"), "user_ids")
    outcomes, created = creates.bulk_create_tasks(forms, tasks, known)
    created = stored(created, "api-created")
    all_tasks = tasks.select(*TASK_COLUMNS, F.lit(None).cast("bigint").alias("born")).unionByName(
        created.select(*TASK_COLUMNS, F.col("seq").alias("born")))

    # An assign takes the first listed person; a first element that names no one fails.
    first = F.when(F.size("user_ids") > 0, F.coalesce(F.get("user_ids", F.lit(0)), F.lit(NO_PERSON)))
    log = usable.where("tbl = 'tasks' and op != 'create'").select(
        "seq", "ts", F.col("id").alias("taskId"), "op", "title", "description", "status",
        F.when(F.col("op") == "assign", first).when(F.col("op") == "unassign", F.col("other_id")).alias("userId"))
    return ApiReplay(users, tasks, people, known, outcomes, created, all_tasks, log)


# ------------------------------------------------------------------ answers

def _document_known(ran: ApiReplay, logins: DataFrame) -> DataFrame:
    """``logins`` (request_id, document) whose document someone held at that moment.

    People take and leave documents as the log goes on.  Each take counts one and each
    leave minus one, so a running sum tells how many hold the document at a login.
    """
    held = user_changes.user_history(ran.users, ran.people).where(F.col("document").isNotNull())
    key = folded("document").alias("key")
    none = F.lit(None).cast("bigint").alias("request_id")
    events = (held.select(key, F.coalesce("from_seq", F.lit(-1)).alias("at"), F.lit(1).alias("n"), none)
              .unionByName(held.where("to_seq is not null").select(key, F.col("to_seq").alias("at"), F.lit(-1).alias("n"), none))
              .unionByName(logins.select(key, F.col("request_id").alias("at"), F.lit(0).alias("n"), "request_id")))
    return (prefix_scan(stored(events, "document-events"), ["key"], "at", {"holders": F.col("n")}, SUM)
            .where("request_id is not null and holders > 0").select("request_id"))


def api_responses(parsed: DataFrame, ran: ApiReplay) -> DataFrame:
    """The status code of every request, as the tables stood when it arrived."""
    decided = ran.decided_tasks()
    changes = (user_changes.user_outcomes(ran.people).select("seq", "code")
               .unionByName(ran.create_outcomes.select("seq", "code")).unionByName(decided.select("seq", "code")))
    logins = parsed.where((F.col("route") == LOGIN) & (F.col("code") == 200) & F.col("error").isNull())
    missing = F.col("document").isNull() | (F.col("document") == "")
    known = _document_known(ran, logins.where(~missing)).withColumn("known", F.lit(True))
    answered = logins.join(known, "request_id", "left").select(
        F.col("request_id").alias("seq"), F.when(missing, 400).when(F.col("known"), 200).otherwise(404).alias("code"))

    gone = decided.where("accepted and op = 'delete'").select(F.col("taskId").alias("id"), F.col("seq").alias("gone"))
    lives = {"GET /api/users/:x": ran.known.withColumn("gone", F.lit(None).cast("bigint")),
             "GET /api/tasks/:x": ran.all_tasks.select("id", "born").join(gone, "id", "left")}
    for route, rows in lives.items():
        asked = parsed.where((F.col("route") == route) & (F.col("code") == 200)).select("request_id", "id")
        there = (F.coalesce("born", F.lit(-1)) < F.col("request_id")) & (F.col("gone").isNull() | (F.col("gone") > F.col("request_id")))
        found = asked.join(rows.withColumn("row", F.lit(True)), "id", "left").select(
            F.col("request_id").alias("seq"), F.when(F.col("row") & there, 200).otherwise(404).alias("code"))
        answered = answered.unionByName(found)

    outcome = changes.unionByName(answered).select(F.col("seq").alias("request_id"), F.col("code").alias("outcome"))
    code = (F.when(F.col("code") == 204, F.lit(204)).when(F.col("bad_json"), F.lit(400)).when(F.col("code") != 200, F.col("code"))
            .otherwise(F.coalesce("error", "outcome", "code")))
    return parsed.select("request_id", "code", "bad_json", "error").join(outcome, "request_id", "left").select(
        "request_id", code.cast("int").alias("code"))


# ------------------------------------------------------------------ reports

def task_audit_trail(parsed: DataFrame, ran: ApiReplay) -> DataFrame:
    """One row per request, task and changed column, with the values around it and the caller."""
    decided = ran.decided_tasks().where("accepted").withColumnRenamed("taskId", "id")
    none = F.lit(None).cast("string")

    def changes(rows: DataFrame, column: str, old: Column, new: Column) -> DataFrame:
        return rows.select("seq", F.col("id").alias("task_id"), F.lit(column).alias("col"),
                           old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))

    found = changes(ran.created, "created", none, none).unionByName(changes(decided.where("op = 'delete'"), "deleted", none, none))
    for column, state in (("status", "status"), ("userId", "owner")):
        old, new = F.col(f"{state}_before"), F.col(f"{state}_after")
        found = found.unionByName(changes(decided.where(~old.eqNullSafe(new)), column, old, new))
    edits = decided.where("title_changed or description_changed").select("seq", "id", "text_seq", "title_changed", "description_changed")
    sent = ran.task_log.where("op = 'update'").select("seq", F.struct("title", "description").alias("sent"))
    edits = replay.with_texts(edits, ran.all_tasks, ran.task_log).join(sent, "seq")
    for column in ("title", "description"):
        found = found.unionByName(changes(edits.where(f"{column}_changed"), column, F.col(column), F.col("sent")[column]))
    callers = parsed.select(F.col("request_id").alias("seq"), F.col("caller").alias("user_id"))
    return found.join(callers, "seq").withColumnRenamed("seq", "request_id").select(
        "request_id", "task_id", "col", "old_value", "new_value", "user_id")


def handout_progress(ran: ApiReplay) -> DataFrame:
    """How far the group of each create request with listed people has got by the end of the log."""
    listed = ran.created.where("userId is not null").select("id", F.col("seq").alias("request_id"), "title", F.col("userId").alias("given_to"))
    now = ran.final_tasks().select("id", "status", "userId", F.lit(True).alias("there"))
    status = lambda value: F.count_if(F.col("status") == value)
    return listed.join(now, "id", "left").groupBy("request_id").agg(
        F.first("title").alias("title"), F.count(F.lit(1)).alias("copies"), status("pendiente").alias("pendientes"),
        status("en progreso").alias("enProgreso"), status("completada").alias("completadas"),
        F.count_if(F.col("there").isNull()).alias("deleted"),
        F.count_if(F.col("there") & ~F.col("userId").eqNullSafe(F.col("given_to"))).alias("moved"))


def create_request_authorization(task_creates: DataFrame, parsed: DataFrame) -> DataFrame:
    """Whether the request that carried each create body passed the admin guard.

    A body's request has the same number.  ``authorized`` is NULL where the
    request was not logged; ``user_id`` is the person the token names.
    """
    calls = parsed.select(F.col("request_id").alias("seq"), "route", "code", F.col("caller").alias("user_id"))
    return task_creates.select("seq", "ts").join(calls, "seq", "left").select(
        "seq", "ts", "route", "code", "user_id", (F.col("code") == 200).alias("authorized"))
