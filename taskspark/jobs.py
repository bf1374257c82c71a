"""Named jobs: each reads the tables under ``root`` and returns its result.

Every function takes ``(spark, root)``, where ``root`` is a folder holding one
``<table>.parquet`` per table.  Jobs that land data (clean tables,
quarantines, reports, snapshots) write below a fresh folder inside the
session's shared checkpoint folder and return the result read back from what
they wrote, so a caller that collects does not recompute the plan.

The token key defaults to the ``taskspark.token.key`` session setting, then to
the key the sample access logs are signed with.
"""

from __future__ import annotations

import datetime as dt
import secrets
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import (access, api_log, creates, dashboard, durations, history, integrity, logins, people, pseudonyms, reads,
                        replay, reports, task_changes, user_changes)
from .plans.scan import plan_keys
from .session import run_dir, stored
from .sources import schema, sinks
from .sources.buckets import BucketedTables
from .sources.tables import load_table
from .streaming import streams

# Signing key of the sample access logs (a published, non-secret demo key).
SAMPLE_TOKEN_KEY = "demo-signing-key-not-a-secret"
FILES_PER_DAY = 16


def token_key(spark: SparkSession) -> str:
    key = spark.conf.get("taskspark.token.key", None)
    if not key:
        warnings.warn("taskspark.token.key is not set; tokens are checked with the public sample key", stacklevel=3)
    return key or SAMPLE_TOKEN_KEY


def _t(spark, root, name):
    return load_table(spark, root, name)


# ------------------------------------------------------------------ reads

def list_users(spark: SparkSession, root: str) -> DataFrame:
    return reads.list_users(_t(spark, root, "users"))


def list_tasks(spark: SparkSession, root: str) -> DataFrame:
    return reads.list_tasks(_t(spark, root, "tasks"))


def active_students(spark: SparkSession, root: str) -> DataFrame:
    return reads.active_students(_t(spark, root, "users"))


def filter_tasks(spark: SparkSession, root: str, status: str | None = "pendiente") -> DataFrame:
    return reads.filter_tasks(_t(spark, root, "tasks"), status)


def users_by_id(spark: SparkSession, root: str) -> DataFrame:
    return reads.users_by_id(_t(spark, root, "requests"), _t(spark, root, "users"))


def tasks_by_id(spark: SparkSession, root: str) -> DataFrame:
    return reads.tasks_by_id(_t(spark, root, "requests"), _t(spark, root, "tasks"))


def tasks_by_user(spark: SparkSession, root: str) -> DataFrame:
    return reads.tasks_by_user(_t(spark, root, "requests"), _t(spark, root, "tasks"))


def task_users(spark: SparkSession, root: str) -> DataFrame:
    return reads.task_users(_t(spark, root, "tasks"), _t(spark, root, "users"))


def tasks_of_inactive_users(spark: SparkSession, root: str) -> DataFrame:
    return reads.tasks_of_inactive_users(_t(spark, root, "tasks"), _t(spark, root, "users"))


def unassigned_tasks(spark: SparkSession, root: str) -> DataFrame:
    return reads.unassigned_tasks(_t(spark, root, "tasks"), _t(spark, root, "users"))


def export_tasks_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every task as one compact JSON line, as the listing route serialises it."""
    lines = reports.task_json_lines(_t(spark, root, "tasks"))
    out = out or run_dir(spark, "export_tasks_json")
    sinks.write_text_lines(lines, "json", out)
    back = spark.read.text(out).select(F.col("value").alias("json"))
    return back.select(F.get_json_object("json", "$.id").cast("bigint").alias("id"), "json")


# --------------------------------------------------------------- dashboard

def dashboard_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counters, counted students and all tasks, written as one JSON report folder."""
    parts = dashboard.dashboard_report(_t(spark, root, "users"), _t(spark, root, "tasks"))
    out = out or run_dir(spark, "dashboard_export")
    for name, df in parts.items():
        sinks.write_json(df, f"{out}/{name}")
    return spark.read.schema(parts["estadisticas"].schema).json(f"{out}/estadisticas")


def dashboard_after_replay(spark: SparkSession, root: str) -> DataFrame:
    users, tasks, log = (_t(spark, root, n) for n in ("users", "tasks", "task_commands"))
    return dashboard.dashboard_stats(users, replay.replay_task_commands(tasks, users, log))


# --------------------------------------------------------------- integrity

def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return integrity.integrity_report(_t(spark, root, "users"), _t(spark, root, "tasks"))


def ingest_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check the people snapshot; write clean rows and a quarantine with reasons."""
    checked = integrity.check_users(_t(spark, root, "users"))
    out = out or run_dir(spark, "ingest_users")
    sinks.write_table(checked, f"{out}/checked")
    back = spark.read.parquet(f"{out}/checked")
    sinks.write_table(integrity.accepted(back, schema.USER_COLUMNS), f"{out}/users")
    sinks.write_table(integrity.quarantined(back), f"{out}/quarantine")
    return back.select(*integrity.USER_OUTPUT)


def ingest_tasks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check the task snapshot against constraints and owners; write clean rows and a quarantine."""
    checked = integrity.check_tasks(_t(spark, root, "tasks"), _t(spark, root, "users"))
    out = out or run_dir(spark, "ingest_tasks")
    sinks.write_table(checked, f"{out}/checked")
    back = spark.read.parquet(f"{out}/checked")
    sinks.write_table(integrity.accepted(back, schema.TASK_COLUMNS), f"{out}/tasks")
    sinks.write_table(integrity.quarantined(back), f"{out}/quarantine")
    return back.select(*integrity.TASK_OUTPUT)


# ------------------------------------------------------------------ logins

def _login_audit(spark, root):
    return logins.login_audit(_t(spark, root, "login_attempts"), _t(spark, root, "users"))


def login_audit(spark: SparkSession, root: str) -> DataFrame:
    return _login_audit(spark, root).select(*logins.LOGIN_AUDIT_COLUMNS)


def login_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    return logins.login_outcomes_daily(_login_audit(spark, root))


def failed_login_documents(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return logins.failed_login_documents(_login_audit(spark, root), n)


def near_miss_logins(spark: SparkSession, root: str) -> DataFrame:
    return logins.near_miss_logins(_login_audit(spark, root), _t(spark, root, "users"))


def login_then_my_tasks(spark: SparkSession, root: str) -> DataFrame:
    return logins.login_then_my_tasks(_login_audit(spark, root), _t(spark, root, "tasks"))


def login_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    return logins.login_retention_weekly(_login_audit(spark, root))


# ------------------------------------------------------------- access log

def _classified(spark, root):
    return access.classify_requests(_t(spark, root, "requests"), token_key(spark))


def audit_tokens(spark: SparkSession, root: str) -> DataFrame:
    return access.audit_tokens(_t(spark, root, "requests"), token_key(spark))


def access_audit(spark: SparkSession, root: str) -> DataFrame:
    return access.access_audit(_t(spark, root, "requests"), token_key(spark))


def route_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    return access.route_traffic_daily(_classified(spark, root))


def admin_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    return access.admin_activity_daily(_classified(spark, root))


def inactive_user_requests(spark: SparkSession, root: str) -> DataFrame:
    return access.inactive_user_requests(_classified(spark, root), _t(spark, root, "users"))


def stale_role_requests(spark: SparkSession, root: str) -> DataFrame:
    return access.stale_role_requests(audit_tokens(spark, root), _t(spark, root, "users"))


def foreign_task_access(spark: SparkSession, root: str) -> DataFrame:
    return access.foreign_task_access(_classified(spark, root), _t(spark, root, "tasks"))


def token_sessions(spark: SparkSession, root: str) -> DataFrame:
    return access.token_sessions(_t(spark, root, "requests"), token_key(spark))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return access.approx_daily_active_users(_classified(spark, root))


def approx_top_routes(spark: SparkSession, root: str) -> DataFrame:
    return access.approx_top_routes(_classified(spark, root))


def ingest_access_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the access log: distinct seqs, normalised path, route, verdict, caller; by day."""
    rows = access.access_log_rows(_t(spark, root, "requests"), token_key(spark))
    out = out or run_dir(spark, "ingest_access_log")
    by_day = rows.withColumn("day", F.to_date("ts")).repartition("day", F.pmod("seq", F.lit(FILES_PER_DAY)))
    sinks.write_table(by_day, out, partition_by=["day"])
    back = spark.read.parquet(out)
    return back.select("seq", "ts", "method", "path", "norm_path", "route", "code", "user_id")


# ---------------------------------------------------------- task changes

def _tul(spark, root):
    return _t(spark, root, "tasks"), _t(spark, root, "users"), _t(spark, root, "task_commands")


def replay_task_commands(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the whole task log; write the new snapshot and every command's outcome."""
    tasks, users, log = _tul(spark, root)
    out = out or run_dir(spark, "replay_task_commands")
    sinks.write_table(replay.replay_task_commands(tasks, users, log), f"{out}/tasks")
    sinks.write_table(replay.decide_task_commands(tasks, users, log).select(*replay.OUTCOME_COLUMNS), f"{out}/outcomes")
    return spark.read.schema(schema.TASKS).parquet(f"{out}/tasks")


def change_summary(spark: SparkSession, root: str) -> DataFrame:
    tasks, users, log = _tul(spark, root)
    return replay.change_summary(replay.decide_task_commands(tasks, users, log))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    tasks, users, log = _tul(spark, root)
    return replay.status_transitions(replay.decide_task_commands(tasks, users, log))


def task_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every version of every task under the log; a later run with the same ``out`` merges new commands."""
    tasks, users, log = _tul(spark, root)
    tables = BucketedTables(spark, out or run_dir(spark, "task_history"))
    history.merge_task_history(tables, tasks, users, log)
    return history.read_history(tables, history.TASK_HISTORY)


def merge_task_history(spark: SparkSession, root: str, cutoff: int | None = None, out: str | None = None) -> DataFrame:
    """Store the history up to ``cutoff`` (by default the middle of the log), then merge the rest; returns the changes."""
    tasks, users, log = _tul(spark, root)
    if cutoff is None:
        low, high = log.agg(F.min("seq"), F.max("seq")).first()
        cutoff = ((low or 0) + (high or 0)) // 2
    tables = BucketedTables(spark, out or run_dir(spark, "merge_task_history"))
    history.merge_task_history(tables, tasks, users, log.where(F.col("seq") <= cutoff))
    return history.merge_task_history(tables, tasks, users, log).select(
        "id", "version", "action", "from_seq", "to_seq", "title", "description", "status", "userId", "deleted")


def tasks_as_of(spark: SparkSession, root: str, cutoff: str | dt.datetime = "2025-07-01 00:00:00") -> DataFrame:
    tasks, users, log = _tul(spark, root)
    cut = F.lit(str(cutoff)).cast("timestamp_ntz")
    return replay.replay_task_commands(tasks, users, log.where(F.col("ts") < cut))


def daily_status_counts(spark: SparkSession, root: str) -> DataFrame:
    tasks, _, log = _tul(spark, root)
    return replay.daily_status_counts(tasks, log)


def stale_open_tasks(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    tasks, users, log = _tul(spark, root)
    return reports.stale_open_tasks(replay.replay_task_commands(tasks, users, log), log, days)


def _status_times(spark, root):
    tasks, users, log = _tul(spark, root)
    chunking = plan_keys(log, "taskId", "seq")
    return durations.time_in_status(tasks, log, replay.decide_task_commands(tasks, users, log, chunking), chunking)


def time_in_status(spark: SparkSession, root: str) -> DataFrame:
    """How long each task waited and was worked on, when it was first done, and how often it was reopened."""
    return _status_times(spark, root).drop("createdAt", "stopped_at")


def completion_time_curve(spark: SparkSession, root: str) -> DataFrame:
    """The share of tasks done within any number of days, fair to tasks that are still open."""
    return durations.completion_time_curve(_status_times(spark, root))


def compact_task_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The few commands that lead to the same task table as the whole log; written as a log of their own."""
    tasks, users, log = _tul(spark, root)
    found = stored(replay.compact_task_log(tasks, replay.replay_task_commands(tasks, users, log)), "compact-commands")
    latest = F.lit(log.agg(F.max("ts")).first()[0]).cast("timestamp_ntz")
    number = F.array_position(F.array(*[F.lit(op) for op in replay.TASK_OPS]), F.col("op"))
    numbered = found.withColumns({"seq": F.col("taskId") * 8 + number, "ts": latest}).select(*schema.TASK_COMMANDS.names)
    sinks.write_table(numbered, out or run_dir(spark, "compact_task_log"))
    return found


def ingest_task_commands(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the task log: one row per seq, well-formed commands to a clean log, the rest quarantined."""
    checked = task_changes.check_task_commands(_t(spark, root, "task_commands"))
    out = out or run_dir(spark, "ingest_task_commands")
    sinks.write_table(checked, f"{out}/checked")
    back = spark.read.parquet(f"{out}/checked")
    sinks.write_table(back.where(F.col("reason").isNull()).drop("reason"), f"{out}/clean")
    sinks.write_table(back.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return back.select("seq", "reason")


def _outcome_job(spark, name, new, outcomes, out):
    out = out or run_dir(spark, name)
    sinks.write_table(outcomes, f"{out}/outcomes")
    sinks.write_table(new, f"{out}/tasks")
    return spark.read.schema(schema.TASKS).parquet(f"{out}/tasks")


def update_tasks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tasks, _, log = _tul(spark, root)
    new, outcomes = task_changes.update_tasks(tasks, log)
    return _outcome_job(spark, "update_tasks", new, outcomes, out)


def set_task_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tasks, _, log = _tul(spark, root)
    new, outcomes = task_changes.set_task_status(tasks, log)
    return _outcome_job(spark, "set_task_status", new, outcomes, out)


def assign_tasks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tasks, users, log = _tul(spark, root)
    new, outcomes = task_changes.assign_tasks(tasks, users, log)
    return _outcome_job(spark, "assign_tasks", new, outcomes, out)


def unassign_tasks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tasks, _, log = _tul(spark, root)
    new, outcomes = task_changes.unassign_tasks(tasks, log)
    return _outcome_job(spark, "unassign_tasks", new, outcomes, out)


def delete_tasks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hard-delete tasks; returns each delete command's outcome and writes the new table."""
    tasks, _, log = _tul(spark, root)
    new, outcomes = task_changes.delete_tasks(tasks, log)
    out = out or run_dir(spark, "delete_tasks")
    sinks.write_table(new, f"{out}/tasks")
    sinks.write_table(outcomes, f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes").select("seq", "code")


# ----------------------------------------------------------------- creates

def parse_task_creates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse create bodies; bodies that cannot be used go to a quarantine folder."""
    creates_log = _t(spark, root, "task_creates")
    parsed = creates.parse_task_creates(creates_log)
    out = out or run_dir(spark, "parse_task_creates")
    sinks.write_table(parsed, f"{out}/parsed")
    back = spark.read.parquet(f"{out}/parsed")
    bad = back.where(~F.col("ok")).select("seq").join(creates_log, "seq", "inner")
    sinks.write_table(bad, f"{out}/quarantine")
    return back.select(*creates.PARSED_COLUMNS)


def bulk_create_tasks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Create tasks from bodies; append them to the task table and write every outcome."""
    creates_log, tasks, users = (_t(spark, root, n) for n in ("task_creates", "tasks", "users"))
    out = out or run_dir(spark, "bulk_create_tasks")
    parsed = creates.parse_task_creates(creates_log)
    sinks.write_table(parsed, f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    sinks.write_table(parsed.where(~F.col("ok")).select("seq").join(creates_log, "seq"), f"{out}/quarantine")
    outcomes, new_tasks = creates.bulk_create_tasks(parsed, tasks, users)
    sinks.write_table(outcomes, f"{out}/outcomes")
    sinks.write_table(new_tasks, f"{out}/created")
    created = spark.read.parquet(f"{out}/created").select(*schema.TASK_COLUMNS)
    sinks.write_table(tasks.unionByName(created), f"{out}/tasks")
    return spark.read.parquet(f"{out}/outcomes")


def double_submitted_tasks(spark: SparkSession, root: str, seconds: float = 10, out: str | None = None) -> DataFrame:
    """Create commands sent twice within seconds; writes the created tasks without those of doubles."""
    creates_log, tasks, users = (_t(spark, root, n) for n in ("task_creates", "tasks", "users"))
    parsed = stored(creates.parse_task_creates(creates_log), "parsed-creates")
    outcomes, new_tasks = creates.bulk_create_tasks(parsed, tasks, users)
    doubles = stored(creates.double_submits(parsed, stored(outcomes, "create-outcomes"), seconds), "double-submits")
    sinks.write_table(new_tasks.join(doubles, "seq", "left_anti").select(*schema.TASK_COLUMNS), out or run_dir(spark, "double_submitted_tasks"))
    return doubles


# ------------------------------------------------------- captured requests

def _parsed_calls(spark, root):
    return stored(api_log.parse_calls(_t(spark, root, "api_calls"), token_key(spark)), "api-calls")


def _api_replay(spark, root):
    parsed = _parsed_calls(spark, root)
    return parsed, api_log.replay_api_log(_t(spark, root, "users"), _t(spark, root, "tasks"), api_log.api_log_commands(parsed))


def api_log_commands(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed commands of captured requests; usable ones go to a clean log, the rest to a quarantine."""
    found = api_log.api_log_commands(_parsed_calls(spark, root))
    out = out or run_dir(spark, "api_log_commands")
    sinks.write_table(found.where("error is null").drop("error"), f"{out}/clean")
    sinks.write_table(found.where("error is not null"), f"{out}/quarantine")
    return found


def replay_api_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild people and tasks from captured requests; writes both tables and returns the tasks."""
    _, ran = _api_replay(spark, root)
    out = out or run_dir(spark, "replay_api_log")
    sinks.write_table(ran.final_users(), f"{out}/users")
    sinks.write_table(ran.final_tasks(), f"{out}/tasks")
    return spark.read.schema(schema.TASKS).parquet(f"{out}/tasks")


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    """The status code the back end would give each captured request at its moment."""
    return api_log.api_responses(*_api_replay(spark, root))


def task_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Every task value that a captured request changed, before and after, with its sender."""
    return api_log.task_audit_trail(*_api_replay(spark, root))


def handout_progress(spark: SparkSession, root: str) -> DataFrame:
    """State of each assignment handed out to listed people, at the end of the captured log."""
    return api_log.handout_progress(_api_replay(spark, root)[1])


def create_request_authorization(spark: SparkSession, root: str) -> DataFrame:
    """Whether the request behind each create body passed the admin guard, NULL if it was not logged."""
    return api_log.create_request_authorization(_t(spark, root, "task_creates"), _parsed_calls(spark, root))


# ---------------------------------------------------------------- reports

def user_task_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_task_breakdown(_t(spark, root, "users"), _t(spark, root, "tasks"))


def owner_workload_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.owner_workload_topk(_t(spark, root, "tasks"), k)


def busiest_tasks_topk(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return reports.busiest_tasks_topk(_t(spark, root, "task_commands"), k)


def task_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    return reports.task_copy_groups(_t(spark, root, "tasks"))


def approx_description_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_description_length_quantiles(_t(spark, root, "tasks"))


def late_commands(spark: SparkSession, root: str, limit_s: float = 60.0) -> DataFrame:
    return reports.late_commands(_t(spark, root, "task_commands"), limit_s)


# ------------------------------------------------------------------ people

def _users_log(spark, root, ops=None):
    users, log = _t(spark, root, "users"), _t(spark, root, "user_commands")
    if ops:
        log = log.where(F.col("op").isin(*ops))
    return users, log


def apply_user_commands(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the people log in seq order; write the new table and every command's outcome."""
    users, log = _users_log(spark, root)
    decided = user_changes.decide_user_commands(users, log)
    out = out or run_dir(spark, "apply_user_commands")
    sinks.write_table(user_changes.user_outcomes(decided), f"{out}/outcomes")
    sinks.write_table(user_changes.final_users(users, decided), f"{out}/users")
    return spark.read.schema(schema.USERS).parquet(f"{out}/users")


def merge_duplicate_people(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accounts of the same person and their tasks; writes one account per person with all of its tasks."""
    users, tasks = _t(spark, root, "users"), _t(spark, root, "tasks")
    found = stored(people.duplicate_people(users), "people")
    report, new_users, new_tasks = people.merge_people(users, tasks, found)
    out = out or run_dir(spark, "merge_duplicate_people")
    sinks.write_table(new_users, f"{out}/users")
    sinks.write_table(new_tasks, f"{out}/tasks")
    return report


def pseudonymise_people(spark: SparkSession, root: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Write copies of the people table, their commands and logins that do not tell who anyone is.

    Without a ``secret``, here or in the setting ``taskspark.pseudonym.secret``, each run
    takes a new one that nobody knows, so its pseudonyms match no other run's.
    """
    secret = secret or spark.conf.get("taskspark.pseudonym.secret", None) or secrets.token_hex(32)
    names = ("users", "user_commands", "login_attempts")
    out = out or run_dir(spark, "pseudonymise_people")
    for name, copy in zip(names, pseudonyms.pseudonymise_people(*[_t(spark, root, n) for n in names], secret)):
        sinks.write_table(copy, f"{out}/{name}.parquet")
    return _t(spark, out, "users")


def reassign_stranded_tasks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Open tasks without an active owner, and the student who gets each; writes the new task table."""
    tasks = _t(spark, root, "tasks")
    found = stored(people.reassign_stranded_tasks(tasks, _t(spark, root, "users")), "reassigned-tasks")
    sinks.write_table(people.with_new_owners(tasks, found), out or run_dir(spark, "reassign_stranded_tasks"))
    return found


def create_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Insert people from create commands in order; returns each command's code and new id."""
    users, log = _users_log(spark, root, ["create"])
    decided = user_changes.decide_user_commands(users, log)
    out = out or run_dir(spark, "create_users")
    sinks.write_table(user_changes.user_outcomes(decided), f"{out}/outcomes")
    sinks.write_table(user_changes.final_users(users, decided), f"{out}/users")
    return spark.read.parquet(f"{out}/outcomes").select("seq", "code", "id")


def update_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply update commands in order; returns each command's code and writes the new table."""
    users, log = _users_log(spark, root, ["update"])
    decided = user_changes.decide_user_commands(users, log)
    out = out or run_dir(spark, "update_users")
    sinks.write_table(user_changes.user_outcomes(decided), f"{out}/outcomes")
    sinks.write_table(user_changes.final_users(users, decided), f"{out}/users")
    return spark.read.parquet(f"{out}/outcomes").select("seq", "code")


def user_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every version of every person under the people log; a later run with the same ``out`` merges new commands."""
    users, log = _users_log(spark, root)
    tables = BucketedTables(spark, out or run_dir(spark, "user_history"))
    history.merge_user_history(tables, users, log)
    return history.read_history(tables, history.USER_HISTORY)


def deactivate_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    users, log = _users_log(spark, root)
    new, outcomes = user_changes.deactivate_users(users, log)
    out = out or run_dir(spark, "deactivate_users")
    sinks.write_table(outcomes, f"{out}/outcomes")
    sinks.write_table(new, f"{out}/users")
    return spark.read.schema(schema.USERS).parquet(f"{out}/users")


def set_user_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    users, log = _users_log(spark, root)
    new, outcomes = user_changes.set_user_status(users, log)
    out = out or run_dir(spark, "set_user_status")
    sinks.write_table(outcomes, f"{out}/outcomes")
    sinks.write_table(new, f"{out}/users")
    return spark.read.schema(schema.USERS).parquet(f"{out}/users")


def purge_users_cascade(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hard-delete purged people and their tasks; returns tasks removed per person."""
    users, log = _users_log(spark, root)
    tasks = _t(spark, root, "tasks")
    report, new_users, new_tasks = user_changes.purge_users(users, tasks, log)
    out = out or run_dir(spark, "purge_users_cascade")
    sinks.write_table(new_users, f"{out}/users")
    sinks.write_table(new_tasks, f"{out}/tasks")
    sinks.write_table(report, f"{out}/report")
    return spark.read.parquet(f"{out}/report")


# --------------------------------------------------------------- streaming

def stream_access_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the access-log audit stream over the log under ``root`` and return its audit table."""
    out = out or run_dir(spark, "stream_access_audit")
    streams.run_to_end(streams.start_access_audit(spark, root, out, token_key(spark)))
    return spark.read.parquet(f"{out}/audit")


def stream_login_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_login_audit")
    streams.run_to_end(streams.start_login_audit(spark, root, _t(spark, root, "users"), out))
    return spark.read.parquet(f"{out}/audit").select(*logins.LOGIN_AUDIT_COLUMNS)


def stream_route_counts_hourly(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_route_counts_hourly")
    streams.run_to_end(streams.start_route_counts_hourly(spark, root, out, token_key(spark)))
    return streams.SnapshotStore(spark, f"{out}/counts").latest()


def _task_stream(spark, root, name, out):
    tasks, users, _ = _tul(spark, root)
    out = out or run_dir(spark, name)
    streams.run_to_end(streams.start_task_commands(spark, root, tasks, users, out))
    return out, tasks


def stream_task_commands(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the task log into a task table snapshot; returns the current table."""
    out, tasks = _task_stream(spark, root, "stream_task_commands", out)
    return streams.current_tasks(spark, out, tasks)


def stream_dashboard(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the task log and keep the dashboard counters; returns the current row."""
    out, _ = _task_stream(spark, root, "stream_dashboard", out)
    return streams.SnapshotStore(spark, f"{out}/dashboard").latest()


def stream_user_commands(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    users = _t(spark, root, "users")
    out = out or run_dir(spark, "stream_user_commands")
    streams.run_to_end(streams.start_user_commands(spark, root, users, out))
    return streams.current_users(spark, out, users)


def stream_task_creates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream create bodies into new tasks; returns every created task with its (seq, pos)."""
    tasks, users, _ = _tul(spark, root)
    out = out or run_dir(spark, "stream_task_creates")
    streams.run_to_end(streams.start_task_creates(spark, root, tasks, users, out))
    return streams.created_tasks(spark, out, tasks)
