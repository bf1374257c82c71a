"""Read routes as bulk lookups: listings, filters and key lookups.

Where the web route answers one id, these answer every id a DataFrame (or the
access log) asks for, with one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import equals_folded, folded, signed_integer_id
from ..sources.schema import TASK_COLUMNS, USER_COLUMNS


def list_users(users: DataFrame) -> DataFrame:
    """Every person as stored, inactive ones included."""
    return users.select(*USER_COLUMNS)


def list_tasks(tasks: DataFrame) -> DataFrame:
    """Every task as stored, whoever owns it."""
    return tasks.select(*TASK_COLUMNS)


def is_active_student():
    return equals_folded("role", "user") & equals_folded("status", "activo")


def active_students(users: DataFrame) -> DataFrame:
    """People the dashboard counts: role ``user`` and status ``activo`` (collated)."""
    return users.where(is_active_student()).select(*USER_COLUMNS)


def filter_tasks(tasks: DataFrame, status: str | None = "pendiente") -> DataFrame:
    """Tasks whose status equals ``status`` ignoring case and accents.

    NULL or an empty status means no filter; an unknown status gives no rows.
    """
    if status is None or status == "":
        return tasks.select(*TASK_COLUMNS)
    return tasks.where(folded("status") == F.lit(status)).select(*TASK_COLUMNS)


def path_without_query(path_col: str = "path"):
    return F.substring_index(F.col(path_col), "?", 1)


def requested_segments(requests: DataFrame, pattern: str) -> DataFrame:
    """Distinct ``requested`` texts captured by ``pattern`` from GET request paths.

    The pattern is matched ignoring case against the path without its query
    string, allowing one trailing slash; the captured text is kept as written.
    """
    p = path_without_query()
    rx = f"(?i)^{pattern}/?$"
    return (requests.where(F.upper("method") == "GET")
            .select(F.regexp_extract(p, rx, 1).alias("requested"), p.rlike(rx).alias("_m"))
            .where("_m").select("requested").distinct())


def users_by_id(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Answer every ``GET /api/users/:id`` in the log: the person, or 404."""
    asked = requested_segments(requests, r"/api/users/([^/]+)")
    asked = asked.withColumn("_id", signed_integer_id("requested"))
    u = users.select(*USER_COLUMNS)
    out = asked.join(u, asked["_id"] == u["id"], "left")
    return out.select("requested", F.when(u["id"].isNotNull(), 200).otherwise(404).cast("int").alias("code"),
                      *[u[c] for c in USER_COLUMNS])


def tasks_by_id(requests: DataFrame, tasks: DataFrame) -> DataFrame:
    """Answer every ``GET /api/tasks/:id`` in the log: the task, or 404."""
    asked = requested_segments(requests, r"/api/tasks/([^/]+)")
    asked = asked.where(~F.lower("requested").isin("filter", "dashboard"))
    asked = asked.withColumn("_id", signed_integer_id("requested"))
    t = tasks.select(*TASK_COLUMNS)
    out = asked.join(t, asked["_id"] == t["id"], "left")
    return out.select("requested", F.when(t["id"].isNotNull(), 200).otherwise(404).cast("int").alias("code"),
                      *[t[c] for c in TASK_COLUMNS])


def tasks_by_user(requests: DataFrame, tasks: DataFrame) -> DataFrame:
    """Tasks owned by every user id asked for with ``GET /api/users/:id/tasks``."""
    asked = requested_segments(requests, r"/api/users/([^/]+)/tasks")
    ids = asked.select(signed_integer_id("requested").alias("requested_id")).where(
        F.col("requested_id").isNotNull()).distinct()
    t = tasks.select(*TASK_COLUMNS)
    out = ids.join(t, ids["requested_id"] == t["userId"], "inner")
    return out.select("requested_id", *[t[c] for c in TASK_COLUMNS])


def task_users(tasks: DataFrame, users: DataFrame) -> DataFrame:
    """The owner of every task; unassigned tasks, owner 0 and missing owners give no row."""
    t = tasks.where(F.col("userId").isNotNull() & (F.col("userId") != 0)).select(
        F.col("id").alias("taskId"), "userId")
    u = users.select("id", "name", "email")
    return t.join(u, t["userId"] == u["id"], "inner").select("taskId", u["id"], "name", "email")


def tasks_of_inactive_users(tasks: DataFrame, users: DataFrame) -> DataFrame:
    """Tasks still held by people whose status is ``inactivo`` (collated)."""
    u = users.where(equals_folded("status", "inactivo")).select(
        F.col("id").alias("_owner"), F.col("name").alias("owner_name"))
    t = tasks.select(*TASK_COLUMNS)
    return t.join(u, t["userId"] == u["_owner"], "inner").select(*TASK_COLUMNS, "owner_name")


def unassigned_tasks(tasks: DataFrame, users: DataFrame) -> DataFrame:
    """Tasks with no usable owner: NULL or 0 (``unassigned``) or a missing user (``missing_owner``)."""
    t = tasks.select(*TASK_COLUMNS)
    unowned = t.where(F.col("userId").isNull() | (F.col("userId") == 0)).withColumn("why", F.lit("unassigned"))
    owned = t.where(F.col("userId").isNotNull() & (F.col("userId") != 0))
    missing = owned.join(users.select(F.col("id").alias("_uid")), owned["userId"] == F.col("_uid"),
                         "left_anti").withColumn("why", F.lit("missing_owner"))
    return unowned.unionByName(missing)


# DuckDB statements of what the jobs above return, over views named after the tables;
# lower(strip_accents(x)) stands in for the case- and accent-insensitive collation.

LIST_USERS_SQL = "SELECT id, name, email, document, role, status, createdAt FROM users"

LIST_TASKS_SQL = "SELECT id, title, description, status, userId, createdAt FROM tasks"

ACTIVE_STUDENTS_SQL = """
SELECT id, name, email, document, role, status, createdAt FROM users
WHERE lower(strip_accents(role)) = 'user' AND lower(strip_accents(status)) = 'activo'
"""

FILTER_PENDING_SQL = """
SELECT id, title, description, status, userId, createdAt FROM tasks
WHERE lower(strip_accents(status)) = 'pendiente'
"""

TASK_USERS_SQL = """
SELECT t.id AS taskId, u.id, u.name, u.email
FROM tasks t JOIN users u ON t.userId = u.id
WHERE t.userId IS NOT NULL AND t.userId <> 0
"""

UNASSIGNED_TASKS_SQL = """
SELECT t.id, t.title, t.description, t.status, t.userId, t.createdAt,
  CASE WHEN t.userId IS NULL OR t.userId = 0 THEN 'unassigned' ELSE 'missing_owner' END AS why
FROM tasks t
WHERE t.userId IS NULL OR t.userId = 0 OR t.userId NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
"""
