"""Declared constraints of the two tables, checked as data-quality jobs.

NOT NULL, VARCHAR sizes, ENUM domains, UNIQUE keys and the owner foreign key
are enforced by the database on every write; here they are checked over
whole tables.  Uniqueness is decided with an aggregation per collated key
(partial aggregation copes with a key shared by many rows) and a join back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import (TASK_STATUSES, USER_ROLES, USER_STATUSES, canonical_or_stored,
                              code_points, folded, in_domain, utf8_bytes)
from ..sources.schema import (DESCRIPTION_MAX_BYTES, DOCUMENT_MAX, EMAIL_MAX, NAME_MAX, TASK_COLUMNS,
                              TITLE_MAX, USER_COLUMNS)


def _later_duplicate(users: DataFrame, column: str) -> DataFrame:
    """Ids of rows whose ``column`` equals (collated) that of a row with a smaller id."""
    key = folded(column)
    first = (users.where(F.col(column).isNotNull()).groupBy(key.alias("_k"))
             .agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    u = users.where(F.col(column).isNotNull()).select("id", key.alias("_k"))
    return (u.join(first, "_k", "inner").where(F.col("id") > F.col("_first"))
            .select("id").distinct().withColumn(f"_dup_{column}", F.lit(True)))


def _with_unique_flags(users: DataFrame) -> DataFrame:
    out = users
    for c in ("email", "document"):
        out = out.join(_later_duplicate(users, c), "id", "left")
    return out


def _user_rules() -> list[tuple[str, str, str, Column]]:
    """(column, rule, reason, broken) for every row-local people rule."""
    return [
        ("name", "required", "name_required", F.col("name").isNull()),
        ("email", "required", "email_required", F.col("email").isNull()),
        ("document", "required", "document_required", F.col("document").isNull()),
        ("name", "length", "name_length", code_points("name") > NAME_MAX),
        ("email", "length", "email_length", code_points("email") > EMAIL_MAX),
        ("document", "length", "document_length", code_points("document") > DOCUMENT_MAX),
        ("role", "enum", "role_enum", F.col("role").isNotNull() & ~in_domain("role", USER_ROLES)),
        ("status", "enum", "status_enum", F.col("status").isNotNull() & ~in_domain("status", USER_STATUSES)),
        ("email", "unique", "email_unique", F.coalesce(F.col("_dup_email"), F.lit(False))),
        ("document", "unique", "document_unique", F.coalesce(F.col("_dup_document"), F.lit(False))),
    ]


def _task_rules(owner_missing: Column) -> list[tuple[str, str, str, Column]]:
    return [
        ("title", "required", "title_required", F.col("title").isNull()),
        ("title", "length", "title_length", code_points("title") > TITLE_MAX),
        ("description", "length", "description_length", utf8_bytes("description") > DESCRIPTION_MAX_BYTES),
        ("status", "enum", "status_enum", F.col("status").isNotNull() & ~in_domain("status", TASK_STATUSES)),
        ("userId", "foreign_key", "owner_exists", owner_missing),
    ]


def _broken(rules, field: str) -> Column:
    """Array of the names (``field`` = 'col_rule' or 'reason') of the broken rules."""
    items = []
    for c, rule, reason, broken in rules:
        value = F.struct(F.lit(c).alias("col"), F.lit(rule).alias("rule")) if field == "col_rule" else F.lit(reason)
        items.append(F.when(F.coalesce(broken, F.lit(False)), value))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def _with_owner_flag(tasks: DataFrame, users: DataFrame) -> DataFrame:
    ids = users.select(F.col("id").alias("_uid")).distinct()
    return (tasks.join(ids, tasks["userId"] == ids["_uid"], "left")
            .withColumn("_owner_missing", F.col("userId").isNotNull() & F.col("_uid").isNull())
            .drop("_uid"))


def user_violations(users: DataFrame) -> DataFrame:
    u = _with_unique_flags(users)
    return (u.select("id", F.explode(_broken(_user_rules(), "col_rule")).alias("v"))
            .select(F.lit("users").alias("tbl"), "id", F.col("v.col").alias("col"), F.col("v.rule").alias("rule")))


def task_violations(tasks: DataFrame, users: DataFrame) -> DataFrame:
    t = _with_owner_flag(tasks, users)
    return (t.select("id", F.explode(_broken(_task_rules(F.col("_owner_missing")), "col_rule")).alias("v"))
            .select(F.lit("tasks").alias("tbl"), "id", F.col("v.col").alias("col"), F.col("v.rule").alias("rule")))


def integrity_report(users: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per broken (table, id, column, rule); clean tables give no rows."""
    return user_violations(users).unionByName(task_violations(tasks, users))


def check_users(users: DataFrame) -> DataFrame:
    """Every people row with ``valid`` and the sorted names of the rules it breaks.

    A role or status inside its domain comes back in canonical spelling.
    """
    u = _with_unique_flags(users)
    reasons = F.array_sort(_broken(_user_rules(), "reason"))
    return u.select(
        "id", "name", "email", "document",
        canonical_or_stored("role", USER_ROLES).alias("role"),
        canonical_or_stored("status", USER_STATUSES).alias("status"),
        "createdAt",
        (F.size(reasons) == 0).alias("valid"),
        reasons.alias("reasons"),
    )


def check_tasks(tasks: DataFrame, users: DataFrame) -> DataFrame:
    """Every task row with ``valid`` and the sorted names of the rules it breaks."""
    t = _with_owner_flag(tasks, users)
    reasons = F.array_sort(_broken(_task_rules(F.col("_owner_missing")), "reason"))
    return t.select(
        "id", "title", "description",
        canonical_or_stored("status", TASK_STATUSES).alias("status"),
        "userId", "createdAt",
        (F.size(reasons) == 0).alias("valid"),
        reasons.alias("reasons"),
    )


def accepted(checked: DataFrame, columns: list[str]) -> DataFrame:
    return checked.where("valid").select(*columns)


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("valid"))


USER_OUTPUT = USER_COLUMNS + ["valid", "reasons"]
TASK_OUTPUT = TASK_COLUMNS + ["valid", "reasons"]
