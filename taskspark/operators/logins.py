"""Login audits: decide every attempt as the login route would.

The route needs only the document (no password) and lets inactive people in.
Documents are compared with the database's collation, so people are first
reduced to one row per collated document (the smallest id wins); attempts
then meet that table in one equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import OPEN_TASK_STATUSES, equals_folded, folded, in_domain

TOKEN_LIFETIME_HOURS = 2


def _people_by_document(users: DataFrame, key) -> DataFrame:
    return (users.where(F.col("document").isNotNull())
            .groupBy(key.alias("_doc"))
            .agg(F.min(F.struct("id", "name", "role", "status")).alias("_u")))


def login_audit(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """code 400 (missing), 404 (unknown) or 200 with the user's identity and token expiry."""
    people = _people_by_document(users, folded("document"))
    a = attempts.withColumn("_doc", F.when(F.col("document") != "", folded("document")))
    j = a.join(people, "_doc", "left")
    code = (F.when(F.col("document").isNull() | (F.col("document") == ""), F.lit(400))
            .when(F.col("_u").isNull(), F.lit(404)).otherwise(F.lit(200)))
    ok = code == 200
    return j.select(
        "seq", "ts", "document",
        code.cast("int").alias("code"),
        F.when(ok, F.col("_u.id")).alias("id"),
        F.when(ok, F.col("_u.name")).alias("name"),
        F.when(ok, F.col("_u.role")).alias("role"),
        F.when(ok, F.coalesce(equals_folded(F.col("_u.status"), "inactivo"), F.lit(False))).alias("inactive"),
        F.when(ok, F.col("ts") + F.make_dt_interval(hours=F.lit(TOKEN_LIFETIME_HOURS))).alias("expires_at"),
    )


LOGIN_AUDIT_COLUMNS = ["seq", "code", "id", "name", "role", "inactive", "expires_at"]


def login_outcomes_daily(audit: DataFrame) -> DataFrame:
    """Attempts per calendar day of ts, split by outcome."""
    return (audit.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(F.col("code") == 200).alias("ok"),
                 F.count_if(F.col("code") == 400).alias("missing"),
                 F.count_if(F.col("code") == 404).alias("unknown"),
                 F.count_if((F.col("code") == 200) & F.col("inactive")).alias("inactive")))


def failed_login_documents(audit: DataFrame, n: int = 3) -> DataFrame:
    """Documents (exact text) with at least ``n`` unknown-document failures."""
    return (audit.where(F.col("code") == 404).groupBy("document")
            .agg(F.count(F.lit(1)).alias("failures"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where(F.col("failures") >= n))


def clean_document(c) -> F.Column:
    """Trim blanks, then leading zeros."""
    return F.regexp_replace(F.trim(c), "^0+", "")


def near_miss_logins(audit: DataFrame, users: DataFrame) -> DataFrame:
    """Failed logins that match a person once blanks and leading zeros are trimmed."""
    cleaned_key = folded(clean_document(F.col("document")))
    people = (users.where(F.col("document").isNotNull())
              .select(cleaned_key.alias("_doc"), "id").where(F.col("_doc") != "")
              .groupBy("_doc").agg(F.min("id").alias("id")))
    fails = audit.where(F.col("code") == 404).select(
        "seq", "document", cleaned_key.alias("_doc")).where(F.col("_doc") != "")
    return fails.join(people, "_doc", "inner").select("seq", "document", "id")


def login_then_my_tasks(audit: DataFrame, tasks: DataFrame) -> DataFrame:
    """For every successful login, the user's total and open task counts."""
    ok = audit.where(F.col("code") == 200).select("seq", "id")
    counts = (tasks.where(F.col("userId").isNotNull())
              .groupBy(F.col("userId").alias("id"))
              .agg(F.count(F.lit(1)).alias("total_tasks"),
                   F.count_if(F.coalesce(in_domain("status", OPEN_TASK_STATUSES), F.lit(False))).alias("open_tasks")))
    return (ok.join(counts, "id", "left")
            .select("seq", "id", F.coalesce("total_tasks", F.lit(0)).alias("total_tasks"),
                    F.coalesce("open_tasks", F.lit(0)).alias("open_tasks")))


def login_retention_weekly(audit: DataFrame) -> DataFrame:
    """People of each cohort (the week of their first login) who log in so many weeks later.

    Weeks start on Monday.  Logins fold to one row per person and week before any
    window, so a person with a large share of the log is no heavier than others.
    """
    weeks = (audit.where(F.col("code") == 200)
             .select("id", F.trunc(F.to_date("ts"), "week").alias("week")).distinct())
    first = F.min("week").over(Window.partitionBy("id"))
    counts = (weeks.withColumn("cohort", first)
              .groupBy("cohort", (F.date_diff("week", "cohort") / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("people")))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("people"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("people") / size)
