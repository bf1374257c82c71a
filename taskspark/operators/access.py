"""Access-log audits: what the route guards decided for every logged request.

The log is delivered at least once, so every job keeps one row per ``seq``.  Token
checks, route matching and verdicts are column expressions in one projection; the
reports are aggregations or joins on top of it.

Repeats are removed after the checks.  So no header is shuffled, and a report's filter
on a verdict reads the finished column.  Without that step between them, Spark would put
the whole token check into the filter, once for each place that uses a part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.routes import ADMIN, CHANGE_METHODS, PUBLIC, path_segment, with_access_verdict
from ..functions.text import equals_folded, signed_integer_id
from ..functions.tokens import with_token_check


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per seq; repeated deliveries are exact copies."""
    return requests.dropDuplicates(["seq"])


def audit_tokens(requests: DataFrame, key: str) -> DataFrame:
    """The token guard's verdict for every request: 401, 403 or 200 with claims."""
    t = with_token_check(requests.select("seq", "ts", "authorization"), "authorization", "ts", key, "t")
    ok = F.col("t.code") == 200
    return t.select(
        "seq", F.col("t.code").cast("int").alias("code"),
        F.when(ok, F.col("t.id")).alias("id"),
        F.when(ok, F.col("t.role")).alias("role"),
        F.when(ok, F.col("t.name")).alias("name"),
        F.when(ok, F.col("t.expires_at")).alias("expires_at"),
    ).dropDuplicates(["seq"])


def classify_requests(requests: DataFrame, key: str) -> DataFrame:
    """Distinct requests with normalised path, route, guard, code and token fields."""
    r = requests.select("seq", "ts", "method", "path", "authorization")
    v = with_access_verdict(r, "method", "path", "authorization", "ts", key)
    return distinct_requests(v.select(
        "seq", "ts", "method", "path", "norm_path", "route", "guard", "code",
        F.col("tok.code").cast("int").alias("token_code"),
        F.col("tok.id").alias("claim_id"), F.col("tok.role").alias("claim_role"),
    ))


def access_audit(requests: DataFrame, key: str) -> DataFrame:
    """Route and verdict (204, 404, 401, 403 or 200) for every distinct request."""
    r = requests.select("seq", "ts", "method", "path", "authorization")
    return with_access_verdict(r, "method", "path", "authorization", "ts", key).select("seq", "route", "code").distinct()


def access_log_rows(requests: DataFrame, key: str) -> DataFrame:
    """The landed access log: request fields plus route, verdict and caller."""
    c = classify_requests(requests, key)
    path = F.when(F.col("norm_path") != "/", F.col("norm_path")).otherwise("")  # of the site root nothing is left
    return c.select("seq", "ts", "method", "path", path.alias("norm_path"), "route", "code",
                    F.when(F.col("token_code") == 200, F.col("claim_id")).alias("user_id"))


def route_traffic_daily(classified: DataFrame) -> DataFrame:
    return (classified.groupBy(F.to_date("ts").alias("day"), "route", "code")
            .agg(F.count(F.lit(1)).alias("requests")))


def admin_activity_daily(classified: DataFrame) -> DataFrame:
    """Admin-only requests let through, per day and administrator, changes vs reads."""
    ok = classified.where((F.col("code") == 200) & (F.col("guard") == ADMIN))
    change = F.upper("method").isin(*CHANGE_METHODS)
    return (ok.groupBy(F.to_date("ts").alias("day"), F.col("claim_id").alias("id"))
            .agg(F.count_if(change).alias("changes"), F.count_if(~change).alias("reads")))


def inactive_user_requests(classified: DataFrame, users: DataFrame) -> DataFrame:
    """Requests allowed on guarded routes for people who are now inactive."""
    ok = classified.where((F.col("code") == 200) & (F.col("guard") != PUBLIC))
    inactive = users.where(equals_folded("status", "inactivo")).select(F.col("id").alias("_uid")).distinct()
    return (ok.join(inactive, ok["claim_id"] == inactive["_uid"], "left_semi")
            .select("seq", F.col("claim_id").alias("id"), "route"))


def stale_role_requests(tokens: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted requests whose role claim differs from the stored role (or whose user is gone)."""
    ok = tokens.where(F.col("code") == 200)
    u = users.select(F.col("id").alias("_uid"), F.col("role").alias("current_role"))
    j = ok.join(u, ok["id"] == u["_uid"], "left")
    known = F.col("_uid").isNotNull()
    return (j.where(~known | ~F.col("role").eqNullSafe(F.col("current_role")))
            .select("seq", "id", F.col("role").alias("claim_role"), "current_role", known.alias("known")))


def foreign_task_access(classified: DataFrame, tasks: DataFrame) -> DataFrame:
    """Non-admin reads or status changes of a task owned by someone else."""
    routes = ["GET /api/tasks/:x", "PATCH /api/tasks/:x/status"]
    r = classified.where((F.col("code") == 200) & F.col("route").isin(*routes)
                         & ~F.col("claim_role").eqNullSafe(F.lit("admin")))
    r = r.withColumn("task_id", signed_integer_id(path_segment("norm_path", 2)))
    t = tasks.select(F.col("id").alias("_tid"), F.col("userId").alias("owner"))
    j = r.join(t, r["task_id"] == t["_tid"], "inner")
    return (j.where(~F.col("owner").eqNullSafe(F.col("claim_id")))
            .select("seq", F.col("claim_id").alias("id"), "task_id", "owner", "method"))


def token_sessions(requests: DataFrame, key: str) -> DataFrame:
    """Per correctly signed token: holder, lifetime, uses and uses after expiry."""
    r = with_token_check(requests.select("seq", "ts", "authorization"), "authorization", "ts", key, "t")
    signed = distinct_requests(r.select("seq", "ts", "t")).where(F.col("t.signed"))
    return (signed.groupBy(F.col("t.token").alias("token"))
            .agg(F.first("t.id").alias("id"), F.first("t.role").alias("role"),
                 F.first("t.issued_at").alias("issued_at"), F.first("t.expires_at").alias("expires_at"),
                 F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count_if(F.col("ts") >= F.col("t.expires_at")).alias("expired_uses")))


def approx_daily_active_users(classified: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct valid-token holders per day."""
    return (classified.where(F.col("token_code") == 200)
            .groupBy(F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("claim_id", rsd).cast("double").alias("users_est")))


def approx_top_routes(classified: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Routes carrying at least ``min_share`` of the matched traffic, with their counts.

    The route set is small and fixed (the route table), so map-side partial
    aggregation leaves at most one row per route and input task: no rows of
    the log are shuffled, and the share test runs over a handful of rows.
    """
    routed = classified.where(F.col("route").isNotNull())
    counts = routed.groupBy("route").agg(F.count(F.lit(1)).alias("estimate"))
    total = F.sum("estimate").over(Window.partitionBy())
    return (counts.withColumn("_n", total).where(F.col("estimate") >= F.col("_n") * F.lit(min_share))
            .select("route", "estimate"))
