"""The API's route policy as column expressions.

Routes are tried in order and the first match wins.  Matching ignores case,
the query string and one trailing slash; HEAD is answered like GET and
OPTIONS is answered before routing.  ``:x`` stands for one non-empty path
segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import col
from .tokens import with_token_check

PUBLIC, TOKEN, ADMIN = "public", "token", "admin"

# The API routes in matching order: method, path template and the guard it sits behind.
ROUTES = [
    ("POST", "/api/auth/login", PUBLIC),
    ("GET", "/api/users/:x/tasks", TOKEN),
    ("GET", "/api/users", ADMIN),
    ("GET", "/api/users/:x", ADMIN),
    ("PUT", "/api/users/:x", ADMIN),
    ("DELETE", "/api/users/:x", ADMIN),
    ("PATCH", "/api/users/:x/status", ADMIN),
    ("POST", "/api/users", ADMIN),
    ("GET", "/api/tasks/filter", ADMIN),
    ("GET", "/api/tasks/dashboard", ADMIN),
    ("GET", "/api/tasks", ADMIN),
    ("POST", "/api/tasks", ADMIN),
    ("GET", "/api/tasks/:x", TOKEN),
    ("PUT", "/api/tasks/:x", ADMIN),
    ("DELETE", "/api/tasks/:x", ADMIN),
    ("PATCH", "/api/tasks/:x/status", TOKEN),
    ("POST", "/api/tasks/:x/assign", ADMIN),
    ("GET", "/api/tasks/:x/users", ADMIN),
    ("DELETE", "/api/tasks/:x/users/:x", ADMIN),
    ("GET", "/", PUBLIC),
]

CHANGE_METHODS = ("POST", "PUT", "PATCH", "DELETE")


def route_name(method: str, template: str) -> str:
    return f"{method} {template}"


def _fits(path: Column, template: str) -> Column:
    if ":x" not in template:
        return path == F.lit(template)
    return path.rlike("^" + template.replace(":x", "[^/]+") + r"\z")


def normalized_path(path) -> Column:
    """Lower-cased path without its query string and without one trailing slash.

    The site root keeps its single slash.
    """
    p = F.lower(F.substring_index(col(path), "?", 1))
    return F.regexp_replace(p, "(.)/$", "$1")


def routing_method(method) -> Column:
    m = F.upper(col(method))
    return F.when(m == "HEAD", F.lit("GET")).otherwise(m)


def match_route(method, norm_path) -> Column:
    """Struct ``(route, guard)`` of the first matching route, NULL when none.

    Only the templates of the request's own method are tried, each at most once.
    """
    m, p = routing_method(method), col(norm_path)
    number = F.coalesce(*[
        F.when(m == F.lit(verb), F.coalesce(*[F.when(_fits(p, t), F.lit(i)) for i, (v, t, _) in enumerate(ROUTES) if v == verb]))
        for verb in dict.fromkeys(v for v, _, _ in ROUTES)])
    routes = [F.struct(F.lit(route_name(v, t)).alias("route"), F.lit(need).alias("guard")) for v, t, need in ROUTES]
    return F.get(F.array(*routes), number)


def with_access_verdict(df: DataFrame, method: str, path: str, header: str, ts: str, key: str) -> DataFrame:
    """Add ``norm_path``, ``route``, ``guard``, ``code`` and the token struct ``tok``.

    code is 204 for OPTIONS, 404 when no route matches, 200 on public routes,
    else the token guard's 401 or 403, 403 when an admin route sees a role
    claim other than exactly ``admin``, and 200 otherwise.
    """
    d = df.withColumn("norm_path", normalized_path(path))
    d = d.withColumn("_r", match_route(method, "norm_path"))
    d = with_token_check(d, header, ts, key, "tok")
    options = F.upper(col(method)) == F.lit("OPTIONS")
    code = (F.when(options, F.lit(204))
            .when(F.col("_r.route").isNull(), F.lit(404))
            .when(F.col("_r.guard") == F.lit(PUBLIC), F.lit(200))
            .when(F.col("tok.code") != 200, F.col("tok.code"))
            .when((F.col("_r.guard") == F.lit(ADMIN)) & ~F.col("tok.role").eqNullSafe(F.lit("admin")), F.lit(403))
            .otherwise(F.lit(200)))
    return d.withColumns({
        "route": F.when(~options, F.col("_r.route")),
        "guard": F.when(~options, F.col("_r.guard")),
        "code": code.cast("int"),
    }).drop("_r")


def path_segment(norm_path, index: int) -> Column:
    """The ``index``-th segment (0-based, after the leading slash) of a normalised path."""
    return F.get(F.split(col(norm_path), "/", -1), index + 1)
