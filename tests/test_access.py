"""Token guard and route verdicts against a direct Python implementation."""

import base64
import datetime as dt
import hashlib
import hmac
import json

from pyspark.sql import functions as F

from taskspark.functions.routes import ROUTES, with_access_verdict
from taskspark.operators import access
from taskspark.sources.schema import REQUESTS
from taskspark.sources.tables import load_table

from conftest import rows

KEY = "made-up-test-key"  # made up for the test; not a real secret


def b64(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).rstrip(b"=").decode()


def sign(claims, key=KEY, alg="HS256"):
    head = b64(json.dumps({"alg": alg, "typ": "JWT"}).encode())
    body = b64(json.dumps(claims).encode())
    sig = b64(hmac.new(key.encode(), f"{head}.{body}".encode(), hashlib.sha256).digest())
    return f"{head}.{body}.{sig}"


def expected(header, ts, key):
    """Direct reading of the guard: (code, id, role, name, exp)."""
    if header is None or not header.startswith("Bearer "):
        return 401, None
    token = header[len("Bearer "):].split(" ")[0]
    parts = token.split(".")
    if len(parts) != 3:
        return 403, None
    try:
        def dec(p):
            return json.loads(base64.urlsafe_b64decode(p + "=" * (-len(p) % 4)).decode("utf-8", "replace"))
        head, body = dec(parts[0]), dec(parts[1])
    except Exception:
        return 403, None
    if not isinstance(head, dict) or not isinstance(body, dict) or head.get("alg") != "HS256":
        return 403, None
    mac = b64(hmac.new(key.encode(), f"{parts[0]}.{parts[1]}".encode(), hashlib.sha256).digest())
    if mac != parts[2]:
        return 403, None
    if "exp" in body:
        exp = body["exp"]
        if not isinstance(exp, (int, float)) or isinstance(exp, bool):
            return 403, None
        if not ts < dt.datetime(1970, 1, 1) + dt.timedelta(seconds=exp):
            return 403, None
    return 200, body


def test_tokens_on_logged_requests(spark, data_dir):
    key = "demo-signing-key-not-a-secret"
    req = load_table(spark, f"{data_dir}/sf0.01", "requests")
    got = {r["seq"]: r for r in rows(access.audit_tokens(req, key))}
    seen = set()
    for r in rows(req):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        code, body = expected(r["authorization"], r["ts"], key)
        g = got[r["seq"]]
        assert g["code"] == code, (r, g)
        if code == 200:
            assert (g["id"], g["role"], g["name"]) == (body.get("id"), body.get("role"), body.get("name"))
    assert len(got) == len(seen)


def test_route_policy(spark):
    now = dt.datetime(2025, 3, 1, 12, 0, 0)
    exp = int((now - dt.datetime(1970, 1, 1)).total_seconds()) + 3600
    admin = "Bearer " + sign({"id": 1, "role": "admin", "name": "Ana", "iat": exp - 7200, "exp": exp})
    student = "Bearer " + sign({"id": 3, "role": "user", "name": "Tres", "iat": exp - 7200, "exp": exp})
    expired = "Bearer " + sign({"id": 3, "role": "user", "name": "Tres", "iat": exp - 9000, "exp": exp - 3600})
    forged = "Bearer " + sign({"id": 1, "role": "admin"}, key="another-key")
    cases = [  # (method, path, header, route, code)
        ("GET", "/api/tasks/dashboard", student, "GET /api/tasks/dashboard", 403),
        ("GET", "/api/tasks/dashboard", admin, "GET /api/tasks/dashboard", 200),
        ("GET", "/API/Tasks/3/?x=1", student, "GET /api/tasks/:x", 200),
        ("HEAD", "/api/tasks/3", student, "GET /api/tasks/:x", 200),
        ("PATCH", "/api/tasks/3/status", student, "PATCH /api/tasks/:x/status", 200),
        ("GET", "/api/tasks/filter?status=x", admin, "GET /api/tasks/filter", 200),
        ("GET", "/api/nothing", None, None, 404),
        ("OPTIONS", "/api/tasks", None, None, 204),
        ("GET", "/api/users", None, "GET /api/users", 401),
        ("GET", "/api/users", "bearer x", "GET /api/users", 401),
        ("GET", "/api/users", "Bearer  " + admin[7:], "GET /api/users", 403),
        ("GET", "/api/users", expired, "GET /api/users", 403),
        ("GET", "/api/users", forged, "GET /api/users", 403),
        ("GET", "/api/users/5/tasks", student, "GET /api/users/:x/tasks", 200),
        ("DELETE", "/api/tasks/3/users/4", admin, "DELETE /api/tasks/:x/users/:x", 200),
        ("POST", "/api/auth/login", None, "POST /api/auth/login", 200),
        ("GET", "/", None, "GET /", 200),
    ]
    df = spark.createDataFrame([(i, now, m, p, h) for i, (m, p, h, _, _) in enumerate(cases)], REQUESTS)
    got = {r["seq"]: (r["route"], r["code"]) for r in
           rows(with_access_verdict(df, "method", "path", "authorization", "ts", KEY))}
    for i, (_, _, _, route, code) in enumerate(cases):
        assert got[i] == (route, code), cases[i]


def test_repeated_deliveries_count_once(spark, odd):
    req = load_table(spark, odd, "requests")
    out = access.access_audit(req, "demo-signing-key-not-a-secret")
    assert out.count() == req.select("seq").distinct().count()
    assert out.groupBy("seq").count().where(F.col("count") > 1).count() == 0


def test_any_expiry_claim_gives_a_verdict(spark):
    """Tokens made up for the test, signed and forged, with expiry claims of every kind."""
    import base64
    import hashlib
    import hmac
    import json
    code = lambda b: base64.urlsafe_b64encode(b).rstrip(b"=").decode()
    def token(exp, key):
        head = code(b'{"alg":"HS256"}') + "." + code(json.dumps({"id": 1, "exp": exp}).encode())
        return "Bearer " + head + "." + code(hmac.new(key, head.encode(), hashlib.sha256).digest())
    claims = [(1e13, 200), (10**18, 200), (1e300, 200), (-1e13, 403), (1738540800.5, 200), (1738540799.5, 403), ("soon", 403), (None, None)]
    data = [(2 * i + forged, token(c, b"other" if forged else b"k")) for i, (c, _) in enumerate(claims) for forged in (0, 1)]
    df = spark.createDataFrame(data, "seq bigint, authorization string").selectExpr(
        "seq", "timestamp_ntz'2025-02-03 00:00:00' ts", "authorization")
    got = {r["seq"]: r["code"] for r in access.audit_tokens(df, "k").collect()}
    for i, (_, want) in enumerate(claims):
        assert got[2 * i + 1] == 403 and got[2 * i] in ((want,) if want else (200, 403))


def test_filters_read_the_finished_verdict(spark, sf001):
    """A filter that Spark moves below the token check repeats the check for each value it reads."""
    seen = access.classify_requests(load_table(spark, sf001, "requests"), "key")
    plans = [f._jdf.queryExecution().optimizedPlan().toString() for f in (access.admin_activity_daily(seen), access.approx_daily_active_users(seen))]
    for plan in plans:
        assert not [line for line in plan.splitlines() if "Filter" in line and "parsejson" in line.lower().replace("_", "")]
        assert plan.index("Filter") < plan.rindex("Aggregate")


def test_each_route_template_is_tried_once(spark, sf001):
    """Pattern checks are what matching costs, so naming the guard must not repeat those for the route."""
    log = load_table(spark, sf001, "requests")
    plan = with_access_verdict(log, "method", "path", "authorization", "ts", KEY).select("seq", "route", "guard", "code")
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == sum(":x" in template for _, template, _ in ROUTES)
