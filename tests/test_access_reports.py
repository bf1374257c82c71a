"""Reports over the access log, each against a few lines of plain Python over the decided requests."""

from collections import Counter, defaultdict

import pytest

from taskspark import jobs
from taskspark.operators import access
from taskspark.sources.tables import load_table

from conftest import rows
from models import fold

pytestmark = pytest.mark.filterwarnings("ignore:taskspark.token.key is not set")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def log(spark, data_dir, request):
    """The folder, its people and tasks, and each request once with its verdict."""
    root = f"{data_dir}/{request.param}"
    decided = rows(access.classify_requests(load_table(spark, root, "requests"), jobs.SAMPLE_TOKEN_KEY))
    assert any(r["code"] == 200 for r in decided)
    return root, rows(load_table(spark, root, "users")), rows(load_table(spark, root, "tasks")), decided


def counted(df, *keys):
    """Rows of ``df`` by ``keys``; no two may share them."""
    found = rows(df)
    by_key = {tuple(r[k] for k in keys): r for r in found}
    assert len(by_key) == len(found)
    return by_key


def test_traffic_and_admin_activity(spark, log):
    root, _, _, decided = log
    got = counted(jobs.route_traffic_daily(spark, root), "day", "route", "code")
    assert {k: r["requests"] for k, r in got.items()} == Counter((r["ts"].date(), r["route"], r["code"]) for r in decided)

    want = defaultdict(lambda: [0, 0])
    for r in decided:
        if r["code"] == 200 and r["guard"] == "admin":
            want[r["ts"].date(), r["claim_id"]][r["method"].upper() in ("GET", "HEAD")] += 1
    got = counted(jobs.admin_activity_daily(spark, root), "day", "id")
    assert {k: [r["changes"], r["reads"]] for k, r in got.items()} == want


def test_requests_of_people_whose_rights_changed(spark, log):
    root, users, tasks, decided = log
    inactive = {u["id"] for u in users if fold(u["status"]) == "inactivo"}
    got = counted(jobs.inactive_user_requests(spark, root), "seq")
    assert {(s, r["id"], r["route"]) for (s,), r in got.items()} == {
        (r["seq"], r["claim_id"], r["route"]) for r in decided
        if r["code"] == 200 and r["guard"] != "public" and r["claim_id"] in inactive}

    role = {u["id"]: u["role"] for u in users}
    got = counted(jobs.stale_role_requests(spark, root), "seq")
    assert {(s, r["id"], r["claim_role"], r["current_role"], r["known"]) for (s,), r in got.items()} == {
        (r["seq"], r["claim_id"], r["claim_role"], role.get(r["claim_id"]), r["claim_id"] in role) for r in decided
        if r["token_code"] == 200 and (r["claim_id"] not in role or r["claim_role"] != role[r["claim_id"]])}

    owner, want = {str(t["id"]): t["userId"] for t in tasks}, set()
    for r in decided:
        if r["code"] == 200 and r["claim_role"] != "admin" and (r["route"] or "").startswith(("GET /api/tasks/:x", "PATCH /api/tasks/:x")):
            task = r["norm_path"].split("/")[3]
            if task in owner and owner[task] != r["claim_id"]:
                want.add((r["seq"], r["claim_id"], int(task), owner[task], r["method"]))
    got = counted(jobs.foreign_task_access(spark, root), "seq")
    assert {(s, r["id"], r["task_id"], r["owner"], r["method"]) for (s,), r in got.items()} == want


def test_token_sessions(spark, log):
    root, _, _, decided = log
    header = {r["seq"]: r["authorization"] for r in rows(load_table(spark, root, "requests"))}
    uses = defaultdict(list)
    for r in decided:
        if header[r["seq"]] and header[r["seq"]].startswith("Bearer "):
            uses[header[r["seq"]].split(" ")[1]].append(r)
    got = counted(jobs.token_sessions(spark, root), "token")
    valid = {token for token, sent in uses.items() if any(r["token_code"] == 200 for r in sent)}
    assert valid <= {token for (token,) in got}
    for (token,), r in got.items():
        times = [x["ts"] for x in uses[token]]
        assert (r["requests"], r["first_ts"], r["last_ts"]) == (len(times), min(times), max(times))
        assert r["expired_uses"] == sum(r["expires_at"] is not None and t >= r["expires_at"] for t in times)
        assert {x["claim_id"] for x in uses[token] if x["token_code"] == 200} <= {r["id"]}


def test_estimates_stay_near_the_counts(spark, log):
    root, _, _, decided = log
    people = defaultdict(set)
    for r in decided:
        if r["token_code"] == 200:
            people[r["ts"].date()].add(r["claim_id"])
    got = counted(jobs.approx_daily_active_users(spark, root), "day")
    assert {day for (day,) in got} == set(people)
    for (day,), r in got.items():
        assert abs(r["users_est"] - len(people[day] - {None})) <= 0.05 * len(people[day]) + 1

    routes = Counter(r["route"] for r in decided if r["route"])
    got = counted(jobs.approx_top_routes(spark, root), "route")
    assert {k: r["estimate"] for (k,), r in got.items()} == {
        k: n for k, n in routes.items() if n >= 0.015 * routes.total()}
