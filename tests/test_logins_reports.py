"""Logins, integrity and day-by-day reports against direct models and stated laws."""

import datetime as dt

from pyspark.sql import functions as F

from taskspark import jobs
from taskspark.operators import dashboard, integrity, logins, replay, reports
from taskspark.sources.tables import load_table

from conftest import rows
from models import TASK_STATUSES, USER_ROLES, USER_STATUSES, canon, fold


def test_login_audit_model(spark, sf001):
    attempts, users = load_table(spark, sf001, "login_attempts"), load_table(spark, sf001, "users")
    people = sorted(rows(users), key=lambda u: u["id"])
    got = {r["seq"]: r for r in rows(logins.login_audit(attempts, users))}
    for a in rows(attempts):
        g = got[a["seq"]]
        doc = a["document"]
        if doc is None or doc == "":
            assert g["code"] == 400 and g["id"] is None
            continue
        match = next((u for u in people if u["document"] is not None and fold(u["document"]) == fold(doc)), None)
        if match is None:
            assert g["code"] == 404 and g["expires_at"] is None
        else:
            assert (g["code"], g["id"], g["role"]) == (200, match["id"], match["role"])
            assert g["inactive"] == (fold(match["status"]) == "inactivo" if match["status"] else False)
            assert g["expires_at"] == a["ts"] + dt.timedelta(hours=2)


def test_integrity_model(spark, odd):
    users, tasks = load_table(spark, odd, "users"), load_table(spark, odd, "tasks")
    urows, trows = rows(users), rows(tasks)
    want = set()
    for u in urows:
        for c in ("name", "email", "document"):
            if u[c] is None:
                want.add(("users", u["id"], c, "required"))
        for c, n in (("name", 255), ("email", 255), ("document", 50)):
            if u[c] is not None and len(u[c]) > n:
                want.add(("users", u["id"], c, "length"))
        if u["role"] is not None and canon(u["role"], USER_ROLES) is None:
            want.add(("users", u["id"], "role", "enum"))
        if u["status"] is not None and canon(u["status"], USER_STATUSES) is None:
            want.add(("users", u["id"], "status", "enum"))
        for c in ("email", "document"):
            if u[c] is not None and any(o[c] is not None and o["id"] < u["id"] and fold(o[c]) == fold(u[c])
                                        for o in urows):
                want.add(("users", u["id"], c, "unique"))
    ids = {u["id"] for u in urows}
    for t in trows:
        if t["title"] is None:
            want.add(("tasks", t["id"], "title", "required"))
        if t["title"] is not None and len(t["title"]) > 255:
            want.add(("tasks", t["id"], "title", "length"))
        if t["description"] is not None and len(t["description"].encode()) > 65535:
            want.add(("tasks", t["id"], "description", "length"))
        if t["status"] is not None and canon(t["status"], TASK_STATUSES) is None:
            want.add(("tasks", t["id"], "status", "enum"))
        if t["userId"] is not None and t["userId"] not in ids:
            want.add(("tasks", t["id"], "userId", "foreign_key"))
    got = {(r["tbl"], r["id"], r["col"], r["rule"]) for r in rows(integrity.integrity_report(users, tasks))}
    assert got == want


def test_day_by_day_and_as_of_laws(spark, sf001):
    tasks, users, log = (load_table(spark, sf001, n) for n in ("tasks", "users", "task_commands"))
    daily = sorted(rows(replay.daily_status_counts(tasks, log)), key=lambda r: r["day"])
    board = rows(dashboard.dashboard_stats(users, replay.replay_task_commands(tasks, users, log)))[0]
    last = daily[-1]
    assert (last["tasks"], last["pendientes"], last["enProgreso"], last["completadas"]) == \
        (board["totalTareas"], board["pendientes"], board["enProgreso"], board["completadas"])
    # any one day equals a replay of the commands before its end
    mid = daily[len(daily) // 2]
    cut = F.lit(str(mid["day"] + dt.timedelta(days=1))).cast("timestamp_ntz")
    at = rows(dashboard.status_bucket_counts(replay.replay_task_commands(tasks, users, log.where(F.col("ts") < cut))))[0]
    assert (mid["tasks"], mid["pendientes"], mid["enProgreso"], mid["completadas"]) == \
        (at["totalTareas"], at["pendientes"], at["enProgreso"], at["completadas"])
    assert jobs.tasks_as_of(spark, sf001, "1990-01-01 00:00:00").count() == tasks.count()


def test_late_commands_brute_force(spark, odd):
    log = load_table(spark, odd, "task_commands")
    seen, ordered = set(), []
    for r in sorted(rows(log), key=lambda r: r["seq"]):
        if r["seq"] not in seen:
            seen.add(r["seq"])
            ordered.append(r)
    want, mark = {}, None
    for r in ordered:
        if mark is not None and (mark - r["ts"]).total_seconds() > 60:
            want[r["seq"]] = mark
        mark = r["ts"] if mark is None else max(mark, r["ts"])
    got = {r["seq"]: r["mark"] for r in rows(reports.late_commands(log, 60.0))}
    assert got == want


def test_command_shape_reasons(spark, odd):
    log = load_table(spark, odd, "task_commands")
    from taskspark.operators import task_changes
    got = {r["seq"]: r["reason"] for r in rows(task_changes.check_task_commands(log))}
    want = {}
    for r in rows(log):
        op = r["op"]
        if op not in ("update", "set_status", "delete", "assign", "unassign"):
            reason = "unknown_op"
        elif not (r["taskId"] is not None and r["taskId"] > 0):
            reason = "bad_task"
        elif op == "update" and (r["title"] is None or len(r["title"]) > 255):
            reason = "title"
        elif op == "update" and r["description"] is not None and len(r["description"].encode()) > 65535:
            reason = "description"
        elif op == "set_status" and r["status"] is not None and canon(r["status"], TASK_STATUSES) is None:
            reason = "status"
        elif (op == "unassign" and r["userId"] is None) or (
                op in ("assign", "unassign") and r["userId"] is not None and r["userId"] <= 0):
            reason = "bad_user"
        else:
            reason = None
        want[r["seq"]] = reason
    assert got == want
