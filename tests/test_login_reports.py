"""Login reports against plain Python over the raw attempts."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from taskspark import jobs
from taskspark.sources.tables import load_table

from conftest import rows
from models import fold


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def logins(request, spark, data_dir):
    """(folder, users, [(attempt, person or None)]), a person found by document, smallest id first."""
    root = f"{data_dir}/{request.param}"
    users = rows(load_table(spark, root, "users"))
    people = {}
    for user in sorted(users, key=lambda u: u["id"]):
        if user["document"]:
            people.setdefault(fold(user["document"]), user)
    attempts = rows(load_table(spark, root, "login_attempts"))
    return root, users, [(a, people.get(fold(a["document"])) if a["document"] else None) for a in attempts]


def test_outcomes_daily(spark, logins):
    root, _, found = logins
    want = defaultdict(Counter)
    for attempt, person in found:
        day = want[attempt["ts"].date()]
        day["attempts"] += 1
        day["ok" if person else "unknown" if attempt["document"] else "missing"] += 1
        day["inactive"] += bool(person and person["status"] and fold(person["status"]) == "inactivo")
    got = {r.pop("day"): r for r in rows(jobs.login_outcomes_daily(spark, root))}
    assert got == {day: {k: n[k] for k in ("attempts", "ok", "missing", "unknown", "inactive")} for day, n in want.items()}


def test_failed_documents(spark, logins):
    root, _, found = logins
    times = defaultdict(list)
    for attempt, person in found:
        if attempt["document"] and not person:
            times[attempt["document"]].append(attempt["ts"])
    got = {(r["document"], r["failures"], r["first_ts"], r["last_ts"]) for r in rows(jobs.failed_login_documents(spark, root))}
    assert got == {(d, len(t), min(t), max(t)) for d, t in times.items() if len(t) >= 3}


def test_near_misses(spark, logins):
    root, users, found = logins
    cleaned = {}
    for user in sorted(users, key=lambda u: u["id"]):
        cleaned.setdefault(fold((user["document"] or "").strip(" ").lstrip("0")), user["id"])
    cleaned.pop("", None)
    want = set()
    for attempt, person in found:
        if attempt["document"] and not person:
            close = cleaned.get(fold(attempt["document"].strip(" ").lstrip("0")))
            if close is not None:
                want.add((attempt["seq"], attempt["document"], close))
    assert {(r["seq"], r["document"], r["id"]) for r in rows(jobs.near_miss_logins(spark, root))} == want


def test_task_counts_after_login(spark, logins):
    root, _, found = logins
    total, still_open = Counter(), Counter()
    for task in rows(load_table(spark, root, "tasks")):
        total[task["userId"]] += 1
        still_open[task["userId"]] += bool(task["status"]) and fold(task["status"]) in ("pendiente", "en progreso")
    got = {(r["seq"], r["id"], r["total_tasks"], r["open_tasks"]) for r in rows(jobs.login_then_my_tasks(spark, root))}
    assert got == {(a["seq"], p["id"], total[p["id"]], still_open[p["id"]]) for a, p in found if p}


def test_retention_weekly(spark, logins):
    root, _, found = logins
    weeks = defaultdict(set)
    for attempt, person in found:
        if person:
            day = attempt["ts"].date()
            weeks[person["id"]].add(day - dt.timedelta(days=day.weekday()))
    size = Counter(min(w) for w in weeks.values())
    people = Counter((min(w), (x - min(w)).days // 7) for w in weeks.values() for x in w)
    got = {(r["cohort"], r["weeks_later"]): (r["people"], r["share"]) for r in rows(jobs.login_retention_weekly(spark, root))}
    assert got == {key: (n, n / size[key[0]]) for key, n in people.items()}
