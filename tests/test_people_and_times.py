"""Duplicate people, fair reassignment, durations, compact logs and double submits, against direct models."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taskspark import jobs
from taskspark.operators import creates, people, replay
from taskspark.sources import schema
from taskspark.sources.tables import load_table

from conftest import rows
from models import canon, dedupe, fold, replay_tasks, TASK_STATUSES

USERS = "id bigint, email string, document string"


def groups(users):
    """Smallest account of each person, by merging sets one value at a time."""
    person, seen = {u["id"]: u["id"] for u in users}, {}
    for u in users:
        values = ("e", fold((u["email"] or "").strip(" "))), ("d", fold((u["document"] or "").strip(" ").lstrip("0")))
        for key in (v for v in values if v[1]):
            a, b = person[u["id"]], person[seen.setdefault(key, u["id"])]
            if a != b:
                person = {i: min(a, b) if p in (a, b) else p for i, p in person.items()}
    return person


def test_duplicate_people(spark, odd, tmp_path):
    users, tasks = load_table(spark, odd, "users"), load_table(spark, odd, "tasks")
    found = {r["id"]: r for r in rows(jobs.merge_duplicate_people(spark, odd, str(tmp_path)))}
    assert {i: r["person_id"] for i, r in found.items()} == groups(rows(users))
    merged = rows(spark.read.parquet(f"{tmp_path}/tasks"))
    assert sum(r["tasks"] for r in found.values()) == sum(t["userId"] in found for t in rows(tasks))
    assert {t["id"]: t["userId"] for t in merged} == {
        t["id"]: found.get(t["userId"], {"person_id": t["userId"]})["person_id"] for t in rows(tasks)}
    assert {u["id"] for u in rows(spark.read.parquet(f"{tmp_path}/users"))} == {r["person_id"] for r in found.values()}


def test_long_chains_and_a_common_document(spark):
    chain = [(i * 37 % 101, f" E{i // 2}", f"00{(i + 1) // 2} ") for i in range(101)]
    common = [(i, None, "7777") for i in range(200, 260)] + [(i, " ", "000") for i in range(300, 310)]
    found = {r["id"]: r["person_id"] for r in rows(people.duplicate_people(spark.createDataFrame(chain + common, USERS)))}
    assert found == {**dict.fromkeys(range(101), 0), **dict.fromkeys(range(200, 260), 200), **{i: i for i in range(300, 310)}}


@pytest.mark.parametrize("which", ["odd", "made"])
def test_stranded_tasks_level_the_loads(spark, odd, which):
    users, tasks = load_table(spark, odd, "users"), load_table(spark, odd, "tasks")
    if which == "made":  # few students with uneven loads
        users = spark.createDataFrame([(i, "n", str(i), str(i), "user", "activo", None) for i in (9, 4, 6)], schema.USERS)
        owners = [4] * 5 + [9] * 2 + [None, 0, 77] * 4
        tasks = spark.createDataFrame([(i * 11 % 97, "t", None, "PENDIENTE", u, None) for i, u in enumerate(owners)], schema.TASKS)
    people_, open_ = rows(users), [t for t in rows(tasks) if canon(t["status"], TASK_STATUSES[:2])]
    working = {u["id"] for u in people_ if fold(u["status"]) != "inactivo" and u["id"] != 0}
    load = {u["id"]: 0 for u in people_ if fold(u["status"]) == "activo" and fold(u["role"]) == "user" and u["id"] != 0}
    for t in open_:
        if t["userId"] in load:
            load[t["userId"]] += 1
    want = {}
    for t in sorted((t for t in open_ if t["userId"] not in working), key=lambda t: t["id"]):
        new = min(load, key=lambda u: (load[u], u))
        load[new] += 1
        want[t["id"]] = (t["userId"], new)
    got = people.reassign_stranded_tasks(tasks, users)
    assert {r["id"]: (r["old_owner"], r["new_owner"]) for r in rows(got)} == want
    nobody = rows(people.reassign_stranded_tasks(tasks, users.limit(0)))
    assert len(nobody) == len(open_) and all(r["new_owner"] is None for r in nobody)


def test_times_and_curve(spark, odd):
    tasks, users, log = (load_table(spark, odd, n) for n in ("tasks", "users", "task_commands"))
    _, _, versions, _ = replay_tasks(rows(tasks), {u["id"] for u in rows(users)}, rows(log))
    sent = {c["seq"]: c["ts"] for c in dedupe(rows(log))}
    latest, want, curve = max(sent.values()), {}, []
    for t in rows(tasks):
        own = sorted((v for v in versions if v["id"] == t["id"]), key=lambda v: v["version"])
        moments = [t["createdAt"]]
        for v in own[1:]:
            moments.append(max(moments[-1], sent[v["from_seq"]]))
        end = moments[-1] if own[-1]["deleted"] else max(latest, moments[-1])
        status = [canon(v["status"], TASK_STATUSES) for v in own]
        spent = {s: dt.timedelta() for s in [*TASK_STATUSES, None]}
        for s, a, b in zip(status, moments, moments[1:] + [end]):
            spent[s] += b - a
        done = next((m for s, m in zip(status, moments) if s == "completada"), None)
        again = sum(a == "completada" != b for a, b in zip(status, status[1:]))
        want[t["id"]] = (spent["pendiente"] // dt.timedelta(seconds=1), spent["en progreso"] // dt.timedelta(seconds=1), done, again)
        curve.append((((done or end) - t["createdAt"]).days, done is not None))
    got = {r["id"]: tuple(r.values())[1:] for r in rows(jobs.time_in_status(spark, odd))}
    assert got == want

    share, expected = 1.0, {}
    for day in sorted({d for d, done in curve if done}):
        at_risk, done = sum(d >= day for d, _ in curve), sum(d == day and ok for d, ok in curve)
        share *= 1 - done / at_risk
        expected[day] = (at_risk, done, pytest.approx(1 - share))
    assert {r["days"]: tuple(r.values())[1:] for r in rows(jobs.completion_time_curve(spark, odd))} == expected


def test_compact_log_leads_to_the_same_tasks(spark, odd, tmp_path):
    tasks, users, log = (load_table(spark, odd, n) for n in ("tasks", "users", "task_commands"))
    found = jobs.compact_task_log(spark, odd, str(tmp_path))
    short = spark.read.schema(schema.TASK_COMMANDS).parquet(str(tmp_path))
    assert short.select("seq").distinct().count() == short.count() == found.count() < log.count()
    by_id = lambda df: {r["id"]: r for r in rows(df)}
    final = by_id(replay.replay_task_commands(tasks, users, log))
    assert by_id(replay.replay_task_commands(tasks, users, short)) == final
    assert by_id(replay.replay_task_commands(tasks, users, short.withColumn("seq", -F.col("seq")))) == final
    before = by_id(tasks)
    assert {r["taskId"] for r in rows(found)} == {i for i in before if before[i] != final.get(i)}


def test_double_submits(spark):
    """Made-up forms: three quick ones, a slow one, other owners, and one that failed."""
    at = lambda s: dt.datetime(2025, 5, 1) + dt.timedelta(seconds=s)
    forms = [(1, at(0), "a", [5]), (2, at(9), "a", [5]), (3, at(18), "a", [5]), (4, at(40), "a", [5]), (5, at(31), "a", [5]),
             (6, at(32), "a", [6]), (7, at(33), "a", []), (8, at(34), "a", [5, 6]), (9, at(30), "a", [5])]
    parsed = spark.createDataFrame([(s, t, True, x, None, bool(u), u) for s, t, x, u in forms],
                                   "seq bigint, ts timestamp_ntz, ok boolean, title string, description string, has_list boolean, user_ids array<bigint>")
    outcomes = parsed.select("seq", F.when(F.col("seq") == 9, 500).otherwise(201).alias("code"), F.lit(1).alias("created"), F.lit(3).alias("first_id"))
    assert {r["seq"]: r["kept_seq"] for r in rows(creates.double_submits(parsed, outcomes))} == {2: 1, 3: 1, 5: 4}
