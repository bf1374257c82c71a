"""Lookups, single kinds of commands and reports, each against a few lines of plain Python."""

import json
from collections import Counter

import pytest

from taskspark import jobs
from taskspark.sources.tables import load_table

from conftest import rows
from models import apply_users, canon, fold, replay_tasks, TASK_STATUSES


@pytest.fixture(scope="module")
def tables(spark, odd):
    return {n: rows(load_table(spark, odd, n)) for n in ("users", "tasks", "task_commands", "user_commands")}


@pytest.mark.parametrize("job,op", [(jobs.update_tasks, "update"), (jobs.set_task_status, "set_status"),
                                    (jobs.assign_tasks, "assign"), (jobs.unassign_tasks, "unassign")])
def test_one_kind_of_task_command(spark, odd, tables, tmp_path, job, op):
    log = [c for c in tables["task_commands"] if c["op"] == op]
    final, outcomes, _, _ = replay_tasks(tables["tasks"], {u["id"] for u in tables["users"]}, log)
    assert {t["id"]: t for t in rows(job(spark, odd, str(tmp_path)))} == final
    assert {r["seq"]: r["code"] for r in rows(spark.read.parquet(f"{tmp_path}/outcomes"))} == {s: c for s, (c, _) in outcomes.items()}


def test_deletes(spark, odd, tables, tmp_path):
    log = [c for c in tables["task_commands"] if c["op"] == "delete"]
    final, outcomes, _, _ = replay_tasks(tables["tasks"], set(), log)
    assert {r["seq"]: r["code"] for r in rows(jobs.delete_tasks(spark, odd, str(tmp_path)))} == {s: c for s, (c, _) in outcomes.items()}
    assert {t["id"]: t for t in rows(spark.read.parquet(f"{tmp_path}/tasks"))} == final


@pytest.mark.parametrize("job,op", [(jobs.deactivate_users, "deactivate"), (jobs.set_user_status, "set_status")])
def test_one_kind_of_people_command(spark, odd, tables, job, op):
    final, _, _ = apply_users(tables["users"], [c for c in tables["user_commands"] if c["op"] == op])
    assert {u["id"]: u for u in rows(job(spark, odd))} == final


def test_purge_takes_tasks_along(spark, odd, tables, tmp_path):
    ids = {u["id"] for u in tables["users"]} & {c["id"] for c in tables["user_commands"] if c["op"] == "purge"}
    owned = Counter(t["userId"] for t in tables["tasks"])
    assert {r["id"]: r["tasks_removed"] for r in rows(jobs.purge_users_cascade(spark, odd, str(tmp_path)))} == {i: owned[i] for i in ids}
    assert {u["id"] for u in rows(spark.read.parquet(f"{tmp_path}/users"))} == {u["id"] for u in tables["users"]} - ids


def test_exported_lines_hold_the_rows(spark, odd, tables):
    lines = {r["id"]: json.loads(r["json"]) for r in rows(jobs.export_tasks_json(spark, odd))}
    stamp = lambda t: t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"
    assert lines == {t["id"]: {**t, "createdAt": stamp(t["createdAt"])} for t in tables["tasks"]}


def test_task_reports(spark, odd, tables):
    inactive = {u["id"] for u in tables["users"] if fold(u["status"]) == "inactivo"}
    assert {r["id"] for r in rows(jobs.tasks_of_inactive_users(spark, odd))} == {t["id"] for t in tables["tasks"] if t["userId"] in inactive}
    per_user = {u["id"]: Counter() for u in tables["users"]}
    for t in tables["tasks"]:
        per_user.get(t["userId"], Counter())[canon(t["status"], TASK_STATUSES)] += 1
    assert {r["id"]: tuple(r.values())[1:] for r in rows(jobs.user_task_breakdown(spark, odd))} == {
        i: (n.total(), *[n[s] for s in (*TASK_STATUSES, None)]) for i, n in per_user.items()}
    load = Counter(t["userId"] for t in tables["tasks"] if t["userId"] and canon(t["status"], TASK_STATUSES[:2]))
    top = sorted(load.items(), key=lambda x: (-x[1], x[0]))[:10]
    assert [(r["userId"], r["open_tasks"]) for r in sorted(rows(jobs.owner_workload_topk(spark, odd)), key=lambda r: r["rank"])] == top
